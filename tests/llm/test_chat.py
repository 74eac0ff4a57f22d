"""Round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lorehouse.llm import queries
from lorehouse.llm.chat import (
    MARKERS,
    ChatTemplate,
    format_conversations,
    decode_conversations,
)
from lorehouse.llm.chat_audit import conversation_digests
from lorehouse.llm.tables import TABLE_SCHEMAS, read_table
from lorehouse.llm.vocabulary import tokenizer_path
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, read_stored_rows

TEXT_FRAGMENTS = [
    *MARKERS,
    "<|endoftext|>",
    "\\",
    "<",
    "turn>",
    "<\\",
    " ",
    "\n",
    "é🌙",
]
MARKER_INJECTION_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


@pytest.fixture(scope="module", params=[queries.TOKENIZER, queries.CHAT_TOKENIZER])
def template(request):
    return ChatTemplate.from_file(tokenizer_path(request.param))


def compute_digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    return conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None)
@given(
    st.lists(
        st.fixed_dictionaries(
            {
                "role": st.just("assistant") | MARKER_INJECTION_TEXTS,
                "text": MARKER_INJECTION_TEXTS | st.text(),
            }
        )
    )
)
def test_arbitrary_content_round_trips_without_marker_injection(template, turns):
    formatted = template.assemble(turns)
    decoded = template.take_apart(formatted["input_ids"], formatted["loss_mask"])
    loss_text = "".join(turn["text"] for turn in turns if turn["role"] == "assistant")
    assert decoded == {
        "turns": turns,
        "loss_text": loss_text,
        "n_chars": len(formatted["text"]),
    }
    assert [
        formatted["text"].count(marker) for marker in (*MARKERS, "<|endoftext|>")
    ] == [len(turns)] * 3 + [0]
    assert [id_ for id_ in formatted["input_ids"] if id_ >= 50_256] == [
        50_257,
        50_258,
        50_259,
    ] * len(turns)


def test_both_vocabulary_formats_produce_same_token_ids(prose):
    long_text = "".join(
        word + prose.choice([" ", "  ", "\n ", "'s "]) for word in prose.words(40_000)
    )
    turns = [
        {"role": "assistant", "text": text or ""}
        for text in [long_text, *EDGE_CASE_TEXTS, *TEXT_FRAGMENTS]
    ]
    templates = (
        ChatTemplate.from_file(tokenizer_path(name))
        for name in (queries.TOKENIZER, queries.CHAT_TOKENIZER)
    )
    ids_from_json, ids_from_ranks = (
        template.assemble(turns)["input_ids"].tolist() for template in templates
    )
    assert ids_from_json == ids_from_ranks


def test_turn_with_over_a_million_spaces_round_trips(template):
    turns = [{"role": "user", "text": " " * 1_200_000 + "end"}]
    formatted = template.assemble(turns)
    assert (
        template.take_apart(formatted["input_ids"], formatted["loss_mask"])["turns"]
        == turns
    )


def test_train_on_turn_end_includes_end_marker_in_loss_mask(tokenizer_file):
    template = ChatTemplate.from_file(
        tokenizer_file, trained_roles=["bot"], train_on_turn_end=True
    )
    formatted = template.assemble(
        [{"role": "user", "text": "hi"}, {"role": "bot", "text": "yes"}]
    )
    assert formatted["text"] == "<turn>user<text>hi</turn><turn>bot<text>yes</turn>"
    assert formatted["loss_mask"].tolist() == [False] * 8 + [True] * 2


def test_decoding_respects_partial_turn_loss_mask(template):
    formatted = template.assemble(
        [{"role": "user", "text": "hi"}, {"role": "assistant", "text": "one two three"}]
    )
    formatted["loss_mask"][-3] = False
    assert (
        template.take_apart(formatted["input_ids"], formatted["loss_mask"])["loss_text"]
        == "one three"
    )


def test_skewed_conversation_is_split_into_parts(spark, prose, template, large_cluster):
    chats = {
        conv_id: [("user", prose.text(3)), ("assistant", prose.text(5))]
        for conv_id in range(300)
    }
    chats[300] = [
        (prose.choice(["user", "assistant"]), text)
        for text in [*prose.words(300), *EDGE_CASE_TEXTS]
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    prose.shuffle(rows)
    formatted_df = format_conversations(
        make_df(spark, TABLE_SCHEMAS["conversations"], rows), template, part_chars=1_000
    )
    assert formatted_df.where("conv_id = 300").count() >= 10
    assert formatted_df.where("is_whole = (conv_id = 300)").isEmpty()
    assert collect_sorted_rows(
        conversation_digests(formatted_df, template).drop("formatted_chars")
    ) == [compute_digests(conv_id, turns) for conv_id, turns in chats.items()]


def test_tied_turns_with_shared_prefix_stay_ordered_across_parts(
    spark, prose, tokenizer_file, large_cluster
):
    # The turns are synthetic test data.
    template = ChatTemplate.from_file(tokenizer_file)
    prefixes = [prose.text(12) for _ in range(3)]
    rows = [
        (1, i % 2, "assistant", f"{prose.choice(prefixes)} {prose.text(2)}")
        for i in range(200)
    ]
    formatted_df = format_conversations(
        make_df(spark, TABLE_SCHEMAS["conversations"], rows), template, part_chars=500
    )
    expected = compute_digests(1, [row[2:] for row in sorted(rows)])
    assert collect_sorted_rows(
        conversation_digests(formatted_df, template).drop("formatted_chars")
    ) == [expected]


def test_handles_nulls_ties_duplicates_and_empty_input(spark, template):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, None, None),
        (None, 1, "user", "b"),
    ]
    formatted_df = format_conversations(
        make_df(spark, TABLE_SCHEMAS["conversations"], rows), template
    )
    turns = [("", ""), ("user", "b"), ("user", "b"), ("user", "last")]
    assert collect_sorted_rows(
        decode_conversations(formatted_df, template), "conv_id", "part", "turns"
    ) == [(None, 0, turns)]
    assert (
        queries.chat_round_trip(
            make_df(spark, TABLE_SCHEMAS["conversations"], [])
        ).collect()
        == []
    )


def test_sample_data_round_trips(spark, sample_dir):
    rows = sorted(
        tuple(row.values()) for row in read_stored_rows(sample_dir, "conversations")
    )
    expected = [
        compute_digests(conv_id, [row[2:] for row in conv_rows])
        for conv_id, conv_rows in groupby(rows, lambda row: row[0])
    ]
    digests_df = queries.chat_round_trip(read_table(spark, sample_dir, "conversations"))
    assert collect_sorted_rows(digests_df.drop("formatted_chars")) == expected
