"""Tests for token counting, checked against the Hugging Face tokenizer."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lorehouse.errors import ConfigurationError
from lorehouse.llm import queries
from lorehouse.llm.token_counts import TokenCounter, count_tokens
from lorehouse.llm.vocabulary import read_tokenizer, tokenizer_path
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_stored_rows

TEXT_FRAGMENTS = [
    "a",
    "the",
    "é",
    "7",
    "½",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "᠎",
    "　",
    "'",
    "'s",
    "'LL",
    "!",
    "中",
    "🌙",
]


@pytest.fixture(scope="module")
def tokens_in(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(tokenizer_file):
    return TokenCounter(json.loads(read_tokenizer(tokenizer_file)))


@settings(deadline=None, max_examples=1_000)
@given(
    st.text()
    | st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>", "<|endoftext"])).map(
        "".join
    )
)
def test_count_matches_tokenizer_for_arbitrary_text(counter, tokens_in, text):
    assert counter.count(text) == tokens_in(text)


def test_pre_tokenization_matches_tokenizer_for_basic_multilingual_plane(
    counter, tokenizer_file
):
    pre_tokenizer = Tokenizer.from_file(tokenizer_file).pre_tokenizer
    for character in map(chr, [*range(0xD800), *range(0xE000, 0x10000)]):
        text = character.join("a1!\t")
        assert counter._pieces(text) == [
            text[start:end] for _, (start, end) in pre_tokenizer.pre_tokenize_str(text)
        ]


def test_handles_edge_cases_and_long_texts_with_null_ids(
    spark, tokenizer_file, tokens_in
):
    texts = [*EDGE_CASE_TEXTS * 2, "ab" * 30_000, " " * 10_000]
    expected = sorted(
        (None, len((text or "").encode()), tokens_in(text)) for text in texts
    )
    assert (
        collect_sorted_rows(
            count_tokens(
                make_documents_df(spark, texts, [None] * len(texts)), tokenizer_file
            )
        )
        == expected
    )
    assert count_tokens(make_documents_df(spark, []), tokenizer_file).collect() == []


def test_sample_counts_match_tokenizer(spark, sample_dir, tokens_in):
    reference_counts = [
        (row["doc_id"], row["text"], tokens_in(row["text"]))
        for row in read_stored_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, len(text.encode()), count, count > 512)
        for doc_id, text, count in reference_counts
    ]
    assert collect_sorted_rows(queries.token_counts(spark, sample_dir)) == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ConfigurationError, match="byte-level"):
        TokenCounter(json.loads(read_tokenizer(tokenizer_path("word_bpe_49k.json"))))
