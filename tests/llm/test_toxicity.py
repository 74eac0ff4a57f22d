"""Tests for toxicity scoring: normalization, term matching and accuracy on held-out labels. The insults are made up."""

import pytest

from lorehouse.llm import queries
from lorehouse.llm.lexicon_learning import learn_lexicon
from lorehouse.llm.toxicity import (
    THRESHOLD,
    Lexicon,
    TermMatcher,
    drop_toxic,
    normalize_text,
    score_toxicity,
)
from lorehouse.sources.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    get_physical_plan,
    read_stored_rows,
)


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


@pytest.mark.parametrize(
    "disguise",
    ["SILLY Toad!", "$i11y t0@d", "s!lly, to4d", "ѕіlly tοаd", "ｓｉｌｌｙ to​ad"],
)
def test_normalizes_obfuscated_spellings(disguise):
    assert normalize_text(disguise) == normalize_text("silly toad")


def test_normalization_strips_uncomposed_combining_marks_and_preserves_accents():
    assert normalize_text("SİLLY t\u0336o\u0336a\u0336d\u0336") == normalize_text(
        "silly toad"
    )
    assert normalize_text("cafe\u0301") == "café"


def test_numbers_are_not_decoded_as_leetspeak():
    assert normalize_text("7045 or $70.45!") == "7045 or 70 45"


def test_matcher_handles_words_stems_phrases_and_exceptions():
    matcher = TermMatcher(
        ["toad", "grub*", "silly goose"], ["toad in the hole", "lawn grubs"]
    )
    text = "Toad toad! Toadstool, a toad in the hole; grubby lawn grubs, you s1lly\ngoose, ungrub toad"
    assert matcher.count(normalize_text(text)) == {
        "toad": 3,
        "grub*": 1,
        "silly goose": 1,
    }


def test_scores_decrease_with_length_and_edge_cases_are_not_toxic(spark, prose):
    texts = [
        "you toad",
        f"{prose.text(74)} toad",
        f"{prose.text(20_000)} toad",
        "toad " * 50_000,
        *EDGE_CASE_TEXTS,
    ]
    scores = [
        score
        for _, score, _ in collect_sorted_rows(
            score_toxicity(make_documents_df(spark, texts), Lexicon({"toad": 4}))
        )
    ]
    assert (
        scores[0] > THRESHOLD
        and scores[1] == 0.5 > scores[2] > scores[4] > 0
        and scores[3] == 1
    )
    assert len(set(scores[4:])) == 1


def test_drop_toxic_filters_rows_independently_in_single_scan(spark, large_cluster):
    docs_df = materialize(
        make_documents_df(
            spark,
            ["toad", "toad", "fine", *EDGE_CASE_TEXTS],
            [None, 1, 1, None, *range(2, 99)],
        )
    )
    filtered_df = drop_toxic(docs_df, Lexicon({"toad": 4}))
    assert filtered_df.dtypes == docs_df.dtypes and collect_sorted_rows(
        filtered_df
    ) == [row for row in collect_sorted_rows(docs_df) if row[1] != "toad"]
    assert get_physical_plan(filtered_df).count(
        "FileScan"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)


def test_lexicon_selects_predictive_terms(spark, prose):
    benign_text = prose.text(30)
    toxic_texts = [
        f"{prose.text(40)} grub{prose.text(1)} {benign_text * (i < 10)} toad"
        for i in range(60)
    ]
    docs_df = make_documents_df(
        spark, [*toxic_texts, *(prose.text(40) for _ in range(300)), *EDGE_CASE_TEXTS]
    )
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(400)] + [
        (0, 0),
        (70, None),
        (None, 1),
    ]
    lexicon = learn_lexicon(
        docs_df, make_labels_df(spark, labels), documents_per_class=200
    )
    assert (
        sum(
            weight
            for term, weight in lexicon.weights.items()
            if term not in ("grub*", "toad")
        )
        < 1
    )
    scored_df = score_toxicity(
        make_documents_df(spark, [f"{prose.text(40)} GRUBWORM t0ad", benign_text]),
        lexicon,
    )
    assert [score >= THRESHOLD for _, score, _ in collect_sorted_rows(scored_df)] == [
        True,
        False,
    ]


@pytest.mark.parametrize("edits", [0, 10], ids=["exact copies", "near copies"])
def test_heavily_duplicated_long_document_does_not_dominate_lexicon(
    spark, prose, edits
):
    insults = ["toad", "grub", "weasel"]
    long_doc_words = prose.words(2_500)
    toxic_texts = [f"{prose.text(40)} {insult}" for insult in insults * 10]
    toxic_texts += [f"{prose.edited(long_doc_words, edits)} toad" for _ in range(100)]
    docs_df = make_documents_df(
        spark, [*toxic_texts, *(prose.text(40) for _ in range(170))]
    )
    lexicon = learn_lexicon(
        docs_df,
        make_labels_df(
            spark, [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(300)]
        ),
    )
    unseen_texts = [
        *(f"{prose.text(40)} {insult}" for insult in insults),
        " ".join(long_doc_words[:200]),
        prose.text(40),
    ]
    scored_df = score_toxicity(make_documents_df(spark, unseen_texts), lexicon)
    assert [score >= THRESHOLD for _, score, _ in collect_sorted_rows(scored_df)] == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_learns_every_term_in_large_toxic_vocabulary(spark, prose):
    insults = prose.words(2_200)
    toxic_texts = [
        f"{prefix} {insult}"
        for insult in insults
        for prefix in ("you", "what a", "such a")
    ]
    benign_texts = [f"you what such a {i}" for i in range(10_000)]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts) + len(benign_texts))
    ]
    lexicon = learn_lexicon(
        make_documents_df(spark, [*toxic_texts, *benign_texts]),
        make_labels_df(spark, labels),
    )
    assert all(
        terms
        for _, _, terms in collect_sorted_rows(
            score_toxicity(make_documents_df(spark, insults), lexicon)
        )
    )


def test_lexicon_trained_on_single_class_flags_nothing(spark):
    docs_df = make_documents_df(spark, ["toad", "toad"], [1, 1])
    lexicon = learn_lexicon(docs_df, make_labels_df(spark, [(1, 1)]))
    assert [
        score < THRESHOLD
        for _, score, _ in collect_sorted_rows(score_toxicity(docs_df, lexicon))
    ] == [True] * 2


def test_precision_and_recall_on_held_out_labels(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(data_dir, "labels")
    }
    rows = [
        row
        for row in queries.toxicity(spark, data_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    true_positives = sum(row.predicted and labels[row.doc_id] for row in rows)
    # About 3% of the sample's toxic labels are on junk texts that no longer contain any offensive words.
    assert true_positives >= 0.93 * sum(labels[row.doc_id] for row in rows) > 0
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)
