"""Predefined corpus queries. Each applies one operator to a full table and reports on every row.

Texts are reported as SHA-256 digests to keep the output small and comparable across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lorehouse.llm.chat import ChatTemplate, format_conversations
from lorehouse.llm.chat_audit import conversation_digests
from lorehouse.llm.decontamination import mark_contaminated
from lorehouse.llm.exact_dedup import mark_exact_duplicates
from lorehouse.llm.lexicon_learning import learn_lexicon
from lorehouse.llm.minhash import JaccardSimilarity
from lorehouse.llm.mixing import cyclic_weights, document_sizes, plan_mix
from lorehouse.llm.near_dedup import mark_near_duplicates
from lorehouse.llm.page_archive import archive_pages, index_archived_pages
from lorehouse.llm.pii import detect_pii
from lorehouse.llm.substring_dedup import remove_repeated_passages
from lorehouse.llm.tables import read_table
from lorehouse.llm.texts import collapse_whitespace
from lorehouse.llm.token_counts import count_tokens
from lorehouse.llm.toxicity import THRESHOLD, Lexicon, score_toxicity
from lorehouse.llm.vocabulary import tokenizer_path
from lorehouse.llm.warc import read_archives
from lorehouse.sources.dataset import RUN_TIME
from lorehouse.sources.scratch import create_scratch_folder

TOKENIZER = "byte_bpe_50k.json"
# The same vocabulary in tiktoken format, which encodes faster.
CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"
TOKEN_LIMIT = 512
SOURCE_WEIGHTS = (1, 2, 3)
BASE_KINDS = ("email", "ip", "card", "phone")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in previously seen 20-grams, and hash the remaining text."""
    deduped = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(collapse_whitespace("text")), 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 512-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the weighted source mix."""
    plan = plan_source_mix(read_table(spark, data_dir, "documents"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same whitespace-normalised text, and report the group size."""
    return mark_exact_duplicates(
        read_table(spark, data_dir, "documents"),
        text_sha256=F.sha2(collapse_whitespace("text"), 256),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and report the matching benchmark item."""
    return mark_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.8 on word bigrams."""
    return mark_near_duplicates(
        read_table(spark, data_dir, "documents"), JaccardSimilarity(shingle_words=2)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the four most common kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return one index row per page."""
    manifest = archive_pages(
        read_table(spark, data_dir, "pages"),
        create_scratch_folder(spark, "warc"),
        RUN_TIME,
    )
    return index_archived_pages(read_archives(manifest)).drop("url")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on two thirds of the labels; the rest are ``held_out``."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), learn_toxic_terms(spark, data_dir)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Return digests of each conversation's turns and training text, decoded from its token ids and masks."""
    template = ChatTemplate.from_file(tokenizer_path(CHAT_TOKENIZER))
    return conversation_digests(format_conversations(turns, template), template)


def plan_source_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix that preserves corpus size, assigning weights 1, 2, 3 round-robin to sources sorted by name."""
    sizes = document_sizes(docs)
    return plan_mix(sizes, cyclic_weights(sizes, SOURCE_WEIGHTS))


def learn_toxic_terms(spark: SparkSession, data_dir: str) -> Lexicon:
    """Learn a toxicity lexicon from the labels, holding out a third for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return learn_lexicon(read_table(spark, data_dir, "documents"), train_labels)


def _is_held_out() -> Column:
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 3, F.lit(1))
