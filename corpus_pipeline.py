"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, then resample by source.

Each stage takes the Spark session, the previous stage's output, and the directory of input tables. Every stage except
the last only filters rows and leaves the columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lorehouse.llm.decontamination import drop_contaminated
from lorehouse.llm.exact_dedup import drop_exact_duplicates
from lorehouse.llm.mixing import resample_documents
from lorehouse.llm.near_dedup import drop_near_duplicates
from lorehouse.llm.queries import learn_toxic_terms, plan_source_mix
from lorehouse.llm.stages import run_stages
from lorehouse.llm.tables import read_table
from lorehouse.llm.toxicity import drop_toxic
from lorehouse.sources.scratch import create_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a lexicon learned from the labels in ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, learn_toxic_terms(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the first document. Null and empty texts count as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each cluster linked by 80% five-word shingle overlap. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights.

    Each document yields up to three rows, numbered in ``copy``. Texts with no words are dropped.
    """
    return resample_documents(docs, plan_source_mix(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result as Parquet.

    Checkpoints are stored in ``output_dir``, and a job restarted with the same directory skips the completed stages.
    By default they go to the shared scratch directory and last for the lifetime of the application.
    """
    return run_stages(
        spark, STAGES, sf_dir, output_dir or create_scratch_folder(spark, "pipeline")
    )
