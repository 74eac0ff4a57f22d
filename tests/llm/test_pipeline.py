"""Tests for the corpus pipeline, using synthetic documents that exercise every stage."""

import json

import pytest

import corpus_pipeline
from lorehouse.errors import ConfigurationError
from lorehouse.llm.__main__ import main
from lorehouse.llm.stages import run_stages
from lorehouse.llm.tables import TABLE_SCHEMAS
from lorehouse.sources.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import assert_matches_sql, make_df


def write_tables(spark, folder, **rows):
    for name in ("documents", "labels", "benchmark"):
        make_df(spark, TABLE_SCHEMAS[name], rows.get(name, [])).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, tmp_path, prose):
    original = prose.words(200)
    benchmark_text = prose.text(20)
    texts = dict(
        enumerate(
            [
                " ".join(original),
                None,
                prose.text(20_000),
                *(prose.text(50) for _ in range(80)),
            ]
        )
    )
    expected_drops = {
        "toxicity": {
            doc_id: f"toad {prose.text(50)} toad" for doc_id in range(100, 120)
        },
        "exact_dedup": {200: "\n".join(original), 201: ""},
        "near_dedup": {300: prose.edited(original, 2), 301: " ".join(original).upper()},
        "decontamination": {400: f"{prose.text(50)} {benchmark_text}"},
    }
    for cases in expected_drops.values():
        texts |= cases
    rows = [
        (doc_id, text, None, [None, "a", "b"][doc_id % 3], None)
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, None, int(doc_id in expected_drops["toxicity"]))
        for doc_id in range(115)
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=rows,
        labels=labels,
        benchmark=[(1, benchmark_text), (2, None)],
    )

    docs_df = make_df(spark, TABLE_SCHEMAS["documents"], [*rows, rows[5]])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert set(collect_sorted_rows(filtered_df)) == {
            row
            for row in collect_sorted_rows(docs_df)
            if row[0] not in expected_drops[name]
        }
        docs_df = filtered_df
    assert docs_df.count() == 83
    mixed_rows = collect_sorted_rows(
        corpus_pipeline.mix_sources(spark, docs_df, data_dir), "doc_id", "copy", "text"
    )
    assert all(text == texts[doc_id] for doc_id, _, text in mixed_rows) and {
        copy for _, copy, _ in mixed_rows
    } == {1, 2, 3}


def test_failed_job_resumes_after_last_completed_stage(spark, tmp_path):
    def make_stages(**conditions):
        return [
            (name, lambda _, df, __, condition=condition: df.where(condition))
            for name, condition in conditions.items()
        ]

    data_dir = write_tables(
        spark, tmp_path / "tables", documents=[(doc_id, "text") for doc_id in range(10)]
    )
    output_dir = str(tmp_path / "corpus")
    failing_condition = "assert_true(doc_id < 9, 'stopped') IS NULL"
    with pytest.raises(Exception, match="stopped"):
        run_stages(
            spark,
            make_stages(high="doc_id > 5", odd=failing_condition),
            data_dir,
            output_dir,
        )
    resumed_df = run_stages(
        spark,
        make_stages(high=failing_condition, odd="doc_id % 2 = 1"),
        data_dir,
        output_dir,
    )
    assert collect_sorted_rows(resumed_df, "doc_id") == [(7,), (9,)]
    assert json.loads((tmp_path / "corpus" / "high.json").read_text())["rows"] == 4

    with pytest.raises(ConfigurationError, match="the stage odd"):
        run_stages(spark, make_stages(odd="true"), data_dir, output_dir)
    with pytest.raises(ConfigurationError, match="the stage high"):
        run_stages(
            spark,
            make_stages(high="true"),
            write_tables(spark, tmp_path / "others"),
            output_dir,
        )


def test_cli_writes_report(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, documents=[(1, "a  b"), (2, "a b")])
    main(["exact_dedup", data_dir, f"{tmp_path}/report"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/report"), "doc_id", "kept"
    ) == [(1, True), (2, False)]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path))
    assert mixed_df.collect() == [] and mixed_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "copy",
    ]
