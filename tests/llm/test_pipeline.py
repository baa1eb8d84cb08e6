from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.llm.execution import materialize
from riskloom.llm.pieces import decode_documents, read_model
from tests.llm.samples import (
    to_multiset,
    apply_random_edits,
    create_test_df,
    make_edge_case_documents,
    generate_text,
)


def write_tables(spark, data_dir, docs, labels, benchmark_items):
    create_test_df(spark, docs).withColumn(
        "n_chars", F.length("text").cast("long")
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_test_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_test_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean_docs = [(n, generate_text(n, 3 + 5 * n)) for n in range(40)]
    low_quality_docs = [
        (n, generate_text(n, 80).replace(" ", "$$$ ")) for n in range(100, 120)
    ]
    # The email address is synthetic.
    injected_docs = [
        (200, clean_docs[30][1]),
        (201, apply_random_edits(clean_docs[39][1], 0, 1)),
        (202, f"{generate_text(202, 60)} {generate_text(500, 12)}"),
    ]
    injected_docs.append((203, f"{generate_text(203, 60)} jo@mail.example"))
    labels = [(n, int(n < 100)) for n, _ in clean_docs + low_quality_docs] + [
        (9001, 1),
        (9004, 1),
        (9006, 1),
    ]
    write_tables(
        spark,
        tmp_path,
        clean_docs + low_quality_docs + injected_docs + make_edge_case_documents(),
        labels,
        [(0, generate_text(500, 30))],
    )

    docs_df, dropped_ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert result_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            sorted(
                doc_id
                for doc_id, in (
                    to_multiset(docs_df.select("doc_id"))
                    - to_multiset(result_df.select("doc_id"))
                ).elements()
            )
        )
        docs_df = result_df
    assert dropped_ids == [
        list(range(100, 120)),
        [200, 201, 9005, 9007, 9008],
        [202],
        [],
    ]
    redacted_text = f"{generate_text(203, 60)} [EMAIL]"
    assert to_multiset(
        docs_df.filter("doc_id = 203").select("text", "n_chars")
    ) == to_multiset([(redacted_text, len(redacted_text))])
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert to_multiset(decode_documents(encoded_df, read_model())) == to_multiset(
        docs_df.select("doc_id", F.coalesce("text", F.lit("")))
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, output, monkeypatch
):
    write_tables(spark, tmp_path, [(n, "text") for n in range(10)], [], [])
    started_stages = []

    def make_filter_stage(name, condition):
        def run_stage(spark, docs_df, sf_dir):
            started_stages.append(name)
            return docs_df.filter(condition)

        return name, run_stage

    even_stage = make_filter_stage("even", "doc_id % 2 = 0")
    failing_stage = make_filter_stage(
        "small", "isnull(assert_true(doc_id < 5, 'halfway'))"
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [even_stage, failing_stage])
    with pytest.raises(PySparkException, match="halfway"):
        corpus_pipeline.run_with_checkpoints(spark, str(tmp_path), output)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [even_stage, make_filter_stage("small", "doc_id < 5")],
    )
    assert to_multiset(
        corpus_pipeline.run_with_checkpoints(spark, str(tmp_path), output).select(
            "doc_id"
        )
    ) == to_multiset([(0,), (2,), (4,)])
    assert started_stages == ["even", "small", "small"]
    assert json.loads((tmp_path / "output/even.json").read_text())["rows"] == 5


def test_handles_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
