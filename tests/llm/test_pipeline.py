"""Tests for the corpus pipeline stages and the CLI."""

from collections import Counter

import pytest

import corpus_pipeline
from tallyline import cli, llm
from tallyline.llm.jobs import read_corpus_table
from tallyline.sources.scratch import materialize
from tests.llm.corpus import documents, edge_case_rows
from tests.llm.test_simhash import expected_groups
from tests.support import assert_same_rows, read_rows, collect_rows


def collect_outputs(spark, docs, data_dir: str) -> list[list[dict]]:
    outputs = []
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
        result = materialize(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes or stage_number == len(
            corpus_pipeline.STAGES
        )
        docs = result
        outputs.append(collect_rows(docs))
    return outputs


def test_each_stage_transforms_sample(spark, sample_dir):
    graded, rule_filtered, deduplicated, mixed, encoded = collect_outputs(
        spark, read_corpus_table(spark, sample_dir), sample_dir
    )
    id_counts = [
        Counter(row["doc_id"] for row in rows)
        for rows in (graded, rule_filtered, deduplicated, mixed, encoded)
    ]
    assert (
        id_counts[0].keys()
        > id_counts[1].keys()
        > id_counts[2].keys()
        > id_counts[3].keys()
        and id_counts[3] == id_counts[4]
    )
    assert set(id_counts[3].values()) == {1, 2, 3}

    labels = read_rows(sample_dir, "labels")
    clean_ids = {row["doc_id"] for row in labels if row["quality"] and not row["toxic"]}
    assert len(clean_ids - id_counts[0].keys()) <= 0.01 * len(clean_ids)
    assert (
        not {row["doc_id"] for row in labels if not row["quality"]}
        & id_counts[1].keys()
    )
    groups = expected_groups([(row["doc_id"], row["text"]) for row in rule_filtered])
    assert id_counts[2].keys() == {group["component_id"] for group in groups}
    assert_same_rows(
        corpus_pipeline.run(spark, sample_dir),
        encoded,
        ["doc_id", "n_tokens", "decoded"],
    )


def test_handles_edge_cases_and_empty_input(spark, sample_dir):
    sample = [
        (row["doc_id"] + 100, row["text"], row["source"])
        for row in read_rows(sample_dir, "documents")[:40]
    ]
    rows = [*((*row, None) for row in edge_case_rows()), *sample, *sample]
    _, _, deduplicated, _, encoded = collect_outputs(
        spark, documents(spark, rows, "source"), sample_dir
    )
    assert len({row["text"] for row in deduplicated}) == len(deduplicated) > 20
    assert encoded and all(row["KEPT"] == row["size"] == "extra" for row in encoded)
    assert (
        collect_outputs(spark, documents(spark, [], "source"), sample_dir) == [[]] * 5
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    def failing_stage(*_):
        raise RuntimeError("stopped")

    def halving_stage(spark, docs, data_dir):
        return docs.filter("doc_id % 2 = 0").selectExpr("doc_id DIV 2 AS doc_id")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", halving_stage), ("second", failing_stage)]
    )
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, sample_dir, tmp_path)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", failing_stage), ("second", halving_stage)]
    )
    assert (
        corpus_pipeline.run(spark, sample_dir, tmp_path).count()
        == len(read_rows(sample_dir, "documents")) / 4
    )


def test_jobs_run_from_cli(spark, sample_dir, tmp_path):
    cli.main(
        [
            "token_counts",
            f"--data-dir={sample_dir}",
            "--context-tokens=100",
            f"--save={tmp_path}/counts",
        ],
        [llm],
    )
    counts = collect_rows(spark.read.parquet(f"{tmp_path}/counts"))
    assert counts and all(
        row["over_limit"] == (row["n_tokens"] > 100) for row in counts
    )
