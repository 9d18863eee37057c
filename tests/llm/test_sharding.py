"""Tests for Hilbert curve sharding."""

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.llm.jobs import hilbert_shards
from tallyline.llm.sharding import (
    assign_shards,
    hilbert_index,
    read_shards,
    write_shards,
)
from tests.llm.corpus import documents, edge_case_rows
from tests.support import assert_same_rows, index_by_key, read_rows, collect_rows


def assert_contiguous_shards(rows: list[dict]) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    curve_indices = [
        row["curve_index"]
        for row in sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    ]
    assert curve_indices == sorted(curve_indices)


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(list(cells.T), bits)
    assert sorted(index) == list(range(len(cells)))
    assert (abs(np.diff(cells[index.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_sample_shards_are_balanced_with_correct_checksums(spark, sample_dir):
    rows = collect_rows(hilbert_shards(spark, sample_dir))
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_rows(sample_dir, "documents")
    }
    expected = {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert index_by_key(rows, "doc_id", "size", "text_crc32") == expected
    counts = Counter(row["shard"] for row in rows)
    assert (
        sorted(counts) == list(range(40))
        and max(counts.values()) - min(counts.values()) <= 1
    )
    assert_contiguous_shards(rows)


def test_handles_edge_cases_nulls_and_skew(spark):
    rows = [
        (*row, ["hot", "hot", None, "ü"][i % 4], None)
        for i, row in enumerate(edge_case_rows())
    ]
    docs = documents(spark, rows, "source", "lang")
    sharded_rows = collect_rows(assign_shards(docs, ["source", "lang", "shard"], 5))
    assert_same_rows(
        sharded_rows, docs, [name for name in docs.columns if name != "shard"]
    )
    assert set(Counter(row["shard"] for row in sharded_rows).values()) == {5, 6}
    assert_contiguous_shards(sharded_rows)
    assert assign_shards(documents(spark, [], "source"), ["source"], 5).count() == 0


def test_weighted_shards_are_written_and_pruned_on_every_dimension(spark, tmp_path):
    df = spark.range(4000).selectExpr(
        "id AS doc_id", "exp(id % 63 / 9) AS x", "pmod(hash(id), 500) AS y"
    )
    sharded_df = assign_shards(df, ["x", "y"], 32, weight=F.col("y"))
    totals = index_by_key(
        sharded_df.groupBy("shard").agg(F.sum("y").alias("total")), "shard", "total"
    ).values()
    assert len(totals) == 32 and all(
        abs(total - sum(totals) / 32) <= 500 for total in totals
    )

    write_shards(sharded_df, ["x", "y"], str(tmp_path))
    for name, bounds in {"x": (1.0, 2.0), "y": (100, 150)}.items():
        filtered_df = read_shards(spark, str(tmp_path), {name: bounds})
        assert_same_rows(df.filter(F.col(name).between(*bounds)), filtered_df)
        assert filtered_df.select("shard").distinct().count() <= 12
        assert (
            "PartitionFilters: [shard"
            in filtered_df._jdf.queryExecution().executedPlan().toString()
        )
    assert read_shards(spark, str(tmp_path), {"y": (600, 700)}).count() == 0
