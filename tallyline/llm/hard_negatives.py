"""Mine hard negatives for contrastive training: rows with another label that score almost as high as a positive.

Scores are exact inner products of quantised vectors. Rows and anchors are each hash-partitioned into
blocks of bounded size, regardless of label. Every cell of the resulting grid runs ``threshold_search``
and emits only its top-k rows. One pass finds the positives, and a second the negatives scoring below them.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.threshold_search import HIGHEST, LOWEST, SortedLists
from tallyline.operators.ranking import top_k
from tallyline.session import register_module_by_value
from tallyline.sources.scratch import materialize_with_metrics

register_module_by_value(__name__)

_MATCH_FIELDS = {
    "anchor_id": pa.int64(),
    "tag": pa.int64(),
    "mark": pa.int64(),
    "vec_id": pa.int64(),
    "score": pa.int64(),
}


def _quantise(vectors: pa.ChunkedArray, dim: int, scale: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return np.floor(matrix * scale)


@dataclass(frozen=True)
class _BlockGrid:
    """The valid ``rows`` and the block partitioning of rows and anchors."""

    rows: DataFrame
    width: int
    scale: int
    row_blocks: int
    anchor_blocks: int

    def best(self, anchors: DataFrame, k: int, *, same_label: bool) -> DataFrame:
        """Return each cell's top ``k`` rows per score range in the anchors' ``windows``, with its ``tag`` and ``mark``."""
        dim, scale = self.width, self.scale

        def search_cell(rows: pa.Table, queries: pa.Table) -> pa.Table:
            if not len(rows) or not len(queries):
                return pa.schema(_MATCH_FIELDS).empty_table()
            rows = rows.sort_by("vec_id")
            windows = queries["windows"].combine_chunks()
            query_idx, (tags, marks, lows, highs) = (
                windows.value_parent_indices(),
                windows.flatten().flatten(),
            )
            labels = pa.chunked_array(
                rows["label"].chunks + queries["label"].chunks
            ).combine_chunks()
            row_labels, labels = np.split(
                labels.dictionary_encode().indices.to_numpy(), [len(rows)]
            )
            window_idx, row_idx, scores = SortedLists(
                _quantise(rows["embedding"], dim, scale), row_labels
            ).search(
                _quantise(queries["embedding"], dim, scale),
                labels,
                np.stack([query_idx, lows, highs]),
                k,
                same_label=same_label,
            )
            window_cols = (
                column.take(window_idx)
                for column in (queries["vec_id"].take(query_idx), tags, marks)
            )
            return pa.table(
                [*window_cols, rows["vec_id"].take(row_idx), scores],
                list(_MATCH_FIELDS),
            )

        def group_by_cell(
            df: DataFrame,
            block_col: str,
            n_blocks: int,
            replica_col: str,
            n_replicas: int,
        ):
            return df.selectExpr(
                *(f"{column} AS {column}" for column in df.columns),
                f"pmod(xxhash64(vec_id), {n_blocks}) AS {block_col}",
                f"explode(sequence(0L, {n_replicas - 1}L)) AS {replica_col}",
            ).groupBy("row_block", "anchor_block")

        rows = group_by_cell(
            self.rows, "row_block", self.row_blocks, "anchor_block", self.anchor_blocks
        )
        queries = group_by_cell(
            anchors, "anchor_block", self.anchor_blocks, "row_block", self.row_blocks
        )
        return rows.cogroup(queries).applyInArrow(
            search_cell, ", ".join(f"{name} long" for name in _MATCH_FIELDS)
        )


def _filter_valid_vectors(
    vectors: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    is_finite = (
        f"forall(embedding, x -> (abs(double(x) * {scale}) < double('inf')) <=> true)"
    )
    return (
        vectors.select(
            F.col("vec_id").cast("long"),
            "label",
            "embedding",
            is_anchor.alias("is_anchor"),
        )
        .filter(f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}")
        .groupBy("vec_id")
        .agg(F.expr("min(struct(label, embedding, is_anchor)) AS least"))
        .select("vec_id", "least.*")
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
    scale: int = 256,
    block_values: int = 4_000_000,
) -> DataFrame:
    """Build training triplets from ``vec_id``, ``embedding`` and ``label``, for the rows matching ``is_anchor``.

    Each component ``x`` is quantised to ``floor(scale * x)``. Rows are ranked by descending inner product
    with the anchor, with ties broken by smaller id. An anchor's positives are the top ``n_positives`` other
    rows with its label. For each positive, up to ``n_negatives`` top rows with a different label and a score
    within the inclusive ``percent_range`` of the positive's score are returned with their ``rank``.

    Rows with a null id, label, vector or component, or a component that is not finite after scaling, are
    dropped. Rows are deduplicated by id, keeping the smallest by label and vector. Shorter vectors, including
    empty ones, are zero-padded, and scores saturate at 64 bits. Other columns are ignored, and empty input
    returns an empty result. A task holds about ``block_values`` components each of rows and anchors.
    """
    rows, metrics = materialize_with_metrics(
        _filter_valid_vectors(vectors, is_anchor, scale),
        rows="count(*)",
        anchors="greatest(count_if(is_anchor), 1)",
        width="greatest(max(size(embedding)), 1)",
    )
    rows_per_block = math.ceil(
        block_values / (metrics["width"] + n_positives * n_negatives)
    )
    anchor_blocks = math.ceil(metrics["anchors"] / rows_per_block)
    min_row_blocks = rows.sparkSession.sparkContext.defaultParallelism / anchor_blocks
    row_blocks = math.ceil(max(metrics["rows"] / rows_per_block, min_row_blocks))
    grid = _BlockGrid(
        rows.drop("is_anchor"), metrics["width"], scale, row_blocks, anchor_blocks
    )
    anchors = rows.filter("is_anchor").drop("is_anchor")
    rank_order = [F.desc("score"), "vec_id"]

    # Fetch one extra row because the anchor may be among its own top matches.
    unbounded_window = F.expr(
        f"array(struct(0L AS tag, 0L AS mark, {LOWEST}L AS low, {HIGHEST}L AS high))"
    )
    positive_candidates = grid.best(
        anchors.withColumn("windows", unbounded_window),
        n_positives + 1,
        same_label=True,
    )
    top_positives = top_k(
        positive_candidates.filter("vec_id != anchor_id"),
        ["anchor_id"],
        rank_order,
        n_positives,
        "rank",
    )

    low, high = (
        f"bigint(least(greatest({round_fn}(CAST(score AS decimal(19,0)) * {percent} / 100), {LOWEST}), {HIGHEST}))"
        for round_fn, percent in zip(("ceil", "floor"), percent_range)
    )
    windows = top_positives.groupBy("anchor_id").agg(
        F.expr(f"collect_list((vec_id, score, {low}, {high})) AS windows")
    )
    negative_candidates = grid.best(
        anchors.join(windows.toDF("vec_id", "windows"), "vec_id"),
        n_negatives,
        same_label=False,
    )
    return top_k(
        negative_candidates, ["anchor_id", "tag"], rank_order, n_negatives, "rank"
    ).selectExpr(
        "anchor_id",
        "tag AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "mark AS positive_score",
        "score AS negative_score",
    )
