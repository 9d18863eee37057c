"""DataFrame and column helpers shared by the text operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def whole_text(column: Column | str = "text") -> Column:
    """Sanitize a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def row_key(*extra_cols: Column | str) -> Column:
    """Build a key from ``doc_id`` and a content hash. Only exact duplicates share it, even with null or repeated ids."""
    return F.struct(F.col("doc_id"), F.xxhash64("text", *extra_cols).alias("digest"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already configures a size."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")


def make_arrow_udf(function: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF from a Python function that maps Arrow arrays to an Arrow array."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        return function(*columns)

    return F.arrow_udf(process_batch, return_type)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct returned by a Python UDF into top-level columns, overwriting columns of the same name."""
    limit_arrow_batch_size(df.sparkSession)
    temp_col = "_" * (1 + max(map(len, df.columns)))
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def pack_columns(df: DataFrame, exclude: Sequence[str]) -> Column:
    """Pack all columns except ``exclude`` into a struct to avoid name collisions with intermediate columns."""
    return F.struct(
        *(f"`{name.replace('`', '``')}`" for name in df.drop(*exclude).columns)
    )


def filter_documents(
    docs: DataFrame, classify: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the original rows whose text ``classify`` flags as ``kept``."""
    return (
        classify(docs.select(pack_columns(docs, ()).alias("row"), "text"))
        .filter("kept")
        .select("row.*")
    )


def count_below(bounds: Sequence, value: Column) -> Column:
    """Count the sorted ``bounds`` that are less than ``value`` using binary search. Return 0 for null."""
    if not bounds:
        return F.lit(0)
    bounds_array = F.lit(list(bounds))
    steps = F.lit([1 << power for power in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.try_element_at(bounds_array, acc + step) < value, acc + step
        ).otherwise(acc),
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by lowest id hash, returning ``doc_id``, ``text`` and ``label``.

    Null labels are ignored, and conflicting labels resolve to the minimum. Every row of ``docs`` with a
    duplicate id counts toward the limit, so both the broadcast and the result are bounded.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    labelled_counts = (
        docs.groupBy("doc_id")
        .agg(F.count("*").alias("rows"))
        .join(doc_labels, "doc_id")
    )
    candidates = (
        labelled_counts.filter(F.col("rows") <= max_rows)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        .toArrow()
    )
    sample_table = candidates.slice(
        0, int((candidates["rows"].to_numpy().cumsum() <= max_rows).sum())
    ).drop_columns("rows")
    sampled_labels = docs.sparkSession.createDataFrame(sample_table)
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
