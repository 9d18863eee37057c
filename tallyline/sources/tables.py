"""Read and write tables using their declared schemas."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.functions.times import on_days
from tallyline.schemas import TABLE_SCHEMAS
from tallyline.sources.files import Folder
from tallyline.sources.snapshots import SnapshotStore


@dataclass(frozen=True)
class Location:
    """The path, format and options of a Spark source or sink. JDBC and Kafka need no path."""

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


def table_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    """Return a table's path in a data directory. The path may be a single file or a directory of files."""
    return f"{data_dir}/{name}.{file_format}"


def input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve the path of a read-only input table, such as the API requests."""
    return SnapshotStore(spark, data_dir).input_path(name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory, which may be the output directory of a job that modified it."""
    return SnapshotStore(spark, data_dir).read(name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same snapshot of a data directory, in the given order."""
    return list(map(SnapshotStore(spark, data_dir).read, names))


def read_requests(
    spark: SparkSession, data_dir: str, *operations: str, source: Location | None = None
) -> DataFrame:
    """Read the API requests for the given operations from ``source``, defaulting to the data directory."""
    source = source or Location(input_path(spark, data_dir, "api_requests"))
    requests = spark.read.load(
        source.path, source.format, TABLE_SCHEMAS["api_requests"], **source.options
    )
    return requests.where(F.col("operation").isin(*operations))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    return spark.read.schema(schema).parquet().where("false")


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, with size statistics available to the optimizer."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def read_if_present(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if Folder(spark, path).exists()
        else empty_table(spark, schema)
    )


def stream_files(spark: SparkSession, source: Location, schema: str) -> DataFrame:
    """Read a directory or a single file as a stream, oldest file first."""
    path = str(source.path)
    if Folder(spark, path).is_file():
        # Spark's file stream source only accepts directories and glob patterns.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return (
        spark.readStream.format(source.format)
        .options(**source.options)
        .schema(schema)
        .load(path)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an input table from a data directory as a stream."""
    return stream_files(
        spark,
        Location(input_path(spark, data_dir, name), options=options or {}),
        TABLE_SCHEMAS[name],
    )


def append_new(
    rows: DataFrame, path: str, key: Sequence[str], day: str | None = None
) -> DataFrame:
    """Idempotently append rows whose key is not yet in a Parquet table, and return the table.

    If ``day`` is given, the table is partitioned by that column and only the partitions of the incoming
    rows are checked for existing keys. The key must uniquely determine ``day``.
    """
    spark, schema = rows.sparkSession, rows.schema
    if Folder(spark, path).exists():
        existing = spark.read.schema(schema).parquet(path)
        if day:
            existing = existing.where(
                on_days(
                    day, [value for (value,) in rows.select(day).distinct().collect()]
                )
            )
        rows = rows.join(existing, list(key), "left_anti")
    (rows.hint("rebalance", day).write.partitionBy(day) if day else rows.write).mode(
        "append"
    ).parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)
