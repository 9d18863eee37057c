"""Export each day's metrics as one JSON document at ``daily/<date>/aggregates.json``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.times import iso_micros
from tallyline.sources.files import Folder, WorkFolder
from tallyline.sources.tables import empty_table

# Each day has only a few metric rows, so a few tasks can write all days regardless of cluster size.
WRITERS_PER_DAY = 8

_DOCUMENT_SCHEMA = "array<struct<date: date, metric_name: string, metric_value: double, computed_at: string>>"


def _file_path(day: str) -> str:
    return f"daily/{day}/aggregates.json"


def export_days(metrics: DataFrame, export_root: str) -> None:
    """Write or overwrite one JSON array per day in ``metrics``, sorted by metric name.

    Executors write the documents to a staging folder. Spark does not support custom file names, so
    each completed file is then renamed to its final path.
    """
    spark = metrics.sparkSession
    entries = metrics.select(
        F.col("metric_date").cast("string").alias("date"),
        "metric_name",
        "metric_value",
        iso_micros("computed_at").alias("computed_at"),
    )
    document = """to_json(sort_array(collect_list(struct(date, metric_name, metric_value, computed_at))),
                          map('ignoreNullFields', 'false')) AS document"""
    documents = (
        entries.repartition(WRITERS_PER_DAY, "date")
        .groupBy("date")
        .agg(F.expr(document))
    )
    root = Folder(spark, export_root)
    with WorkFolder(spark, export_root, "_staging") as staging:
        documents.write.partitionBy("date").text(
            f"{staging.path}/days", compression="none"
        )
        for part_file in staging.find("days/date=*/part-*"):
            day = part_file.split("/")[1].removeprefix("date=")
            root.rename(f"{staging.name}/{part_file}", _file_path(day), replace=True)


def read_export(spark: SparkSession, export_root: str) -> DataFrame:
    """Read the exported documents, returning one row per array element."""
    if Folder(spark, export_root).exists("daily"):
        files = spark.read.text(
            f"{export_root}/daily",
            wholetext=True,
            recursiveFileLookup=True,
            pathGlobFilter="aggregates.json",
        )
        documents = files.selectExpr(
            "substring_index(_metadata.file_path, '/', -3) AS file_path", "value"
        )
    else:
        documents = empty_table(spark, "file_path string, value string")
    entries = documents.selectExpr(
        "file_path",
        f"posexplode(from_json(value, '{_DOCUMENT_SCHEMA}')) AS (position, entry)",
    )
    return entries.selectExpr(
        "file_path",
        "position + 1 AS entry_no",
        "entry.date AS metric_date",
        "entry.metric_name",
        "entry.metric_value",
        "entry.computed_at",
    )
