"""Bucketed, sorted Parquet tables that can be joined repeatedly without being shuffled.

Each bucket is processed by one task, so a hot key would cause skew. To avoid this, each key's rows are
numbered and split into pages, and the table is bucketed by key and page. A small companion table lists
the keys that span multiple pages.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.ordered import with_row_number
from tallyline.sources.snapshots import Change, SnapshotStore

PAGE_ROWS = 100_000


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through its catalog. The table is external, so dropping it keeps its files.
    """
    name = f"bucketed_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class BucketedTable:
    """A store table bucketed by ``key``. For non-unique keys, ``number`` names a 1-based row number column."""

    name: str
    key: str
    number: str | None = None

    @property
    def _columns(self) -> list[str]:
        return [self.key, "page"] if self.number else [self.key]

    def replaced_by(
        self,
        df: DataFrame,
        num_buckets: int,
        order_by: Sequence[Column | str] = (),
        page_size: int = PAGE_ROWS,
    ) -> Change:
        """Return a change that overwrites the table with ``df``, writing one sorted file per bucket.

        If ``number`` is set, each key's rows are numbered by ``order_by``.
        """

        def write_bucketed(output_df: DataFrame, path: str) -> None:
            writer = (
                output_df.repartition(num_buckets, *self._columns)
                .write.format("parquet")
                .option("path", path)
            )
            with _temporary_catalog_table(df.sparkSession) as temp_table:
                writer.bucketBy(num_buckets, self._columns).sortBy(
                    self._columns
                ).saveAsTable(temp_table)

        tables = {self.name: df}
        if self.number:
            page = F.expr(f"({self.number} - 1) DIV {page_size}")
            last_pages = df.groupBy(self.key).agg(
                F.expr(f"(count(*) - 1) DIV {page_size} AS last_page")
            )
            tables[self.name] = with_row_number(
                df, [self.key], order_by, self.number
            ).withColumn("page", page)
            tables[f"{self.name}_pages"] = last_pages.filter("last_page > 0")
        return Change(
            replace=tables,
            writers={self.name: write_bucketed},
            marks={f"buckets of {self.name}": num_buckets},
        )

    def read(self, store: SnapshotStore) -> DataFrame:
        """Read the table with its bucketing metadata, regardless of which session wrote it."""
        columns = ", ".join(self._columns)
        path = store.base_path(self.name).replace("\\", r"\\").replace("'", r"\'")
        schema = ", ".join(map(" ".join, store.read(self.name).dtypes))
        with _temporary_catalog_table(store.spark) as temp_table:
            store.spark.sql(
                f"CREATE TABLE {temp_table} ({schema}) USING parquet CLUSTERED BY ({columns}) SORTED BY ({columns}) "
                f"INTO {store.marks[f'buckets of {self.name}']} BUCKETS LOCATION '{path}'"
            )
            return store.spark.table(temp_table)

    def joined_to(
        self, probe_df: DataFrame, store: SnapshotStore, how: str = "inner"
    ) -> DataFrame:
        """Join ``probe_df``, whose keys must be unique, to the table. Only the probe side is shuffled or broadcast."""
        if self.number:
            probe_df = probe_df.join(
                store.read(f"{self.name}_pages"), self.key, "left"
            ).selectExpr(
                "* EXCEPT (last_page)",
                "explode(sequence(0L, coalesce(last_page, 0))) AS page",
            )
        return probe_df.join(self.read(store), self._columns, how).drop("page")
