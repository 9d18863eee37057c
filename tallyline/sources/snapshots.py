"""Atomic commits across multiple Parquet tables.

Plain Parquet has no transactions, so a commit writes new directories and then publishes one small manifest
file. Readers use the latest manifest, so they never see a partial commit. For each table, the manifest
lists a base directory and append logs partitioned by ``append_no``, each with its last committed number.
Nothing is overwritten or deleted. Only one writer is supported at a time; a concurrent writer fails.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyline.operators.joins import union_by_name
from tallyline.operators.versions import get_latest_rows, upsert
from tallyline.schemas import TABLE_SCHEMAS
from tallyline.session import run_concurrently
from tallyline.sources.files import Folder

Writer = Callable[[DataFrame, str], None]


def partitioned_by(*columns: str) -> Writer:
    """Return a partitioned writer that writes small partitions as one file and splits large ones across tasks."""
    return (
        lambda df, path: df.hint("rebalance", *columns)
        .write.partitionBy(*columns)
        .parquet(path)
    )


@dataclass(frozen=True)
class Change:
    """Replacements and appends by table name, plus the numeric progress markers (``marks``) committed with them.

    For tables in ``keys``, appended rows supersede all earlier rows with the same key. A DataFrame is
    written with its current partitioning unless its table has a custom writer in ``writers``.
    """

    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    append: Mapping[str, DataFrame] = field(default_factory=dict)
    keys: Mapping[str, Sequence[str]] = field(default_factory=dict)
    writers: Mapping[str, Writer] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def upsert(cls, name: str, df: DataFrame, key: Sequence[str] = ("id",)) -> "Change":
        return cls(append={name: df}, keys={name: key})

    def __or__(self, other: "Change") -> "Change":
        return Change(
            **{
                attr: {**value, **getattr(other, attr)}
                for attr, value in vars(self).items()
            }
        )


class SnapshotStore:
    """A snapshot of the tables under ``root``, taken when opened. A plain data directory is a store with no commits.

    With ``seed_dir``, the store inherits that directory's tables and marks without copying data, and records
    the location of the input tables. Any other job can therefore use ``root`` as its data directory.
    """

    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        self.spark = spark
        self.root = str(root)
        self._folder = Folder(spark, root)
        manifest = self._folder.newest_version("_snapshots") or {
            "version": 0,
            "inputs": [],
            "marks": {},
            "tables": {},
        }
        self.version = manifest["version"]
        self.marks = manifest["marks"]
        self._inputs = manifest["inputs"]
        self._tables = manifest["tables"]
        if (
            seed_dir is not None
            and (seed := SnapshotStore(spark, seed_dir))._folder.uri != self._folder.uri
        ):
            self._inputs = list(
                dict.fromkeys([seed._folder.uri, *seed._inputs, *self._inputs])
            )
            self._tables, self.marks = (
                seed._tables | self._tables,
                seed.marks | self.marks,
            )
        # True if inputs or tables inherited from the seed are not yet in this store's manifest.
        self.is_unsaved = (self._inputs, self._tables) != (
            manifest["inputs"],
            manifest["tables"],
        )

    @property
    def names(self) -> list[str]:
        """The names of the tables that jobs have written or modified."""
        return list(self._tables)

    def holds(self, name: str) -> bool:
        return name in self._tables

    def writes(self, name: str) -> int:
        """Return the number of times a table has been replaced or appended to."""
        return self._tables[name]["writes"] if self.holds(name) else 0

    def has_appends(self, name: str) -> bool:
        return self.holds(name) and bool(self._tables[name]["logs"])

    def has_upserts(self, name: str) -> bool:
        """Return whether the table has upserts, which require a join to merge on read."""
        return self.has_appends(name) and bool(self._tables[name]["key"])

    def base_path(self, name: str) -> str:
        """Return the table's base Parquet directory, as of its last replacement."""
        return self._tables[name]["base"]

    def input_path(self, name: str) -> str:
        """Resolve an input table's path, checking this directory and then its seed directories, nearest first."""
        folders = [self._folder.uri, *self._inputs]
        matches = (
            folder
            for folder in folders[:-1]
            if Folder(self.spark, folder).exists(f"{name}.parquet")
        )
        return f"{next(matches, folders[-1])}/{name}.parquet"

    def read(self, name: str, after_write: int = -1) -> DataFrame:
        """Read a table's current rows, optionally only those written after write number ``after_write``."""
        if not self.holds(name):
            if name not in TABLE_SCHEMAS:
                raise KeyError(f"{self.root} holds no table {name}")
            return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
                self.input_path(name)
            )
        table = self._tables[name]
        schema = StructType.fromJson(table["schema"])
        base_paths = (
            [table["base"]]
            if table["base"] and table["base_write"] > after_write
            else []
        )
        df = (
            self.spark.read.schema(schema)
            .parquet(*base_paths)
            .filter(str(bool(base_paths)))
        )
        if table["logs"]:
            log_reader = self.spark.read.schema(
                StructType.fromJson(table["schema"]).add("append_no", "integer")
            )
            appended = union_by_name(
                log_reader.parquet(log_path).filter(
                    f"append_no > {after_write} AND append_no <= {last_committed}"
                )
                for log_path, last_committed in table["logs"].items()
            )
            if key := table["key"]:
                df = upsert(
                    df,
                    get_latest_rows(appended, key, "append_no").drop("append_no"),
                    key,
                    appended,
                )
            else:
                df = df.unionByName(appended.drop("append_no"))
        return df.select(schema.names)

    def commit(self, change: Change) -> None:
        """Write all tables in a change and publish them atomically."""
        names = [*change.replace, *change.append]
        entries = run_concurrently(
            self.spark, [partial(self._write, change, name) for name in names]
        )
        tables = self._tables | dict(zip(names, entries))
        marks = {**self.marks, **change.marks}
        manifest = {
            "version": self.version + 1,
            "inputs": self._inputs,
            "marks": marks,
            "tables": tables,
        }
        self._folder.publish_version("_snapshots", manifest)
        self.version, self.marks, self._tables, self.is_unsaved = (
            self.version + 1,
            marks,
            tables,
            False,
        )

    def _write(self, change: Change, name: str) -> dict:
        """Write one table from a change and return its entry for the next manifest."""
        write_no = self.writes(name) + 1
        path = f"{self._folder.uri}/{name}/{uuid4().hex[:12]}"
        if name in change.replace:
            df = change.replace[name]
            entry = {"base": path, "base_write": write_no, "logs": {}, "key": None}
        else:
            df = change.append[name]
            entry = {"base": None, "base_write": 0, "logs": {}, "key": None}
            if self.holds(name) or name in TABLE_SCHEMAS:
                entry = self._tables.get(name) or entry | {
                    "base": self.input_path(name)
                }
                schema = (
                    StructType.fromJson(entry["schema"])
                    if self.holds(name)
                    else TABLE_SCHEMAS[name]
                )
                # The union widens column types, and the Parquet files are read back with the widened schema.
                df = (
                    self.spark.read.schema(schema)
                    .parquet()
                    .filter("false")
                    .unionByName(df)
                )
            log_path = self._claim(list(entry["logs"])[-1:], path, write_no)
            entry = entry | {
                "logs": entry["logs"] | {log_path: write_no},
                "key": change.keys.get(name, entry["key"]),
            }
            path = f"{log_path}/append_no={write_no}"
        if name in change.writers:
            change.writers[name](df, path)
        else:
            df.write.parquet(path)
        return entry | {"writes": write_no, "schema": df.schema.jsonValue()}

    def _claim(self, latest_logs: list[str], new_log: str, write_no: int) -> str:
        """Reserve ``write_no`` in an append log and return the log's path.

        Reuses the latest log unless it belongs to another store or an interrupted run already reserved the number.
        """
        own_logs = (
            log for log in latest_logs if log.rsplit("/", 2)[0] == self._folder.uri
        )
        log_path = next(
            (
                log
                for log in own_logs
                if not Folder(self.spark, log).exists(f"_claims/{write_no}")
            ),
            new_log,
        )
        Folder(self.spark, log_path).create_text(f"_claims/{write_no}", "")
        return log_path
