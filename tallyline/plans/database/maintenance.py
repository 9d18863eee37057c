"""Maintenance jobs that audit and copy the relational tables and compact job output."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import constraints
from tallyline.plans.steps import save_table
from tallyline.schemas import ENTITY_TABLES
from tallyline.sources.event_table import ADDED_EVENTS, EVENTS
from tallyline.sources.files import Folder
from tallyline.sources.scratch import resolve_output_folder
from tallyline.sources.snapshots import Change, SnapshotStore, partitioned_by
from tallyline.sources.tables import Location, read_tables, create_local_dataframe
from tallyline.sources.transfer import copy_tables, load_table


def _resolve_location(spark: SparkSession, location: Location) -> tuple[str, str]:
    return location.format, (
        location.options["url"]
        if location.format == "jdbc"
        else Folder(spark, location.path).uri
    )


def check_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return all violations of the tables' declared constraints."""
    tables = dict(zip(ENTITY_TABLES, read_tables(spark, data_dir, *ENTITY_TABLES)))
    return save_table(
        constraints.check_constraints(tables), output_dir, "constraint_violations"
    )


def copy_entity_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: Location | None = None,
    target: Location | None = None,
) -> DataFrame:
    """Copy the tables between any two formats (both Parquet by default) and return a per-column comparison."""
    source = source or Location(data_dir)
    target = target or Location(resolve_output_folder(spark, output_dir, "copy"))
    if _resolve_location(spark, source) == _resolve_location(spark, target):
        raise ValueError("the copy would replace its own source")
    source_tables = {name: load_table(spark, source, name) for name in ENTITY_TABLES}
    return constraints.compare_copies(source_tables, copy_tables(source_tables, target))


def compact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact tables with appended data, dropping superseded rows, and return file counts before and after.

    Each micro-batch adds files that must be merged on read, so run this periodically between streaming runs.
    Date partitioning is preserved. The event table is compacted separately by ``compact_event_table``.
    """
    store = SnapshotStore(spark, data_dir)
    names = [
        name
        for name in store.names
        if store.has_appends(name) and name not in (EVENTS, ADDED_EVENTS)
    ]
    tables = {name: store.read(name) for name in names}
    writers = {
        name: partitioned_by(*{"event_date", "log_date"} & {*tables[name].columns})
        for name in names
    }
    if names:
        store.commit(Change(replace=tables, writers=writers))
    file_counts = [
        (name, len(tables[name].inputFiles()), len(store.read(name).inputFiles()))
        for name in names
    ]
    return create_local_dataframe(
        spark, file_counts, "table_name string, files_before int, files_after int"
    )
