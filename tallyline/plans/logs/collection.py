"""Incremental ingestion of server log files into one table, loading each line exactly once with a stable ID.

File names cannot identify new data, because rotation renames and compresses files that were already loaded.
Progress is tracked by line offset instead. All but a server's newest file are *sealed* and never read again.
Each load reads from the start of the previously newest (*open*) file, even if it has been renamed, and keeps
only the lines after the last loaded offset.
"""

from collections.abc import Mapping, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.joins import lookup, union_by_name
from tallyline.operators.logs import failures
from tallyline.operators.logs.parsing import ENTRY_COLUMNS, parse_access_log
from tallyline.plans.logs.alerts import build_alert_change
from tallyline.sources.log_files import LogFile, list_log_files, read_lines
from tallyline.sources.scratch import materialize, resolve_output_folder, scratch_scope
from tallyline.sources.snapshots import Change, SnapshotStore, partitioned_by
from tallyline.sources.tables import create_local_dataframe

ENTRIES = "request_log"
QUARANTINE = "request_log_quarantine"
ALERTS = "request_log_alerts"
# A ``line_id`` packs the line number into the low ``LINE_BITS`` bits and the server number into the high bits.
LINE_BITS = 40

_PROGRESS_TABLE = "request_log_progress"
_PROGRESS_SCHEMA = (
    "instance_id string, server_no bigint, sealed_keys array<string>, open_key string, open_stamp string, "
    "lines_before_open bigint, lines bigint, last_digest bigint"
)


class Progress(NamedTuple):
    """A server's ingestion checkpoint. ``sealed_keys`` lists only the newest sealed file and those that still exist."""

    instance_id: str
    server_no: int
    sealed_keys: Sequence[str] = ()
    open_key: str = ""
    open_stamp: str = ""
    lines_before_open: int = 0
    lines: int = 0
    last_digest: int | None = None

    def unsealed(self, files: Sequence[LogFile]) -> list[LogFile]:
        newest_sealed = max(self.sealed_keys, default="")
        return [file for file in files if file.key > newest_sealed]

    def late(self, files: Sequence[LogFile]) -> list[LogFile]:
        """Return late-arriving files older than the newest sealed file. Loading them would renumber later lines."""
        expected_keys = {
            *self.sealed_keys,
            *(file.key for file in self.unsealed(files)),
        }
        return [file for file in files if file.key not in expected_keys]

    def lines_before(self, first_file: LogFile) -> int:
        """Return the line offset of the first unsealed file, which is the open file unless that was deleted."""
        return self.lines_before_open if first_file.key <= self.open_key else self.lines

    def advanced(
        self, files: Sequence[LogFile], open_lines: range, digests: Mapping[tuple, int]
    ) -> "Progress":
        *older, newest = files
        sealed = {file.key for file in older} | {max(self.sealed_keys, default="")}
        sealed |= {self.open_key} if self.open_key < newest.key else set()
        last_line_no = open_lines.stop - 1
        digest = digests.get((self.instance_id, last_line_no), self.last_digest)
        return Progress(
            *self[:2],
            sorted(sealed),
            newest.key,
            newest.stamp,
            open_lines.start - 1,
            last_line_no,
            digest,
        )


def _collect_line_digests(
    lines: DataFrame, line_keys: set[tuple[str, int]]
) -> dict[tuple[str, int], int]:
    keys_df = create_local_dataframe(
        lines.sparkSession, list(line_keys), "instance_id string, line_no bigint"
    )
    digests_df = lines.join(keys_df, keys_df.columns, "left_semi").selectExpr(
        *keys_df.columns, "xxhash64(line_text)"
    )
    return {
        (server, line_no): digest for server, line_no, digest in digests_df.collect()
    }


def _build_line_change(
    store: SnapshotStore, lines: DataFrame, size: int, threshold: int
) -> Change:
    parsed = materialize(
        parse_access_log(lines).selectExpr("*", f"line_id % {2**LINE_BITS} AS line_no")
    )
    entries = parsed.filter("is_entry").selectExpr(
        "* EXCEPT (corrupt_line)", "CAST(logged_at AS date) AS log_date"
    )
    appends = {
        ENTRIES: entries,
        QUARANTINE: parsed.filter("NOT is_entry").drop(*ENTRY_COLUMNS),
    }
    alert_change = build_alert_change(store, ALERTS, entries, size, threshold)
    return (
        Change(append=appends, writers={ENTRIES: partitioned_by("log_date")})
        | alert_change
    )


def load_new_lines(
    store: SnapshotStore, logs_dir: str, size: int, threshold: int
) -> None:
    """Write new log lines, their alerts and the updated checkpoints in a single commit.

    Late-arriving files are skipped. If the last loaded line of a server's open file no longer matches its checkpoint,
    that server is deferred to a later load. Both cases raise ``ValueError`` after the remaining data is committed.
    """
    spark = store.spark
    files_by_server = list_log_files(store.spark, logs_dir)
    progress = {
        row[0]: Progress(*row)
        for row in (
            store.read(_PROGRESS_TABLE).collect()
            if store.holds(_PROGRESS_TABLE)
            else []
        )
    }
    server_numbers = count(len(progress))
    progress |= {
        server: Progress(server, next(server_numbers))
        for server in files_by_server
        if server not in progress
    }
    late_files = {
        server: progress[server].late(files)
        for server, files in files_by_server.items()
    }
    pending_files = {
        server: progress[server].unsealed(files)
        for server, files in files_by_server.items()
    }
    pending_files = {
        server: files
        for server, files in pending_files.items()
        if files
        and (
            late_files[server]
            or [file.stamp for file in files] != [progress[server].open_stamp]
        )
    }
    if not pending_files and store.holds(_PROGRESS_TABLE) and not store.is_unsaved:
        return

    start_offsets = {
        server: progress[server].lines_before(files[0])
        for server, files in pending_files.items()
    }
    lines, open_lines = read_lines(spark, pending_files, start_offsets)
    boundary_keys = {
        (server, line_no)
        for server in pending_files
        for line_no in (progress[server].lines, open_lines[server].stop - 1)
    }
    digests = _collect_line_digests(lines, boundary_keys)
    resume_offsets = []
    errors = []
    for server in pending_files:
        checkpoint = progress[server]
        errors += [
            f"{file.path} came after newer files and is left out"
            for file in late_files[server]
        ]
        if (
            start_offsets[server] == checkpoint.lines
            or digests.get((server, checkpoint.lines)) == checkpoint.last_digest
        ):
            resume_offsets.append(
                (server, checkpoint.server_no << LINE_BITS, checkpoint.lines)
            )
            progress[server] = checkpoint.advanced(
                files_by_server[server], open_lines[server], digests
            )
        else:
            errors.append(
                f"the files of {server} do not continue its line {checkpoint.lines}"
            )
    offsets_df = create_local_dataframe(
        spark, resume_offsets, "instance_id string, first_id bigint, loaded bigint"
    )
    new_lines = lookup(lines, offsets_df, "instance_id", "inner").filter(
        "line_no > loaded"
    )
    new_lines = new_lines.selectExpr(
        "first_id + line_no AS line_id", "instance_id", "line_text"
    )
    change = _build_line_change(store, new_lines, size, threshold)
    store.commit(
        change
        | Change(
            replace={
                _PROGRESS_TABLE: create_local_dataframe(
                    spark, list(progress.values()), _PROGRESS_SCHEMA
                )
            }
        )
    )
    if errors:
        raise ValueError("; ".join(errors))


def read_ingested_lines(store: SnapshotStore) -> DataFrame:
    """Return all ingested lines, including quarantined ones, with any ``alert`` they raised or cleared."""
    entries_with_alerts = store.read(ENTRIES).join(
        store.read(ALERTS).select("line_id", "alert"), "line_id", "left"
    )
    columns = (
        "instance_id",
        "line_no",
        "is_entry",
        *ENTRY_COLUMNS,
        "corrupt_line",
        "alert",
    )
    return union_by_name([entries_with_alerts, store.read(QUARANTINE)]).select(*columns)


def ingest_log_files(
    spark: SparkSession,
    logs_dir: str,
    output_dir: str | None = None,
    *,
    data_dir: str | None = None,
    size: int = failures.WINDOW_CALLS,
    threshold: int = failures.FAILURE_THRESHOLD,
) -> DataFrame:
    """Incrementally ingest a directory of plain, compressed and rotated log files and return all ingested lines.

    Entries, quarantined lines and failure alerts go to separate tables. ``output_dir`` can then serve as the data
    directory for the log reports. Pass ``data_dir`` to make the shop's tables available to reports that need them.
    """
    store = SnapshotStore(
        spark, resolve_output_folder(spark, output_dir, "log-files"), data_dir
    )
    with scratch_scope(spark):
        load_new_lines(store, logs_dir, size, threshold)
    return read_ingested_lines(store)
