"""Read server log files: plain or compressed text, one folder per server.

A server's files are ordered by the numbers in their names, such as ``access.2025-04-11.3.log.gz``.
The active file sorts last, whether it has the next number or none yet. Each folder is named after the
percent-encoded server ID, optionally prefixed with ``instance_id=``.

Line numbers are assigned without a sort: each task counts its lines and the driver accumulates the
counts. Like Spark's own file listing, this keeps one entry per file and split on the driver.
"""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.joins import lookup
from tallyline.sources.scratch import materialize
from tallyline.sources.tables import empty_table, create_local_dataframe

_COMPRESSED = re.compile(r"\.(gz|bz2)$")
# Size of the byte order mark, which the text reader strips.
_BOM_BYTES = 3


class LogFile(NamedTuple):
    """Log file metadata.

    ``key`` is the per-server sort key and is unchanged by compression. ``stamp`` changes whenever the file does.
    """

    key: str
    is_compressed: bool
    path: str
    uri: str
    stamp: str


def list_log_files(spark: SparkSession, logs_dir: str) -> dict[str, list[LogFile]]:
    """List each server's non-empty files in order. While a file is being compressed, use the uncompressed copy."""
    listing = spark.read.format("binaryFile").load(
        str(logs_dir), recursiveFileLookup=True
    )
    fingerprint_expr = "concat_ws(' ', path, length, unix_millis(modificationTime))"
    files_by_server = {}
    for path, uri, fingerprint in listing.selectExpr(
        "path", "_metadata.file_path", fingerprint_expr
    ).collect():
        *_, folder, name = path.split("/")
        stem, is_compressed = _COMPRESSED.subn("", name)
        sort_key = (
            "".join(f".{number:0>20}" for number in re.findall("[0-9]+", stem)) + "~"
        )
        files = files_by_server.setdefault(
            unquote(folder.removeprefix("instance_id=")), {}
        )
        if sort_key in files and _COMPRESSED.sub(
            "", files[sort_key].path
        ) != _COMPRESSED.sub("", path):
            raise ValueError(
                f"the names of {files[sort_key].path} and {path} do not tell their order"
            )
        if sort_key not in files or not is_compressed:
            files[sort_key] = LogFile(
                sort_key, bool(is_compressed), path, uri, fingerprint
            )
    return {
        server: sorted(files.values())
        for server, files in sorted(files_by_server.items())
    }


def read_lines(
    spark: SparkSession,
    files_by_server: Mapping[str, Sequence[LogFile]],
    prior_line_counts: Mapping[str, int],
) -> tuple[DataFrame, dict[str, range]]:
    """Return ``(instance_id, line_no, line_text)`` rows and the line number range of each server's last file.

    Each server's numbering continues from ``prior_line_counts``. Only a line feed terminates a line, and
    an unterminated final line in a server's active file is skipped.
    """
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path)
        for files in files_by_server.values()
        for file in files
    ]
    if not paths:
        return (
            empty_table(spark, "instance_id string, line_no bigint, line_text string"),
            {},
        )
    metadata = [
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
    ]
    lines = spark.read.text(paths, lineSep="\n").select(
        "value", *metadata, F.monotonically_increasing_id().alias("id")
    )
    lines, splits_by_file = materialize(lines), {}
    agg_exprs = map(
        F.expr,
        [
            "min(id) AS first_id",
            "count(*) AS lines",
            "sum(octet_length(value) + 1) AS bytes",
        ],
    )
    for split in sorted(
        lines.groupBy("file_path", "file_size", "file_block_start")
        .agg(*agg_exprs)
        .collect()
    ):
        splits_by_file.setdefault(split.file_path, []).append(split)

    offsets = []
    line_counts = Counter(prior_line_counts)
    last_file_ranges = {}
    for server, files in files_by_server.items():
        for file in files:
            splits, first_line = (
                splits_by_file.get(file.uri, []),
                line_counts[server] + 1,
            )
            size_diff = (
                splits[0].file_size - sum(split.bytes for split in splits)
                if splits
                else 0
            )
            has_partial_line = (
                file is files[-1]
                and not file.is_compressed
                and size_diff not in (0, _BOM_BYTES)
            )
            last_file_ranges[server] = range(
                first_line,
                first_line + sum(split.lines for split in splits) - has_partial_line,
            )
            for split in splits:
                offset = line_counts[server] + 1 - split.first_id
                offsets.append(
                    (
                        file.uri,
                        split.file_block_start,
                        server,
                        offset,
                        last_file_ranges[server].stop,
                    )
                )
                line_counts[server] += split.lines
    schema = "file_path string, file_block_start bigint, instance_id string, shift bigint, stop bigint"
    joined = lookup(
        lines,
        create_local_dataframe(spark, offsets, schema),
        ["file_path", "file_block_start"],
        "inner",
    )
    columns = (
        "instance_id",
        "id + shift AS line_no",
        "make_valid_utf8(value) AS line_text",
    )
    return joined.filter("id + shift < stop").selectExpr(*columns), last_file_ranges


def read_request_log(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Read all log lines under ``logs_dir``, each with its ``instance_id`` and per-server ``line_no``."""
    return read_lines(spark, list_log_files(spark, logs_dir), {})[0]
