"""Detect credentials in text and distinguish live secrets from examples by their owner count.

A regex cannot distinguish a tutorial key from a leaked one, but its distribution can: an example appears
under many unrelated owners, while a leaked credential stays with one owner, however many of their
repositories contain it. Each candidate is therefore hashed map-side, and distinct repositories and owners
are counted per hash across the corpus. Neither texts nor secret values are shuffled.
"""

import math
import re
from collections import Counter
from hashlib import blake2b
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.columns import (
    make_arrow_udf,
    limit_arrow_batch_size,
    pack_columns,
    whole_text,
)
from tallyline.operators.joins import lookup
from tallyline.session import register_module_by_value
from tallyline.sources.scratch import materialize

register_module_by_value(__name__)

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"
# A fork or a mirror gives a leaked credential a second owner.
MAX_OWNERS = 2
MIN_BITS_PER_CHARACTER = 2.5


class Detector(NamedTuple):
    """A detection rule. The last group of ``pattern`` is a candidate if it has at least ``min_length`` characters.

    ``clue`` is a much faster RE2 prefilter; ``pattern`` runs only on texts that match it.
    """

    kind: str
    clue: str
    pattern: str
    min_length: int = 0


# Formats that are always reported, regardless of owner count.
BASE_DETECTORS = (
    Detector(
        "assign",
        "(?i)passw|secret|token|api_?key",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
    ),
    Detector("access", "AKIA", "(AKIA[A-Z0-9]{12,})"),
    Detector("hex", "[0-9a-f]{32}", "([0-9a-f]{32,})"),
)
# Formats that also occur in documentation and ordinary identifiers. They are reported only if classified as live.
HEURISTIC_DETECTORS = (
    Detector(
        "prefixed",
        "gh[opsur]_|glpat-|xox[abps]-|[rs]k_live_|AIza",
        r"(?<![\w-])((?:gh[opsur]_|glpat-|xox[abps]-|[rs]k_live_|AIza)[\w-]{20,})",
    ),
    Detector("jwt", "eyJ", r"(?<![\w-])(eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{16,})"),
    Detector("bearer", "Bearer ", r"\bBearer ([\w.~+/=-]{20,})"),
    Detector("url_password", r"://[^ /@]+@", r"://[^\s/:@]++:([^\s/@]{8,}+)@"),
    Detector(
        "private_key",
        "PRIVATE KEY-----",
        r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]{64,}+)-----END",
    ),
    Detector(
        "random",
        "[A-Za-z0-9+/]{32}",
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*+\d)(?=[A-Z0-9+/]*+[a-z])(?=[a-z0-9+/]*+[A-Z])([A-Za-z0-9+/]{32,}={0,2})",
    ),
)
BASE_KINDS = tuple(detector.kind for detector in BASE_DETECTORS)
# Substrings that mark a value as a placeholder.
_PLACEHOLDER_PATTERN = re.compile(
    "example|sample|dummy|placeholder|change_?me|your|redacted|xxxx|12345678",
    re.IGNORECASE,
)

_CANDIDATES_SCHEMA = "array<struct<kind string, start long, end long, digest binary, looks_live boolean>>"
_CANDIDATE_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "digest": pa.binary(),
        "looks_live": pa.bool_(),
    }
)


def looks_live(value: str) -> bool:
    """Return whether a value meets the Shannon entropy threshold and contains no placeholder marker."""
    entropy_bits = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    )
    return entropy_bits >= MIN_BITS_PER_CHARACTER * len(
        value
    ) and not _PLACEHOLDER_PATTERN.search(value)


def _scan_text(text: str, detectors: list[Detector]) -> list[tuple]:
    """Return candidates sorted by start, then detector order. Skip heuristic matches that overlap an earlier match."""
    candidates, covered = [], bytearray(len(text))
    for detector in detectors:
        for match in re.finditer(detector.pattern, text, re.ASCII):
            value, (start, end) = match[match.lastindex], match.span(match.lastindex)
            if len(value) >= detector.min_length and (
                detector.kind in BASE_KINDS or covered.find(1, start, end) < 0
            ):
                covered[start:end] = b"\1" * len(value)
                digest = blake2b(value.encode(), digest_size=16).digest()
                candidates.append(
                    (detector.kind, start, end, digest, looks_live(value))
                )
    return sorted(candidates, key=itemgetter(1))


def _scan_batch(texts: pa.Array) -> pa.Array:
    row_detectors = [[] for _ in range(len(texts))]
    for detector in BASE_DETECTORS + HEURISTIC_DETECTORS:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.clue)
        ).to_pylist():
            row_detectors[row].append(detector)
    candidates = [
        detectors and _scan_text(texts[row].as_py(), detectors)
        for row, detectors in enumerate(row_detectors)
    ]
    return pa.array(candidates, pa.list_(_CANDIDATE_ARROW_TYPE))


def count_repositories_and_owners(occurrences: DataFrame) -> DataFrame:
    """Count the distinct ``repositories`` and ``owners`` for each ``digest``.

    To limit skew, the first aggregation distributes a hot digest by repository; the second sees one row per owner.
    """
    per_owner = occurrences.groupBy("digest", "owner").agg(
        F.count_distinct(F.struct("repository")).alias("held")
    )
    return per_owner.groupBy("digest").agg(
        F.sum("held").alias("repositories"), F.count("*").alias("owners")
    )


def _find_secrets_by_row(
    docs: DataFrame,
    key: Column,
    repository: Column | str,
    owner: Column | str,
    max_owners: int,
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    scanned = docs.select(
        key,
        repository,
        owner,
        make_arrow_udf(_scan_batch, _CANDIDATES_SCHEMA)(whole_text()),
    )
    scanned = scanned.toDF("key", "repository", "owner", "found")
    rows = materialize(scanned.withColumn("row", F.monotonically_increasing_id()))
    occurrences = rows.selectExpr(
        "row", "key", "repository", "owner", "posexplode(found) AS (place, one)"
    ).selectExpr("* EXCEPT (one)", "one.*")
    verdict = f"CASE WHEN owners > {max_owners} THEN '{EXAMPLE}' WHEN looks_live THEN '{LIVE}' ELSE '{PLACEHOLDER}' END"
    secret = "struct(kind, start, end, verdict, repositories, owners) AS secret"
    reported = (
        f"IF(kind IN {BASE_KINDS} OR verdict = '{LIVE}', struct(place, {secret}), NULL)"
    )
    classified = (
        lookup(
            occurrences, count_repositories_and_owners(occurrences), "digest", "inner"
        )
        .withColumn("verdict", F.expr(verdict))
        .groupBy("row", "key")
        .agg(F.expr(f"sort_array(collect_list({reported})).secret AS secrets"))
    )
    return classified.drop("row").unionByName(
        rows.filter("size(found) = 0").selectExpr("key", "array() AS secrets")
    )


def find_secrets(
    docs: DataFrame,
    repository: Column | str = "doc_id",
    owner: Column | str = "source",
    max_owners: int = MAX_OWNERS,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for each input row, with secrets sorted by start, then detector order.

    Each secret has a ``kind``, a half-open code point range, corpus-wide counts of the ``repositories`` and
    ``owners`` containing its value, and a ``verdict``: ``example`` above ``max_owners``, otherwise ``live`` or
    ``placeholder`` according to ``looks_live``. ``BASE_KINDS`` are always reported, other kinds only if live.

    Null and empty texts have no secrets, and long texts are scanned in full. Null counts as one distinct
    repository or owner. Duplicate rows are preserved but do not affect the counts. Other columns are dropped,
    so their names cannot collide. Empty input produces an empty result.
    """
    return _find_secrets_by_row(
        docs, F.col("doc_id"), repository, owner, max_owners
    ).withColumnRenamed("key", "doc_id")


def _mask_spans(texts: pa.Array, spans: pa.Array, mask: str) -> pa.Array:
    masked = []
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        segments, cursor = [], 0
        for span in text_spans or []:
            if span["start"] >= cursor:
                segments.append(text[cursor : span["start"]])
            cursor = max(cursor, span["end"])
        masked.append(text_spans and mask.join([*segments, text[cursor:]]))
    return pa.array(masked, pa.string())


def redact_secrets(
    docs: DataFrame,
    repository: Column | str = "doc_id",
    owner: Column | str = "source",
    max_owners: int = MAX_OWNERS,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each live secret (see ``find_secrets``) with ``mask``, preserving all rows and columns.

    Overlapping secrets share one mask. Examples, placeholders and null texts are left unchanged.
    """
    digest = F.unhex(F.sha2(whole_text(), 224))
    live_spans = _find_secrets_by_row(
        docs, digest, repository, owner, max_owners
    ).selectExpr(
        "key",
        f"transform(filter(secrets, s -> s.verdict = '{LIVE}'), s -> struct(s.start, s.end)) AS spans",
    )
    rows = docs.select(digest.alias("key"), pack_columns(docs, ()).alias("row"))
    rows = lookup(
        rows, materialize(live_spans.filter("size(spans) > 0").distinct()), "key"
    )
    redact_udf = make_arrow_udf(
        lambda texts, spans: _mask_spans(texts, spans, mask), "string"
    )
    text = F.coalesce(
        redact_udf(F.when(F.isnotnull("spans"), whole_text("row.text")), "spans"),
        "row.text",
    )
    return rows.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
