"""Group near-duplicate documents using SimHash (Charikar, 2002).

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated before comparison, so a
large group of exact duplicates costs only one. ``pigeonhole`` then finds all pairs within the Hamming distance limit.
"""

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyline.llm.columns import (
    make_arrow_udf,
    limit_arrow_batch_size,
    pack_columns,
    row_key,
    whole_text,
)
from tallyline.llm.pigeonhole import BITS, PARTITIONS, find_hamming_links
from tallyline.llm.words import as_bytes
from tallyline.operators.graphs import connected_components
from tallyline.operators.joins import shuffled_lookup
from tallyline.session import register_module_by_value
from tallyline.sources.scratch import materialize

register_module_by_value(__name__)

HASH_SEED = 42
_BATCH_SHINGLES = 60_000


def simhash(text: bytes, shingle_words: int) -> int:
    """Return a signed fingerprint of the bits set in over half of the shingles' XXH64 hashes, counting duplicates.

    Only A to Z are lowercased. A text with too few words forms a single shingle; a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    votes = np.zeros(BITS, np.int64)
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), _BATCH_SHINGLES
    ):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(-1, BITS)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(hashes)
    return int.from_bytes(np.packbits(votes > 0), "little", signed=True)


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, partitions: int
) -> DataFrame:
    """Return each row's ``key``, its fingerprint as ``code``, and the minimum key in its group as ``first``."""
    limit_arrow_batch_size(docs.sparkSession)
    simhash_udf = make_arrow_udf(
        lambda texts: pa.array([simhash(t, shingle_words) for t in as_bytes(texts)]),
        "long",
    )
    rows = materialize(
        docs.select(row_key().alias("key"), simhash_udf(whole_text()).alias("code"))
    )
    codes = materialize(
        rows.groupBy("code").agg(
            F.expr("min(struct(key.doc_id IS NULL AS no_id, key)) AS first")
        )
    )
    components = connected_components(
        find_hamming_links(codes.select("code"), max_distance, partitions)
    )
    linked = materialize(
        shuffled_lookup(
            codes, components.withColumnRenamed("node", "code"), "code", "inner"
        )
    )
    representatives = linked.groupBy("component").agg(
        F.min("first").alias("linked_first")
    )
    remapped = shuffled_lookup(
        linked.drop("first"), representatives, "component", "inner"
    )
    groups = shuffled_lookup(codes, remapped, "code").selectExpr(
        "code", "coalesce(linked_first, first).key AS first"
    )
    return shuffled_lookup(rows, groups, "code", "inner")


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    partitions: int = PARTITIONS,
) -> DataFrame:
    """Return ``doc_id``, a 16-digit hex ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are linked when their Hamming distance is at most ``max_distance``. ``component_id`` is the minimum
    ``doc_id`` in the connected component, and is null only if all its ids are null. Null, empty and blank texts
    have fingerprint 0 and are linked like any other. Other columns are dropped.
    """
    return _assign_groups(docs, shingle_words, max_distance, partitions).selectExpr(
        "key.doc_id",
        "lower(lpad(hex(code), 16, '0')) AS fingerprint",
        "first.doc_id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    partitions: int = PARTITIONS,
) -> DataFrame:
    """Deduplicate each ``simhash_groups`` group to exactly one row with the minimum id, preserving all columns."""
    grouped = _assign_groups(docs, shingle_words, max_distance, partitions)
    representatives = materialize(grouped.filter("key = first").groupBy("key").count())
    rows = docs.select(row_key().alias("key"), pack_columns(docs, ()).alias("row"))
    deduped = shuffled_lookup(
        rows, representatives.filter("count = 1"), "key", "left_semi"
    )
    # Only exact duplicates that also share an id need a second shuffle.
    duplicate_keys = representatives.filter("count > 1")
    if not duplicate_keys.isEmpty():
        deduped = deduped.unionByName(
            shuffled_lookup(rows, duplicate_keys, "key", "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return deduped.select("row.*")
