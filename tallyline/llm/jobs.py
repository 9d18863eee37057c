"""Text processing jobs over a data directory containing ``documents``, ``labels`` and ``embeddings``.

Tokenizer files are given as absolute paths or resolved relative to ``TOKENIZER_DIR``.
"""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import bpe
from tallyline.llm.cross_entropy import cross_entropy_difference
from tallyline.llm.decision_lists import Rule
from tallyline.llm.edited_copies import edited_copy_classes, fingerprint_documents
from tallyline.llm.hard_negatives import mine_hard_negatives
from tallyline.llm.mixing import assign_cyclic_weights, plan_mix
from tallyline.llm.ordinal_quality import (
    OrdinalModel,
    grade_documents,
    train_quality_model,
)
from tallyline.llm.quality_rules import apply_quality_rules, train_quality_rules
from tallyline.llm.secret_scan import (
    BASE_KINDS,
    EXAMPLE,
    LIVE,
    MAX_OWNERS,
    find_secrets,
    redact_secrets,
)
from tallyline.llm.sharding import assign_shards, read_shards, write_shards
from tallyline.llm.simhash import simhash_groups
from tallyline.llm.token_alignment import SIZE_FIELDS, describe_alignments, score_links
from tallyline.llm.token_counts import count_tokens
from tallyline.sources.files import Folder
from tallyline.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
# Grades: 0 = low quality and toxic, 1 = low quality, 2 = high quality but toxic, 3 = clean.
GRADE = "2 * quality + 1 - toxic"
CLEAN_GRADE = 3
SOURCE_WEIGHTS = (1, 2, 3)
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
ANCHOR_INTERVAL = 50


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from the data directory using its schema in ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def tokenizer_path(name: str) -> str:
    """Resolve a tokenizer path against ``TOKENIZER_DIR``. Absolute paths are returned unchanged."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


def train_corpus_quality_model(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """Train the ordinal quality classifier on the labelled documents in ``data_dir``."""
    ratings = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", f"{GRADE} AS grade"
    )
    return train_quality_model(read_corpus_table(spark, data_dir), ratings)


def quality_rules(spark: SparkSession, data_dir: str) -> list[Rule]:
    """Train a decision list on the labelled documents in ``data_dir``."""
    return train_quality_rules(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )


def hilbert_shards(
    spark: SparkSession,
    data_dir: str,
    shards: int = 40,
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
) -> DataFrame:
    """Assign documents to shards of equal row count, with a size and checksum for verifying copies.

    ``size`` is the text length in bytes plus 16 bytes of record overhead. Null text counts as 0 bytes.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.length(content).cast("long") + 16).alias("size"),
        F.crc32(content).alias("text_crc32"),
        *dimensions,
    )
    return assign_shards(records, dimensions, shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def sharded_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    shards: int = 40,
    lang: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Write equal-sized shards if they do not exist yet, then read documents filtered by language and source.

    Shards whose value ranges cannot match the filters are pruned.
    """
    dimensions = ("lang", "source", "n_chars")
    if not Folder(spark, output_dir).exists("schema"):
        sharded = assign_shards(
            read_corpus_table(spark, data_dir),
            dimensions,
            shards,
            F.octet_length("text"),
        )
        write_shards(sharded, dimensions, output_dir)
    filters = {"lang": lang, "source": source}
    return read_shards(
        spark,
        output_dir,
        {name: (value, value) for name, value in filters.items() if value is not None},
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document that changes only slightly under small edits."""
    return fingerprint_documents(read_corpus_table(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def group_edited_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of near-duplicates that differ by a few edits."""
    return edited_copy_classes(read_corpus_table(spark, data_dir))


def ordinal_quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is at least 50% likely to be clean."""
    graded = grade_documents(
        read_corpus_table(spark, data_dir),
        train_corpus_quality_model(spark, data_dir),
        CLEAN_GRADE,
    )
    return graded.select(
        "doc_id", "quality_score", "expected_grade", "tail_probability", "kept"
    )


def learned_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and the first base or learned rule that rejects it."""
    evaluated = apply_quality_rules(
        read_corpus_table(spark, data_dir), quality_rules(spark, data_dir)
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SimHashes over three-word shingles and group documents linked within Hamming distance 3."""
    return simhash_groups(read_corpus_table(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_corpus_table(spark, data_dir), tokenizer_path(tokenizer), decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = PIECE_TOKENIZER,
    context_tokens: int = 4096,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    return count_tokens(
        read_corpus_table(spark, data_dir), tokenizer_path(tokenizer)
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {context_tokens} AS over_limit",
        "n_table_misses",
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the clean set and the corpus; lower is closer to clean."""
    clean_labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"{GRADE} = {CLEAN_GRADE}"
    )
    return cross_entropy_difference(read_corpus_table(spark, data_dir), clean_labels)


def entropy_balanced_mix(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Compute the words sampled per document, assigning ``weights`` round-robin to the sorted sources."""
    docs = read_corpus_table(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs, weights))


def secret_spans(
    spark: SparkSession, data_dir: str, max_owners: int = MAX_OWNERS
) -> DataFrame:
    """List each document's secrets as ``kind:start:end`` spans, with counts by kind and verdict.

    Each document is treated as a repository and its source as the owner. ``base_sha256`` is the digest
    of the spans that do not depend on the rest of the corpus.
    """

    def build_spans_sql(secrets_expr: str) -> str:
        return f"array_join(transform({secrets_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def build_count_sql(field: str, value: str) -> str:
        return f"bigint(size(filter(secrets, s -> s.{field} = '{value}'))) AS n_{value}"

    base_spans_sql = build_spans_sql(f"filter(secrets, s -> s.kind IN {BASE_KINDS})")
    return find_secrets(
        read_corpus_table(spark, data_dir), max_owners=max_owners
    ).selectExpr(
        "doc_id",
        *(build_count_sql("kind", kind) for kind in BASE_KINDS),
        f"sha2({base_spans_sql}, 256) AS base_sha256",
        f"{build_spans_sql('secrets')} AS spans",
        *(build_count_sql("verdict", verdict) for verdict in (LIVE, EXAMPLE)),
    )


def redacted_documents(
    spark: SparkSession, data_dir: str, max_owners: int = MAX_OWNERS
) -> DataFrame:
    """Redact live secrets from the documents, preserving example values shared by many sources."""
    return redact_secrets(read_corpus_table(spark, data_dir), max_owners=max_owners)


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_every: int = ANCHOR_INTERVAL
) -> DataFrame:
    """Mine training triplets from all embeddings, using ids divisible by ``anchor_every`` as anchors."""
    return mine_hard_negatives(
        read_corpus_table(spark, data_dir, "embeddings"),
        F.col("vec_id") % anchor_every == 0,
    )


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    tokenizer_a: str = BYTE_TOKENIZER,
    tokenizer_b: str = PIECE_TOKENIZER,
) -> DataFrame:
    """Align two tokenizations of each document and return alignment sizes, link frequency scores and a group digest."""
    docs = read_corpus_table(spark, data_dir)
    tokenizer_paths = map(tokenizer_path, (tokenizer_a, tokenizer_b))
    alignments = describe_alignments(docs, *tokenizer_paths).select(
        "doc_id", "alignment.*"
    )
    return score_links(alignments).select(
        "doc_id", *SIZE_FIELDS, "n_best", "count_sum", "groups_sha256"
    )
