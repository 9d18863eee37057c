"""Interpretable quality rules: two fixed base rules followed by a decision list learned from labels.

Text statistics are computed map-side, and all rules are evaluated in a single ``CASE WHEN`` expression.
"""

import string
from collections import Counter
from collections.abc import Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.columns import (
    make_arrow_udf,
    sample_labelled_documents,
    whole_text,
    with_struct_fields,
)
from tallyline.llm.decision_lists import Condition, Rule, first_match, learn_rules
from tallyline.llm.words import as_bytes, struct_array
from tallyline.session import register_module_by_value

register_module_by_value(__name__)

WINDOW_WORDS = 5
# ASCII characters counted by each column.
CHARACTER_COUNTS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_sentence_marks": ".!?",
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_COUNTS,
)
# Ratio features available to rules in addition to ``n_words``, as (numerator, denominator).
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "marks_per_word": ("n_sentence_marks", "n_words"),
}
BASE_RULES = (
    Rule((Condition("n_words", "<", 10),)),
    Rule((Condition("repeat_share", ">", 0.2),)),
)

# Per-byte flags: whether it starts a non-whitespace code point, then one for each ``CHARACTER_COUNTS`` class.
_BYTE_KINDS = np.array(
    [
        [
            byte >> 6 != 2 and chr(byte) not in string.whitespace,
            *(chr(byte) in chars for chars in CHARACTER_COUNTS.values()),
        ]
        for byte in range(256)
    ],
    np.int64,
)


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a repeated n-gram of length ``WINDOW_WORDS``."""
    ngrams = list(zip(*(islice(words, offset, None) for offset in range(WINDOW_WORDS))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(ngram_counts.get, ngrams), np.int64, len(ngrams)) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(WINDOW_WORDS))))


def _measure_text(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars, *char_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_KINDS
    )
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        word_chars,
        len(set(words)),
        _count_repeated_words(words),
        len(lines),
        n_dup_lines,
        *char_counts,
    )


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS``, all of which are 0 for null or empty text.

    ``word_chars`` counts code points in words. Lines are split on line feeds, and blank lines are ignored.
    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by
    a repeated 5-gram, including its first occurrence.
    """

    def compute_counts(texts: pa.Array) -> pa.Array:
        counts = np.array(
            [_measure_text(text) for text in as_bytes(texts)], np.int64
        ).reshape(-1, len(COUNT_COLUMNS))
        return struct_array(**dict(zip(COUNT_COLUMNS, counts.T)))

    return with_struct_fields(
        docs,
        make_arrow_udf(
            compute_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
        )(whole_text()),
    )


def _statistic_columns() -> dict[str, Column]:
    ratios = {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return {"n_words": F.col("n_words"), **ratios}


def train_quality_rules(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
) -> list[Rule]:
    """Learn additional rejection rules from at most ``max_training_rows`` documents with a ``quality`` of 0 or 1.

    Documents already rejected by a base rule are excluded from training. Returns an empty list unless
    both classes are present.
    """
    sample = sample_labelled_documents(
        docs, labels.selectExpr("doc_id", "quality AS label"), max_training_rows
    )
    statistics = _statistic_columns()
    examples = (
        measure_texts(sample)
        .withColumns(
            {
                **statistics,
                "draw": F.xxhash64("doc_id"),
                "failed": first_match(BASE_RULES, statistics),
            }
        )
        .select("draw", "label", "failed", *statistics)
        .toArrow()
    )
    examples = examples.filter(examples["failed"].is_null()).sort_by("draw")
    return learn_rules(
        {name: examples[name].to_numpy() for name in statistics},
        examples["label"].to_numpy() == 0,
    )


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``rejected_by`` (the first matching rule, or null).

    Base rules are evaluated first, so null, empty and very short texts are rejected. Long texts are not
    truncated. All rows are preserved, and empty input gives empty output. Existing columns with the same
    names are overwritten.
    """
    statistics = _statistic_columns()
    rejected_by = first_match([*BASE_RULES, *rules], statistics)
    return measure_texts(docs).withColumns(
        {
            "base_failed": first_match(BASE_RULES, statistics).isNotNull(),
            "kept": rejected_by.isNull(),
            "rejected_by": rejected_by,
        }
    )
