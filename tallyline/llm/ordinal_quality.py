"""Ordinal quality classifier: cumulative-link (proportional odds) regression on hashed text features.

A single weight vector scores each text, and ordered thresholds divide the score into grades:
``P(grade >= k) = sigmoid(score - threshold[k])`` (McCullagh, 1980). Training data is therefore pooled
across grades, and one model supports any cut-off. The model is fitted on a bounded sample of rated
documents and then applied map-side.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.columns import (
    make_arrow_udf,
    sample_labelled_documents,
    whole_text,
    with_struct_fields,
)
from tallyline.llm.words import (
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    owners,
    split_words,
    struct_array,
)
from tallyline.session import register_module_by_value

register_module_by_value(__name__)

FEATURE_BITS = 20
STEM_BYTES = 6
_BATCH_ROWS = 1000
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Lookup table of alphanumeric bytes. All non-ASCII bytes are treated as alphanumeric.
_IS_LETTER = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_HASH_POWERS = np.cumprod(np.full(64, _GOLDEN_RATIO))


class Features(NamedTuple):
    """A sparse feature matrix in CSR format, with one row per text."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.add.reduceat(
                    weights[batch.columns] * batch.values, batch.offsets[:-1]
                )
                for _, batch in self._slabs()
            ]
        )

    def column_sums(
        self, row_weights: np.ndarray, n_columns: int, power: int = 1
    ) -> np.ndarray:
        """Sum each column's values raised to ``power``, weighted by ``row_weights``."""
        return sum(
            np.bincount(
                batch.columns,
                row_weights[rows].repeat(np.diff(batch.offsets)) * batch.values**power,
                n_columns,
            )
            for rows, batch in self._slabs()
        )

    def _slabs(self) -> Iterator[tuple[slice, "Features"]]:
        """Yield batches of rows to keep intermediate arrays small."""
        for start in range(0, len(self.offsets) - 1, _BATCH_ROWS):
            offsets = self.offsets[start : start + _BATCH_ROWS + 1]
            rows = slice(start, start + _BATCH_ROWS)
            entries = slice(offsets[0], offsets[-1])
            yield rows, Features(
                self.columns[entries], self.values[entries], offsets - offsets[0]
            )


class OrdinalModel(NamedTuple):
    """A fitted model with sparse ``weights`` at ``columns``. ``thresholds[k]`` separates ``grades[k]`` from the next."""

    grades: np.ndarray
    thresholds: np.ndarray
    columns: np.ndarray
    weights: np.ndarray


def _hash_part(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return polynomial hashes of each word's bytes selected by ``mask``, and of their ``STEM_BYTES`` prefix."""
    offsets = lengths_to_offsets(mask)[offsets]
    positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
    prefix_sums = np.cumulative_sum(
        data[mask] * _HASH_POWERS.take(positions, mode="wrap"), include_initial=True
    )
    return (
        np.diff(prefix_sums[offsets]),
        prefix_sums[np.minimum(offsets[:-1] + STEM_BYTES, offsets[1:])]
        - prefix_sums[offsets[:-1]],
    )


def extract_hashed_features(texts: pa.Array) -> Features:
    """Compute the square root of the relative frequency of each hashed word form, stem and shape per text.

    The form is the lowercased word without punctuation. The stem is its prefix, which lets rare
    inflections share a feature. The shape encodes the punctuation, whether the word is uppercase, and
    whether it repeats the previous word. Texts without words get a dedicated feature.
    """
    words = split_words(texts)
    data, offsets = flatten_bytes(pc.utf8_lower(words.distinct))
    is_alnum = _IS_LETTER[data]
    form_hashes, stem_hashes = _hash_part(data, offsets, is_alnum)
    is_upper = pc.utf8_is_upper(words.distinct).to_numpy(zero_copy_only=False)
    shape_hashes = ~_hash_part(data, offsets, ~is_alnum)[0] ^ is_upper
    form_ids, stem_ids, shape_ids, repeated_shape_ids = (
        ((hashes ^ hashes >> 32) * _GOLDEN_RATIO >> 64 - FEATURE_BITS).astype(np.int64)
        for hashes in (form_hashes + 1, stem_hashes + 2, shape_hashes, shape_hashes ^ 2)
    )
    rows = owners(words.offsets).astype(np.int64) << FEATURE_BITS
    word_counts = np.diff(words.offsets)
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(rows, prepend=-1) == 0
    )
    feature_keys = [
        rows | form_ids[words.codes],
        rows | stem_ids[words.codes],
        rows
        | np.where(is_repeat, repeated_shape_ids[words.codes], shape_ids[words.codes]),
        np.flatnonzero(word_counts == 0) << FEATURE_BITS,
    ]
    unique_keys, counts = np.unique(np.concatenate(feature_keys), return_counts=True)
    rows = unique_keys >> FEATURE_BITS
    return Features(
        (unique_keys % 2**FEATURE_BITS).astype(np.int32),
        np.sqrt(counts / np.maximum(word_counts, 1)[rows]).astype(np.float32),
        np.searchsorted(rows, np.arange(len(texts) + 1)),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _negative_log_likelihood(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss and its score and threshold gradients. The loss is infinite unless thresholds strictly increase."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_logits = edges[levels] - scores
    upper_logits = scores - edges[levels + 1]
    widths = np.diff(edges)
    if (widths <= 0).any():
        return np.inf, np.zeros_like(scores), np.zeros_like(thresholds)
    loss = (
        np.logaddexp(0, lower_logits)
        + np.logaddexp(0, upper_logits)
        - np.log(-np.expm1(-widths))[levels]
    )
    width_term = (np.exp(-widths) / -np.expm1(-widths))[levels]
    lower_grad = _sigmoid(lower_logits) + width_term
    upper_grad = -_sigmoid(upper_logits) - width_term
    threshold_grad = (
        np.bincount(levels, lower_grad)[1:] + np.bincount(levels, upper_grad)[:-1]
    )
    return loss.sum(), -lower_grad - upper_grad, threshold_grad


def fit_ordinal(
    features: Features, ratings: np.ndarray, penalty: float, steps: int
) -> OrdinalModel:
    """Maximise the likelihood with an L1 (lasso) ``penalty`` using accelerated proximal gradient descent.

    Features are centred and scaled to converge at similar rates. Those in fewer than three texts get zero weight.
    """
    grades, levels = np.unique(ratings, return_inverse=True)
    doc_frequency = np.bincount(features.columns)
    used_columns = np.flatnonzero(doc_frequency)
    matrix = features._replace(
        columns=((doc_frequency > 0).cumsum(dtype=np.int32) - 1)[features.columns]
    )
    means, mean_squares = (
        matrix.column_sums(
            np.full(len(levels), 1 / len(levels)), len(used_columns), power
        )
        for power in (1, 2)
    )
    scale = (doc_frequency[used_columns] >= 3) / np.sqrt(
        len(levels) * (mean_squares - means**2 + 1e-3)
    )
    threshold_scale = len(levels) ** -0.5

    def evaluate_loss(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        weights = params[: len(used_columns)] * scale
        return _negative_log_likelihood(
            matrix.times(weights) - weights @ means,
            params[len(used_columns) :] * threshold_scale,
            levels,
        )

    cdf = np.bincount(levels).cumsum()[:-1] / len(levels)
    params = lookahead = np.concatenate(
        [np.zeros(len(used_columns)), np.log(cdf / (1 - cdf)) / threshold_scale]
    )
    shrinkage = np.concatenate([penalty * scale, np.zeros(len(cdf))])
    step_size, momentum_steps = 1.0, 0
    for _ in range(steps):
        loss, score_grad, threshold_grad = evaluate_loss(lookahead)
        if loss == np.inf:
            lookahead, momentum_steps = params, 0
            continue
        weight_grad = (
            matrix.column_sums(score_grad, len(used_columns)) - score_grad.sum() * means
        )
        gradient = np.concatenate(
            [weight_grad * scale, threshold_grad * threshold_scale]
        )
        step_size *= 1.25
        while True:
            candidate = lookahead - step_size * gradient
            candidate -= candidate.clip(-step_size * shrinkage, step_size * shrinkage)
            delta = candidate - lookahead
            if (
                evaluate_loss(candidate)[0]
                <= loss + gradient @ delta + delta @ delta / (2 * step_size) + 1e-9
            ):
                break
            step_size /= 2
        lookahead, params, momentum_steps = (
            candidate + momentum_steps / (momentum_steps + 3) * (candidate - params),
            candidate,
            momentum_steps + 1,
        )

    weights = params[: len(used_columns)] * scale
    thresholds = params[len(used_columns) :] * threshold_scale + weights @ means
    return OrdinalModel(
        grades, thresholds, used_columns[weights != 0], weights[weights != 0]
    )


def _collect_examples(sample: DataFrame) -> tuple[Features, np.ndarray]:
    """Collect the features and labels of a bounded sample to the driver, ordered by ``doc_id``."""

    def featurise(texts: pa.Array) -> pa.Array:
        columns, values, offsets = extract_hashed_features(texts)
        return struct_array(
            columns=list_array(columns, offsets), values=list_array(values, offsets)
        )

    rows = with_struct_fields(
        sample,
        make_arrow_udf(featurise, "columns array<int>, values array<float>")(
            whole_text()
        ),
    )
    rows = rows.drop("text").toArrow()
    order = np.argsort(rows["doc_id"].to_numpy())
    columns, values = (
        np.concatenate([rows[name][i].values.to_numpy() for i in order] or [[]])
        for name in ("columns", "values")
    )
    offsets = lengths_to_offsets(
        pc.list_value_length(rows["columns"]).to_numpy()[order]
    )
    return Features(columns, values, offsets), rows["label"].to_numpy()[order]


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_training_rows: int = 6_000,
    penalty: float = 0.04,
    steps: int = 100,
) -> OrdinalModel:
    """Train on at most ``max_training_rows`` documents that have an integer ``grade`` in ``ratings``.

    Null grades are ignored. If there are no ratings, the model has no grades and keeps every document.
    """
    sample = sample_labelled_documents(
        docs, ratings.selectExpr("doc_id", "grade AS label"), max_training_rows
    )
    features, grades = _collect_examples(sample)
    pa.default_memory_pool().release_unused()
    if not len(grades):
        return OrdinalModel(
            np.zeros(0), np.zeros(0), np.zeros(0, np.int32), np.zeros(0)
        )
    return fit_ordinal(features, grades, penalty, steps)


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add ``quality_score``, ``expected_grade``, ``tail_probability`` (of at least ``min_grade``) and ``kept``.

    ``kept`` is true unless the tail probability is below ``min_probability``. A model without grades
    returns null for both estimates. Null texts are treated as empty, and long texts are not truncated.
    All rows are preserved, including duplicates, and empty input gives empty output. Existing columns
    with the same names are overwritten.
    """
    grades, thresholds, columns, weights = model

    def score_texts(texts: pa.Array) -> pa.Array:
        dense_weights = np.zeros(2**FEATURE_BITS)
        dense_weights[columns] = weights
        return struct_array(
            quality_score=extract_hashed_features(texts).times(dense_weights)
        )

    # P(grade >= k) for each grade, followed by 0 for anything above the highest grade.
    tail_probs = [
        F.lit(1.0),
        *(
            1 / (1 + F.exp(threshold - F.col("quality_score")))
            for threshold in thresholds.tolist()
        ),
        F.lit(0.0),
    ]
    increments = np.diff(grades, prepend=0).tolist()
    null_double = F.lit(None).cast("double")
    tail_prob = (
        tail_probs[np.searchsorted(grades, min_grade)] if increments else null_double
    )
    return with_struct_fields(
        docs, make_arrow_udf(score_texts, "quality_score double")(whole_text())
    ).withColumns(
        {
            "expected_grade": (
                sum(increment * prob for increment, prob in zip(increments, tail_probs))
                if increments
                else null_double
            ),
            "tail_probability": tail_prob,
            "kept": F.coalesce(tail_prob >= min_probability, F.lit(True)),
        }
    )
