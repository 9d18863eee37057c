"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's target word count, the mix uses those closest to the
corpus in relative entropy. It also preserves the corpus mean of selected covariates (document length
by default), which reweighting the sources would otherwise shift. The rates have the form
``min(max_copies, exp(tilt + dot(slopes, covariates)))``, where ``tilt`` is a per-source intercept. The tilts
and slopes minimise a convex dual. Its Hessian is diagonal except for the few slopes, so each Newton step is
one aggregation: the tilts stay in a DataFrame, and only the slopes' Schur complement is solved on the driver.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.columns import (
    make_arrow_udf,
    limit_arrow_batch_size,
    pack_columns,
    row_key,
    whole_text,
)
from tallyline.llm.words import flatten_bytes
from tallyline.operators.joins import lookup
from tallyline.operators.ordered import with_running_aggregates
from tallyline.session import register_module_by_value
from tallyline.sources.scratch import materialize, materialize_with_metrics

register_module_by_value(__name__)

# Per-word ridge penalty on the slopes. Relaxes the covariate constraints when they conflict with the targets.
SLACK = 1e-2
# Newton's method stops when the residual is at most this fraction of the total word count.
TOLERANCE = 1e-7
OUTPUT_COLUMNS = ("size", "source_size", "target", "rate", "copies", "taken")


def _count_words(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    in_word = np.append((data != 32) & (data - 9 > 4), False)
    is_word_start = in_word & ~np.roll(in_word, 1)
    is_word_start[offsets] = in_word[offsets]
    return pa.array(np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets)))


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    ranked = with_running_aggregates(
        docs.select("source").distinct(),
        [],
        [F.asc_nulls_last("source")],
        {"rank": (F.sum, F.lit(1))},
    )
    weight = F.lit([float(weight) for weight in weights])[
        ((F.col("rank") - 1) % len(weights)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _allocate_targets(sources: DataFrame, max_copies: int) -> tuple[DataFrame, int]:
    """Allocate word targets by weight, redistributing any excess over capacity. Also return the total word count."""
    sources, metrics = materialize_with_metrics(
        sources, words="coalesce(sum(source_size), 0)", weight="sum(weight)"
    )
    capacity = F.col("source_size") * max_copies
    scale = -1.0
    uncapped_weight = metrics["weight"]
    capped_words = 0
    while uncapped_weight and (
        next_scale := (metrics["words"] - capped_words) / uncapped_weight
    ) > scale * (1 + 1e-12):
        scale = next_scale
        is_capped = F.col("weight") * scale >= capacity
        uncapped_weight, capped_words = sources.agg(
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.sum(F.when(is_capped, capacity).otherwise(0)),
        ).first()
    return (
        sources.withColumn(
            "target", F.least(F.col("weight") * max(scale, 0.0), capacity)
        ),
        metrics["words"],
    )


def _log_rate(slopes: np.ndarray) -> Column:
    return sum(
        (slope * F.col("covariates")[i] for i, slope in enumerate(slopes.tolist())),
        F.col("tilt"),
    )


def _dual_terms(
    strata: DataFrame, sources: DataFrame, slopes: np.ndarray, max_copies: int
) -> tuple[DataFrame, dict]:
    """Compute per-source terms of the dual, its gradient and its Hessian, plus the totals for the slope update."""
    indices = range(len(slopes))
    index_pairs = list(combinations_with_replacement(indices, 2))
    stratum_terms = (
        lookup(strata, sources, "source", "inner")
        .withColumn("excess", _log_rate(slopes) - math.log(max_copies))
        .withColumn(
            "taken",
            F.expr(
                f"words * coalesce(fixed_rate, {max_copies} * exp(least(excess, 0)))"
            ),
        )
        # Capped strata keep a small curvature so the Newton step is defined even if a whole source is capped.
        .withColumn(
            "bend", F.expr("IF(fixed_rate IS NULL, taken * IF(excess < 0, 1, 1e-3), 0)")
        )
    )
    aggregations = {
        "gap": "sum(taken) - target",
        "dual": "sum(taken * IF(fixed_rate IS NULL, 1 + greatest(excess, 0), excess)) - tilt * target",
        "bend": "greatest(sum(bend), 1e-300)",
        **{f"moment_{i}": f"sum(taken * covariates[{i}])" for i in indices},
        **{f"bend_{i}": f"sum(bend * covariates[{i}])" for i in indices},
        **{
            f"bend_{i}_{j}": f"sum(bend * covariates[{i}] * covariates[{j}])"
            for i, j in index_pairs
        },
    }
    return materialize_with_metrics(
        stratum_terms.groupBy(*sources.columns).agg(
            *(F.expr(sql).alias(name) for name, sql in aggregations.items())
        ),
        dual="coalesce(sum(dual), 0)",
        gap="coalesce(sum(abs(gap)), 0)",
        **{f"moment_{i}": f"coalesce(sum(moment_{i}), 0)" for i in indices},
        **{f"shift_{i}": f"sum(bend_{i} / bend * gap)" for i in indices},
        **{
            f"schur_{i}_{j}": f"sum(bend_{i}_{j} - bend_{i} / bend * bend_{j})"
            for i, j in index_pairs
        },
    )


def balance(
    strata: DataFrame,
    sources: DataFrame,
    total_words: int,
    covariates: int,
    max_copies: int,
) -> tuple[DataFrame, np.ndarray]:
    """Solve for each source's ``tilt`` and the slopes using Newton's method with backtracking line search.

    A source whose target is zero or at capacity has a ``fixed_rate`` and only affects the covariate constraints.
    """
    sources = sources.selectExpr(
        "source",
        "source_size",
        "target",
        f"CASE WHEN target = 0 THEN 0 WHEN target >= {max_copies} * source_size THEN {max_copies} END AS fixed_rate",
        "coalesce(ln(try_divide(target, source_size)), 0) AS tilt",
    )
    indices = range(covariates)
    ridge = SLACK * total_words
    slopes = np.zeros(covariates)
    terms, metrics = _dual_terms(strata, sources, slopes, max_copies)
    while True:
        gradient = np.array([metrics[f"moment_{i}"] for i in indices]) + ridge * slopes
        if metrics["gap"] + abs(gradient).sum() <= TOLERANCE * total_words:
            return terms.select(sources.columns), slopes
        schur = np.array(
            [
                metrics[f"schur_{min(i, j)}_{max(i, j)}"]
                for i in indices
                for j in indices
            ]
        )
        reduced_gradient = gradient - [metrics[f"shift_{i}"] for i in indices]
        slope_step = -np.linalg.solve(
            schur.reshape(covariates, covariates) + ridge * np.eye(covariates),
            reduced_gradient,
        )
        residual = sum(
            (delta * F.col(f"bend_{i}") for i, delta in enumerate(slope_step.tolist())),
            F.col("gap"),
        )
        tilt_step = F.when(
            F.col("fixed_rate").isNull(), -residual / F.col("bend")
        ).otherwise(0.0)

        objective = metrics["dual"] + ridge * slopes @ slopes / 2
        step_size = 1.0
        while True:
            new_slopes = slopes + step_size * slope_step
            new_sources = terms.withColumn(
                "tilt", F.col("tilt") + step_size * tilt_step
            ).select(sources.columns)
            new_terms, metrics = _dual_terms(
                strata, new_sources, new_slopes, max_copies
            )
            if (
                metrics["dual"] + ridge * new_slopes @ new_slopes / 2
                <= objective + 1e-12 * total_words
            ):
                break
            step_size /= 2
            if step_size < 1e-12:
                raise ArithmeticError(
                    "no Newton step lowers the dual; are the weights and covariates of sound size?"
                )
        terms, slopes = new_terms, new_slopes


def _round_rates(rates: DataFrame, max_copies: int) -> DataFrame:
    """Add ``copies``: the floor of the rate, plus one for documents selected by weighted sampling to fill the shortfall.

    Sampling stops before exceeding the target, then adds the one document that best closes the remaining gap.
    """
    fraction = F.col("rate") - F.floor("rate")
    uniform = (F.pmod(F.xxhash64("key"), F.lit(2**52)) + 0.5) / 2**52
    # Pareto sampling: ranking by these odds gives an inclusion probability close to the rate's fractional part.
    rates = rates.withColumn(
        "odds", F.try_divide(uniform / (1 - uniform) * (1 - fraction), fraction)
    )
    eligible_words = F.when(F.col("rate") < max_copies, F.col("words")).otherwise(0)
    ranked = with_running_aggregates(
        rates,
        ["source"],
        [F.asc_nulls_last("odds"), "key"],
        {"offered": (F.sum, eligible_words)},
    )
    shortfalls = rates.groupBy("source").agg(
        F.expr("max(target) - sum(floor(rate) * words) AS lacking")
    )
    sampled = materialize(
        lookup(ranked, shortfalls, "source", "inner").withColumns(
            {
                "offer": eligible_words,
                "won": (eligible_words > 0) & (F.col("offered") <= F.col("lacking")),
            }
        )
    )
    gaps = sampled.groupBy("source").agg(
        F.expr("max(lacking) - sum(IF(won, words, 0)) AS gap")
    )
    best_fits = (
        lookup(sampled.filter("offer > 0 AND NOT won"), gaps, "source", "inner")
        .filter("offer < 2 * gap")
        .groupBy("source")
        .agg(F.expr("min(struct(abs(offer - gap), offered)).offered AS closer"))
    )
    extra_copy = F.expr("CAST(won OR offer > 0 AND offered <=> closer AS INT)")
    return lookup(sampled, best_fits, "source").withColumn(
        "copies", F.floor("rate").cast("int") + extra_copy
    )


def _build_plan(
    docs: DataFrame, weights: DataFrame, max_copies: int, covariates: Sequence[str]
) -> DataFrame:
    """Compute ``OUTPUT_COLUMNS`` for each ``key``, with the number of duplicate ``rows`` sharing that key."""
    limit_arrow_batch_size(docs.sparkSession)
    covariate_columns = (
        F.expr(f"IF(abs(double({sql})) < double('inf'), double({sql}), 0)")
        for sql in covariates
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("source")
    doc_sizes = docs.withColumn(
        "size", make_arrow_udf(_count_words, "long")(whole_text())
    ).select(
        row_key("source").alias("key"),
        source_key,
        "size",
        F.array(*covariate_columns).cast("array<double>").alias("covariates"),
    )
    grouped = doc_sizes.groupBy("key", "source", "size").agg(
        F.count("*").alias("rows"), F.min("covariates")
    )
    moments = {
        f"{power}_{i}": f"coalesce(try_divide(sum(words * pow(covariates[{i}], {power})), sum(words)), 0)"
        for i in range(len(covariates))
        for power in (1, 2)
    }
    unique_docs = grouped.toDF(
        "key", "source", "size", "rows", "covariates"
    ).withColumn("words", F.expr("size * rows"))
    unique_docs, moments = materialize_with_metrics(
        unique_docs, rows="count(*)", **moments
    )
    standardised = (
        (F.col("covariates")[i] - moments[f"1_{i}"])
        / max(moments[f"2_{i}"] - moments[f"1_{i}"] ** 2, 1e-9) ** 0.5
        for i in range(len(covariates))
    )
    unique_docs = unique_docs.withColumn(
        "covariates", F.array(*standardised).cast("array<double>")
    )

    strata = materialize(
        unique_docs.groupBy("source", "covariates").agg(F.sum("words").alias("words"))
    )
    weights = weights.groupBy(source_key).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = lookup(
        strata.groupBy("source").agg(F.sum("words").alias("source_size")),
        weights,
        "source",
    )
    sources, total_words = _allocate_targets(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0))), max_copies
    )
    sources, slopes = balance(strata, sources, total_words, len(covariates), max_copies)
    # Round so that floating-point summation order cannot change the result between runs.
    rate = F.round(
        F.coalesce("fixed_rate", F.least(F.exp(_log_rate(slopes)), F.lit(max_copies))),
        6,
    )
    rates = (
        lookup(unique_docs, sources, "source", "inner")
        .withColumn("rate", rate)
        .drop("covariates", "tilt", "fixed_rate")
    )
    rounded = _round_rates(rates, max_copies).withColumn(
        "taken", F.col("size") * F.col("copies")
    )
    return rounded.select("key", "rows", *OUTPUT_COLUMNS)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    max_copies: int = 3,
    covariates: Sequence[str] = ("ln(1 + size)",),
) -> DataFrame:
    """Return a sampling plan with ``doc_id`` and ``OUTPUT_COLUMNS`` for each input row. Sizes are in words.

    ``weights`` has one ``weight`` per ``source``. Null is a valid source, and unlisted sources get weight 0.
    Targets split the total word count by weight, capped at ``max_copies`` times the source size.
    ``copies`` is ``rate`` rounded up or down, and ``taken`` is ``size * copies``. Each source is within half
    a document of its target. Texts without words contribute nothing, and duplicate rows get equal ``copies``.
    ``covariates`` are SQL expressions over the input columns and ``size``; null and non-finite values are
    treated as 0. The result is deterministic.
    """
    plan = _build_plan(docs, weights, max_copies, covariates)
    keys = docs.select(row_key("source").alias("key"))
    return lookup(keys, plan, "key", "inner").select("key.doc_id", *OUTPUT_COLUMNS)


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    max_copies: int = 3,
    covariates: Sequence[str] = ("ln(1 + size)",),
) -> DataFrame:
    """Apply the ``plan_mix`` sampling plan, emitting each input row ``copies`` times with all its columns."""
    plan = (
        _build_plan(docs, weights, max_copies, covariates)
        .filter("copies > 0")
        .select("key", "copies")
    )
    rows = lookup(
        docs.select(
            row_key("source").alias("key"), pack_columns(docs, ()).alias("row")
        ),
        plan,
        "key",
        "inner",
    )
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
