"""Tests for the ordinal quality classifier and the learned decision list."""

from collections import Counter
from statistics import mean

import numpy as np
import pytest

from tallyline.llm.decision_lists import Condition, Rule, learn_rules
from tallyline.llm.jobs import (
    CLEAN_GRADE,
    GRADE,
    learned_quality_rules,
    ordinal_quality_grades,
    read_corpus_table,
)
from tallyline.llm.ordinal_quality import (
    Features,
    fit_ordinal,
    grade_documents,
    train_quality_model,
)
from tallyline.llm.quality_rules import apply_quality_rules, train_quality_rules
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    get_physical_plan,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, read_rows, collect_rows


@pytest.fixture(scope="module")
def folds(spark, large_sample_dir):
    """Return all documents, the training labels (even IDs) and the labeled held-out documents (odd IDs)."""
    docs = read_corpus_table(spark, large_sample_dir)
    labels = read_corpus_table(spark, large_sample_dir, "labels").selectExpr(
        "*", f"{GRADE} AS grade"
    )
    return (
        docs,
        labels.filter("doc_id % 2 = 0"),
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"),
    )


def base_statistics(doc_id: int | None, text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": num_repeated,
        "base_failed": len(words) < 10 or 100 * num_repeated > 20 * len(words),
    }


def test_fit_recovers_known_cumulative_link_model():
    rng = np.random.default_rng(1)
    values = rng.random((20_000, 3))
    weights = np.array([3.0, -2.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    ratings = 10 * np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    features = Features(
        np.tile([5, 6, 7], len(values)),
        values.ravel(),
        np.arange(0, values.size + 1, 3),
    )
    model = fit_ordinal(features, ratings, penalty=0.0, steps=100)
    assert model.grades.tolist() == [0, 10, 20, 30]
    assert np.allclose(model.weights, weights, atol=0.15) and np.allclose(
        model.thresholds, thresholds, atol=0.15
    )


def test_classifier_ranks_held_out_grades_and_keeps_clean_documents(folds):
    docs, ratings, held_out = folds
    rows = collect_rows(
        grade_documents(held_out, train_quality_model(docs, ratings), CLEAN_GRADE).drop(
            "text"
        )
    )
    mean_predictions, keep_rates = (
        [
            mean(row[column] for row in rows if row["grade"] == grade)
            for grade in range(4)
        ]
        for column in ("expected_grade", "kept")
    )
    assert mean_predictions == sorted(mean_predictions)
    assert keep_rates[3] > 0.99 and keep_rates[2] < 0.15 and max(keep_rates[:2]) < 0.02


def test_classifier_handles_edge_cases_and_missing_ratings(spark, sample_dir):
    docs = documents(spark, edge_case_rows())
    ratings = docs.selectExpr(
        "doc_id", "IF(doc_id = 5, NULL, int(doc_id > 12)) AS grade"
    )
    model = train_quality_model(docs, ratings)
    graded_df = grade_documents(docs, model, 1)
    assert_same_rows(graded_df, docs, [name for name in docs.columns if name != "KEPT"])
    assert all(
        0 <= row["expected_grade"] == row["tail_probability"] <= 1
        for row in collect_rows(graded_df)
    )
    assert grade_documents(documents(spark, []), model, 1).count() == 0
    for degenerate_ratings in (ratings.filter("false"), ratings.filter("grade = 1")):
        assert (
            grade_documents(docs, train_quality_model(docs, degenerate_ratings), 1)
            .filter("NOT kept")
            .count()
            == 0
        )
    assert_same_rows(
        ordinal_quality_grades(spark, sample_dir),
        ordinal_quality_grades(spark, sample_dir),
    )


def test_sequential_covering_recovers_conjunctions_despite_noise():
    rng = np.random.default_rng(2)
    statistics = {name: rng.random(6000) for name in "abcd"}
    true_labels = (statistics["a"] > 0.9) | (statistics["b"] < 0.3) & (
        statistics["c"] > 0.6
    )
    rules = learn_rules(statistics, true_labels ^ (rng.random(6000) < 0.02))
    assert (
        np.mean(
            np.any([rule.holds(statistics) for rule in rules], axis=0) == true_labels
        )
        > 0.99
    )
    assert sorted(len(rule.conditions) for rule in rules) == [1, 2]
    for constant_labels in (np.zeros(6000, bool), np.ones(6000, bool)):
        assert learn_rules(statistics, constant_labels) == []


def test_learned_rules_reject_low_quality_and_keep_clean_held_out_documents(folds):
    docs, labels, held_out = folds
    rows = collect_rows(
        apply_quality_rules(held_out, train_quality_rules(docs, labels)).filter(
            "NOT base_failed"
        )
    )
    assert mean(row["kept"] for row in rows if row["quality"] == 1) > 0.995
    assert mean(row["kept"] for row in rows if row["quality"] == 0) < 0.05


def test_statistics_match_reference(spark, sample_dir):
    expected = [
        base_statistics(row["doc_id"], row["text"])
        for row in read_rows(sample_dir, "documents")
    ]
    assert_same_rows(expected, learned_quality_rules(spark, sample_dir))
    boundary_rows = [
        (50 + num_words, "a b c d e " * 2 + random_text(1, num_words))
        for num_words in (39, 40)
    ]
    rows = [*edge_case_rows(), *boundary_rows]
    assert_same_rows(
        [base_statistics(*row) for row in rows],
        apply_quality_rules(documents(spark, rows), []),
    )


def test_applies_first_matching_rule_in_single_pass(spark):
    narrow_rule = Rule((Condition("n_words", ">", 50), Condition("n_words", "<", 70)))
    rules = [narrow_rule, Rule((Condition("n_words", ">", 40),))]
    result = apply_quality_rules(
        documents(spark, [(size, random_text(1, size)) for size in (5, 20, 60, 80)]),
        rules,
    )
    actual = {
        row["doc_id"]: (row["kept"], row["rejected_by"]) for row in collect_rows(result)
    }
    assert actual == {
        5: (False, "n_words < 10"),
        20: (True, None),
        60: (False, "n_words > 50 AND n_words < 70"),
        80: (False, "n_words > 40"),
    }
    assert get_physical_plan(result).count("ArrowEvalPython") == 1
    empty_df = documents(spark, [])
    assert (
        train_quality_rules(empty_df, empty_df.selectExpr("doc_id", "1 AS quality"))
        == []
    )
