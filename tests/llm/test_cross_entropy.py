"""Tests for cross-entropy difference against reference n-gram models recomputed for each document."""

import math
import re
from collections import Counter
from statistics import mean

import pytest

from tallyline.llm.cross_entropy import cross_entropy_difference
from tallyline.llm.jobs import cross_entropy_scores, read_corpus_table
from tests.llm.corpus import documents, edge_case_rows, get_physical_plan, split_words
from tests.support import assert_same_rows, index_by_key, read_rows, collect_rows


def reference_scores(
    rows: list[tuple], target_ids: set[int], order: int, prior: float
) -> list[dict]:
    word_counts = Counter(word for _, text in rows for word in split_words(text))
    vocab = {word for word, count in word_counts.items() if count >= 2}

    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = (
            [" end"] * (order - 1)
            + [word if word in vocab else " unknown" for word in split_words(text)]
            + [" end"]
        )
        return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]

    def count_ngrams(text: str | None) -> Counter:
        suffixes = [
            ngram[start:] for ngram in extract_ngrams(text) for start in range(order)
        ]
        return Counter(suffixes) + Counter((*suffix[:-1], None) for suffix in suffixes)

    def compute_loss(text: str | None, counts: Counter, scale: float) -> float:
        token_losses = []
        for ngram in extract_ngrams(text):
            prob = 1 / (len(vocab) + 2)
            for suffix in (ngram[start:] for start in reversed(range(order))):
                prob = (scale * counts[suffix] + prior * prob) / (
                    scale * counts[*suffix[:-1], None] + prior
                )
            token_losses.append(-math.log2(prob))
        return math.fsum(token_losses) / len(token_losses)

    per_doc_counts = [count_ngrams(text) for _, text in rows]
    corpus_counts = sum(per_doc_counts, Counter())
    target_counts = sum(
        (
            doc_counts
            for doc_counts, (doc_id, _) in zip(per_doc_counts, rows)
            if doc_id in target_ids
        ),
        Counter(),
    )
    scores = []
    for (doc_id, text), doc_counts in zip(rows, per_doc_counts):
        target_model = (
            target_counts - doc_counts if doc_id in target_ids else target_counts
        )
        background_model = corpus_counts - doc_counts
        scores.append(
            {
                "doc_id": doc_id,
                "in_target": doc_id in target_ids,
                "n_tokens": len(split_words(text)) + 1,
                "target_loss": round(compute_loss(text, target_model, 1), 6),
                "background_loss": round(
                    compute_loss(
                        text,
                        background_model,
                        target_model[None,] / background_model[None,],
                    ),
                    6,
                ),
            }
        )
    return scores


@pytest.mark.parametrize("order, block_tokens", [(1, 10**6), (2, 3000), (3, 10**6)])
def test_odd_rows_match_plain_models(spark, order, block_tokens):
    target_df = spark.createDataFrame(
        [(doc_id,) for doc_id in (0, 4, 15, 16, 16, 21, 999, None)], "doc_id long"
    )
    rows = collect_rows(
        cross_entropy_difference(
            documents(spark, edge_case_rows()), target_df, order, 20.0, block_tokens
        )
    )
    rounded_rows = [
        row
        | {
            column: round(row[column], 6)
            for column in ("target_loss", "background_loss")
        }
        for row in rows
    ]
    assert_same_rows(
        reference_scores(edge_case_rows(), {0, 4, 15, 16, 21}, order, 20.0),
        rounded_rows,
    )


def test_words_without_short_ids_match_reference(spark, monkeypatch):
    monkeypatch.setattr("tallyline.llm.cross_entropy.SHORT_IDS", 500)
    test_odd_rows_match_plain_models(spark, 3, 3000)


def test_multi_slab_blocks_match_reference(spark, monkeypatch):
    monkeypatch.setattr("tallyline.llm.cross_entropy.SLAB_TOKENS", 5)
    test_odd_rows_match_plain_models(spark, 2, 10**6)


def test_block_count_does_not_affect_scores_or_shuffle_partition_count(
    spark, sample_dir
):
    docs_df = read_corpus_table(spark, sample_dir)
    few_blocks_df, many_blocks_df = (
        cross_entropy_difference(
            docs_df, docs_df.filter("lang = 'en'"), block_tokens=size
        )
        for size in (10**6, 5000)
    )
    assert index_by_key(many_blocks_df, "doc_id", "score") == index_by_key(
        few_blocks_df, "doc_id", "score"
    )
    partition_counts = set(
        re.findall(
            r"hashpartitioning\((?:block|bucket)#\w+, (\d+)\)",
            get_physical_plan(many_blocks_df),
        )
    )
    assert partition_counts == {spark.conf.get("spark.sql.shuffle.partitions")}


def test_words_seen_twice_stay_in_vocabulary_in_large_corpus(spark):
    texts = [
        "wanted",
        "wanted",
        "other",
        "other",
        "once",
        "single",
        *["filler " * 100_000] * 43,
    ]
    target_df = spark.createDataFrame([(0,)], "doc_id long")
    result_df = cross_entropy_difference(
        documents(spark, enumerate(texts)), target_df, order=1, prior=1.0
    )
    losses = index_by_key(result_df, "doc_id", "target_loss")
    # The target has two tokens, and the prior is uniform over three vocabulary words and two special tokens.
    seen_loss, unseen_loss = (-math.log2((count + 1 / 5) / 3) for count in (1, 0))
    assert [losses[doc_id] for doc_id in range(1, 6)] == pytest.approx(
        [seen_loss, *[(seen_loss + unseen_loss) / 2] * 4]
    )


def test_empty_corpus_and_empty_target(spark):
    docs_df = documents(spark, edge_case_rows())
    empty_df = documents(spark, [])
    assert cross_entropy_difference(empty_df, docs_df).count() == 0
    assert {
        row["score"]
        for row in collect_rows(cross_entropy_difference(docs_df, empty_df))
    } == {0}


def test_clean_sample_documents_score_lower_than_low_quality_documents(
    spark, large_sample_dir
):
    result_df = cross_entropy_scores(spark, large_sample_dir)
    scores = index_by_key(result_df, "doc_id", "score")
    labels = read_rows(large_sample_dir, "labels")
    low_quality_scores, clean_scores = (
        [scores[row["doc_id"]] for row in labels if row["quality"] == quality]
        for quality in (0, 1)
    )
    assert (
        mean(
            clean < low_quality
            for clean in clean_scores[:400]
            for low_quality in low_quality_scores
        )
        > 0.9
    )
    assert "ReusedExchange" in get_physical_plan(result_df)
