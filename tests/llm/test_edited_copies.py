"""Tests for the edit distance embedding and near-duplicate detection."""

import random
from statistics import mean

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.llm.edit_bounds import (
    edit_distance_lower_bound,
    has_short_edit_script,
    is_within_edit_distance,
)
from tallyline.llm.edit_embedding import (
    PERIOD,
    SAMPLES,
    RandomWalk,
    edit_distance,
    likeness,
)
from tallyline.llm.edited_copies import edited_copy_classes, fingerprint_documents
from tallyline.llm.jobs import document_fingerprints, group_edited_copies
from tallyline.llm.restarted_walks import NO_BAND, RestartedWalks
from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support import assert_same_rows, index_by_key, read_rows, collect_rows


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def add_typos(text: str, num_edits: int, seed: int) -> str:
    """Return the text with synthetic typos: random deletions, substitutions and insertions."""
    rng = random.Random(seed)
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "Q", "Q" + text[pos]]) + text[pos + 1 :]
    return text


@given(
    st.text("abü", max_size=12),
    st.text("abü", max_size=12),
    st.integers(0, 8),
    st.sampled_from(["", "x" * 507]),
)
def test_edit_distance_is_exact_within_limit(left, right, limit, prefix):
    distance = levenshtein(left, right)
    assert edit_distance(prefix + left, prefix + right, limit) == (
        distance if distance <= limit else None
    )


def test_edit_distance_across_multiple_column_blocks():
    text = random_text(0, 170)
    for other in (
        add_typos(text, 60, 1),
        text[40:] + text[:40],
        random_text(1, 170),
        text[:-300],
    ):
        distance = levenshtein(text, other)
        for pair in ((text, other), (other, text)):
            assert [
                edit_distance(*pair, limit) for limit in (distance - 1, distance, 5000)
            ] == [None, *[distance] * 2]


@given(
    st.lists(
        st.tuples(*[st.text("abü", max_size=4)] * 2, st.text("abü", max_size=12)),
        max_size=4,
    )
)
def test_bounds_are_consistent_with_exact_edit_distance(segments):
    left, right = (
        "".join(segment[side] + segment[2] for segment in segments) for side in (0, 1)
    )
    distance = levenshtein(left, right)
    assert edit_distance_lower_bound(
        left, right
    ) <= distance and not has_short_edit_script(left, right, distance - 1)
    assert is_within_edit_distance(
        left, right, distance
    ) and not is_within_edit_distance(left, right, distance - 1)


def test_bounds_resolve_clear_cases_for_short_and_long_texts():
    for num_words in (50, 20_000):
        text = random_text(1, num_words)
        limit = len(text) // 10
        edited = "A new line\n" + add_typos(text, len(text) // 100, 2)
        assert has_short_edit_script(text, edited, limit) and has_short_edit_script(
            edited, text, limit
        )
        assert edit_distance_lower_bound(text, text.upper()) > limit


def test_bands_are_independent_of_batch_contents_and_boundaries():
    texts = [text or "" for _, text in edge_case_rows()] + [
        "tiny",
        random_text(1, 20_000),
        "ab " * 999,
    ]
    walks = RestartedWalks(0.1)
    assert walks.bands(texts).tolist() == [
        walks.bands([text])[0].tolist() for text in texts
    ]


def test_fingerprints_are_independent_of_batching():
    texts = [text or "" for _, text in edge_case_rows()] + [
        random_text(seed, 300) for seed in range(40)
    ]
    walk = RandomWalk(0)
    assert walk.fingerprints(texts) == [walk.fingerprints([text])[0] for text in texts]


def test_fingerprints_match_sampled_reference_walk():
    walk = RandomWalk(3)
    texts = [text or "" for _, text in edge_case_rows() if len(text or "") < 9000]
    for text, actual in zip(texts, walk.fingerprints(texts)):
        level = next(level for level in range(40) if SAMPLES << level >= 3 * len(text))
        emitted, pos = [], 0
        while pos < len(text):
            emitted.append(ord(text[pos]) % 255 + 1)
            pos += int(walk.coins[(len(emitted) - 1) % PERIOD][emitted[-1]])
        assert actual == bytes([level, *emitted[:: 1 << level][:SAMPLES]])


@pytest.mark.parametrize(
    "limit, share", [(0.1, 0.02), (0.1, 0.05), (0.1, 0.08), (0.1, 0.1), (0.05, 0.05)]
)
def test_two_band_recall_is_at_least_90_percent_for_random_typos(
    sample_dir, limit, share
):
    texts = [
        doc["text"] for doc in read_rows(sample_dir, "documents")[:300] if doc["text"]
    ]
    copies = [
        add_typos(text, int(share * len(text)), seed) for seed, text in enumerate(texts)
    ]
    original_bands, copy_bands = map(RestartedWalks(limit).bands, (texts, copies))
    assert (
        ((original_bands == copy_bands) & (original_bands != NO_BAND)).sum(axis=1) >= 2
    ).mean() >= 0.9


def test_rejects_unsupported_edit_limit():
    with pytest.raises(ValueError, match="up to 0.1"):
        RestartedWalks(0.2)


def test_similarity_decreases_with_edit_distance_and_tolerates_shifts():
    walk = RandomWalk(0)
    texts = [random_text(seed, 500) for seed in range(60)]

    def mean_similarity(other_texts: list[str]) -> float:
        return mean(
            map(likeness, walk.fingerprints(texts), walk.fingerprints(other_texts))
        )

    means = [
        mean_similarity(
            [add_typos(text, num_edits, seed) for seed, text in enumerate(texts)]
        )
        for num_edits in (0, 2, 16, 128)
    ]
    assert means == sorted(means, reverse=True) and means[0] == 1 and means[1] > 0.85
    assert (
        mean_similarity(["Q" + text for text in texts]) > 0.85
        and mean_similarity(texts[::-1]) < 0.15
    )


def test_sample_fingerprints_match_local_computation(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    expected = {
        doc["doc_id"]: RandomWalk(0).fingerprints([doc["text"] or ""])[0].hex()
        for doc in docs[::10]
    }
    actual = index_by_key(
        document_fingerprints(spark, sample_dir), "doc_id", "fingerprint"
    )
    assert len(actual) == len(docs) and actual.items() >= expected.items()


def test_comparison_handles_edge_cases_and_preserves_columns(spark):
    docs = documents(spark, edge_case_rows())
    comparisons = collect_rows(
        fingerprint_documents(
            docs, key=F.col("text"), longer=F.concat("text", F.lit("!"))
        )
    )
    assert_same_rows(
        comparisons,
        docs,
        [name for name in docs.columns if name not in ("key", "fingerprint")],
    )
    assert all(
        row["key"]["likeness"] == 1 and row["key"]["edits"] == 0 for row in comparisons
    )
    assert {
        row["longer"]["edits"] for row in comparisons if len(row["text"] or "") > 200
    } == {1}
    assert fingerprint_documents(documents(spark, [])).count() == 0


def test_explicit_pairs_are_verified_without_shared_bands(spark):
    # The inserted lines are synthetic.
    rows = [
        (
            seed,
            random_text(seed, 300),
            "#" * 99 + "\n" + random_text(seed, 300),
            random_text(50 + seed, 300),
        )
        for seed in range(20)
    ]
    docs = documents(spark, rows, "copy", "unrelated")
    comparisons = collect_rows(
        fingerprint_documents(docs, near=F.col("copy"), far=F.col("unrelated"))
    )
    assert any(row["near"]["shared_bands"] == 0 for row in comparisons)
    assert {(row["near"]["edits"], row["far"]["edits"]) for row in comparisons} == {
        (100, None)
    }


def test_groups_near_duplicates_but_not_partial_overlaps(spark):
    rows, expected = [], {}
    for first_id, num_copies in ((100, 60), (200, 3), (300, 2)):
        for doc_id in range(first_id, first_id + num_copies):
            rows.append(
                (doc_id, add_typos(random_text(first_id, 300), doc_id % 3, doc_id))
            )
            expected[doc_id] = first_id
    for doc_id in range(400, 405):
        rows.append((doc_id, random_text(400, 300) + random_text(doc_id, 70)))
        expected[doc_id] = doc_id
    rows += [
        (405, rows[-1][1] + "!"),
        (1, None),
        (2, ""),
        (3, "a"),
        (4, "b"),
        (4, "b"),
        (None, "a"),
    ]
    expected |= {405: 404, 1: 1, 2: 1, 3: 3, 4: 4, None: 3}
    classes = edited_copy_classes(documents(spark, rows))
    assert_same_rows(
        classes,
        [{"doc_id": doc_id, "class_id": expected[doc_id]} for doc_id, _ in rows],
    )
    assert edited_copy_classes(documents(spark, [])).count() == 0


def test_groups_near_duplicates_with_inserted_lines_and_replaced_words(spark):
    # The edits are synthetic.
    rows = []
    for seed in range(40):
        text = random_text(seed, 400)
        substituted = " ".join(
            "other" if i % 25 == 12 else word for i, word in enumerate(text.split(" "))
        )
        edited = random_text(100 + seed, 14) + "\n" + substituted
        assert len(edited) // 20 < edit_distance(text, edited, len(edited) // 10)
        rows += [(seed, text), (100 + seed, edited)]
    classes = index_by_key(
        edited_copy_classes(documents(spark, rows)), "doc_id", "class_id"
    )
    assert all(classes[seed] == seed for seed in range(40))
    assert mean(classes[100 + seed] == seed for seed in range(40)) >= 0.9


def test_detects_injected_near_duplicates_in_sample(spark, sample_dir, tmp_path):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")
    ] + [(-1, random_text(1, 20_000))]
    originals = {-100 - i: row for i, row in enumerate(rows[-180:]) if row[1]}
    for copy_id, (_, text) in originals.items():
        rows.append(
            (
                copy_id,
                add_typos(
                    text, int((0.02, 0.05, 0.08)[copy_id % 3] * len(text)), copy_id
                ),
            )
        )
    documents(spark, rows).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    classes = index_by_key(group_edited_copies(spark, tmp_path), "doc_id", "class_id")
    for rate_index in range(3):
        assert (
            mean(
                classes[copy_id] == classes[original_id]
                for copy_id, (original_id, _) in originals.items()
                if copy_id % 3 == rate_index
            )
            >= 0.9
        )
    assert len(set(classes.values())) > 0.7 * len(rows)


def test_documents_colliding_in_all_bands_are_fully_compared(spark):
    lengths = [*range(100, 112), *range(200, 206), 400, 900]
    classes = edited_copy_classes(
        documents(spark, [(length, "ab " * length) for length in lengths])
    )
    assert index_by_key(classes, "doc_id", "class_id") == {
        length: length // 100 * 100 for length in lengths
    }
