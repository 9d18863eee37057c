"""Test token alignment against a reference that uses the tokenizer libraries and offset sets instead of recursion."""

from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyline.llm import jobs
from tallyline.llm.token_alignment import (
    align_tokens,
    count_links,
    describe_alignments,
    find_group_starts,
    pack_links,
    score_links,
    format_groups,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    get_physical_plan,
    tokenizer_file,
)
from tests.support import read_rows

A = tokenizer_file(jobs.BYTE_TOKENIZER)
B = tokenizer_file(jobs.PIECE_TOKENIZER)
PRINTABLE_BYTES = [
    byte for byte in range(256) if 33 <= byte <= 126 or byte >= 161 and byte != 173
]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(256 + index): byte
    for index, byte in enumerate(
        byte for byte in range(256) if byte not in PRINTABLE_BYTES
    )
}


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_tokenizer = Tokenizer.from_file(A)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=B)


def reference_alignment(
    text: str | None,
) -> tuple[list[int], list[int], str, list[tuple[int, int]]]:
    """Return both tokenizers' IDs, the formatted groups and the linked ID pairs, computed byte by byte."""
    a_tokenizer, b_tokenizer = libraries()
    a_ids, b_ids = (
        (
            a_tokenizer.encode(f" {text}", add_special_tokens=False).ids,
            b_tokenizer.encode(text),
        )
        if text
        else ([], [])
    )
    a_bytes = [
        bytes(map(CHAR_TO_BYTE.get, a_tokenizer.id_to_token(token_id)))
        for token_id in a_ids
    ]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(b_tokenizer.id_to_piece, b_ids))
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], [], "", []
    boundaries = (
        accumulate(map(len, tokens), initial=0) for tokens in (a_bytes, b_bytes)
    )
    a_index, b_index = (
        {end: n for n, end in enumerate(offsets)} for offsets in boundaries
    )
    groups = ";".join(
        "|".join(
            ",".join(map(str, ids[index[start] : index[end]]))
            for ids, index in ((a_ids, a_index), (b_ids, b_index))
        )
        for start, end in pairwise(sorted(a_index.keys() & b_index.keys()))
    )
    byte_to_token = (
        [n for n, token in enumerate(tokens) for _ in token]
        for tokens in (a_bytes, b_bytes)
    )
    return (
        a_ids,
        b_ids,
        groups,
        [(a_ids[i], b_ids[j]) for i, j in sorted(set(zip(*byte_to_token)))],
    )


def reference_scores(
    links_by_row: list[list[tuple[int, int]]],
) -> list[tuple[int, int]]:
    link_counts = Counter(link for links in links_by_row for link in links)
    max_counts = Counter()
    for (_, b_id), count in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            sum(link_counts[link] == max_counts[link[1]] for link in links),
            sum(map(link_counts.get, links)),
        )
        for links in links_by_row
    ]


def encode_links(links: list[tuple[int, int]] | None) -> bytes | None:
    return (
        None
        if links is None
        else pack_links(np.array([a_id << 32 | b_id for a_id, b_id in links], np.int64))
    )


@settings(deadline=None, max_examples=300)
@given(
    st.sets(st.integers(1, 79)),
    st.sets(st.integers(1, 79)),
    st.lists(st.integers(0, 80), max_size=4),
)
def test_find_group_starts_returns_all_shared_boundaries(a_ends, b_ends, text_ends):
    text_offsets = sorted([0, *text_ends, 80])
    a, b = (np.array(sorted({*ends, *text_offsets})) for ends in (a_ends, b_ends))
    a_starts, b_starts = find_group_starts(
        a, b, np.searchsorted(a, text_offsets), np.searchsorted(b, text_offsets)
    )
    assert a[a_starts].tolist() == b[b_starts].tolist() == sorted({*a} & {*b})


def test_long_interval_without_shared_boundary_is_one_group():
    a = np.arange(0, 2_000_001, 2)
    b = np.array([0, *range(1, 2_000_000, 2), 2_000_000])
    assert [
        len(starts)
        for starts in find_group_starts(
            a, b, np.array([0, len(a) - 1]), np.array([0, len(b) - 1])
        )
    ] == [2, 2]


def test_edge_case_alignments_match_reference(spark):
    rows = [
        *edge_case_rows(),
        (90, "漢字かな 😀👩‍👩‍👧 \U000e0041 �　 é  x"),
        (91, "x" * 40_000),
        (92, " "),
        (93, "\n a"),
    ]
    aligned = (
        align_tokens(documents(spark, rows), A, B)
        .select("doc_id", "alignment", "alignment.*")
        .toArrow()
    )
    formatted_groups = format_groups(aligned["alignment"].combine_chunks()).to_pylist()
    actual = [
        (
            row["doc_id"],
            row["a_ids"],
            row["b_ids"],
            groups,
            [divmod(link, 2**32) for link in row["links"]],
        )
        for row, groups in zip(
            aligned.drop_columns("alignment").to_pylist(), formatted_groups
        )
    ]
    expected = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [doc_id for doc_id, a_ids, *_ in expected if not a_ids] == [0, 1, 8]


@pytest.mark.parametrize("broadcast_links", [1, 4, 1000])
def test_scores_are_independent_of_broadcast_size(spark, broadcast_links):
    links_by_row = [
        [(1, 7), (1, 7), (2, 7)],
        [(2, 7), (3, 7), (3, 8)],
        [],
        None,
        [(4, 9)] * 9,
        [(4, 9)] * 9,
        [(5, 9)],
    ]
    encoded_rows = [
        (n // 2, encode_links(links)) for n, links in enumerate(links_by_row)
    ]
    links_df = spark.createDataFrame(encoded_rows, "id int, links binary").withColumn(
        "n_best", F.lit("extra")
    )
    expected = [
        (n // 2, *scores)
        for n, scores in enumerate(
            reference_scores([links or [] for links in links_by_row])
        )
    ]
    assert sorted(
        map(tuple, score_links(links_df, broadcast_links).collect())
    ) == sorted(expected)


def test_tied_links_are_all_marked_best(spark):
    links_df = spark.createDataFrame(
        [(encode_links([(1, 7), (2, 7)] * 2 + [(3, 7)]),)], "links binary"
    )
    link_counts = count_links(links_df).drop("link").collect()
    assert sorted(map(tuple, link_counts)) == [
        (1, 7, 2, True),
        (2, 7, 2, True),
        (3, 7, 1, False),
    ]


@pytest.mark.parametrize("texts", [[], [None, "", "a ▁ b"]])
def test_handles_empty_input_and_unalignable_texts(spark, tmp_path, texts):
    documents(spark, enumerate(texts)).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in range(len(texts))]
    assert (
        sorted(map(tuple, jobs.tokenizer_alignment(spark, tmp_path).collect()))
        == expected
    )


def test_rejects_tokenizer_that_drops_bytes(spark):
    with pytest.raises(ValueError, match="do not keep the bytes"):
        align_tokens(documents(spark, []), tokenizer_file(jobs.WORD_TOKENIZER), B)


def test_texts_are_tokenized_once_and_never_shuffled(spark, sample_dir):
    alignments_df = describe_alignments(jobs.read_corpus_table(spark, sample_dir), A, B)
    plan = get_physical_plan(
        alignments_df.select("alignment.n_a", "alignment.groups_sha256")
    )
    assert "Exchange" not in plan and plan.count("on_batch(") == 1


def test_sample_document_alignments_match_reference(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    alignments = [reference_alignment(doc["text"]) for doc in docs]
    expected = [
        (doc["doc_id"], len(a_ids), len(b_ids), groups.count("|"), len(links), *scores)
        + (groups and sha256(groups.encode()).hexdigest(),)
        for doc, (a_ids, b_ids, groups, links), scores in zip(
            docs, alignments, reference_scores([links for *_, links in alignments])
        )
    ]
    assert sorted(
        map(tuple, jobs.tokenizer_alignment(spark, sample_dir).collect())
    ) == sorted(expected)
