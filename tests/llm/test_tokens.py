"""Test the BPE automaton and token counts against the reference tokenizer libraries."""

import itertools
import json
import random
from hashlib import sha256
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyline.llm import bpe
from tallyline.llm.jobs import (
    PIECE_TOKENIZER,
    WORD_TOKENIZER,
    bpe_round_trip,
    token_counts,
)
from tallyline.llm.token_automaton import compile_merges
from tallyline.llm.token_counts import (
    PieceEncoder,
    count_tokens,
    find_frequent_pretokens,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    get_physical_plan,
    tokenizer_file,
)
from tests.support import assert_same_rows, index_by_key, read_rows, collect_rows

BYTE_TOKENIZER = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def words():
    return Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=tokenizer_file(PIECE_TOKENIZER))


def random_token_rows(vocabulary: list[str]) -> list[tuple]:
    """Return edge-case rows plus random strings of tokens, whitespace and rare characters."""
    rng = random.Random(0)
    pools = [
        vocabulary,
        [" ", "  ", "\n", "\r", "'s", "!", "▁"],
        [chr(code) for code in range(0, 0xD800, 7)],
    ]
    texts = (
        "".join(rng.choice(rng.choice(pools)) for _ in range(rng.randint(1, 30)))
        for _ in range(3000)
    )
    return [*edge_case_rows(), *enumerate(texts, 100)]


def whitespace_rows() -> list[tuple]:
    """Return rows with each whitespace type next to spaces and special tokens, and a special token split across rows."""
    spaces = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
        "\u180e",
        "\u200b",
        "\ufeff",
    ]
    templates = [
        "a{0}  b",
        "a {0} b",
        "a{0}{0}\n\n b ",
        "{0}\n",
        "a {0}<|endoftext|>{0} 's",
    ]
    texts = [template.format(space) for space in spaces for template in templates]
    return list(enumerate([*texts, *["text|>! x!<|endof"] * 9], 10_000))


def test_automaton_matches_naive_bpe_on_all_short_words():
    merges = [
        ("a", "a"),
        ("b", "a"),
        ("aa", "b$"),
        ("aa", "aa"),
        ("a", "ba"),
        ("b", "b"),
        ("aa", "a"),
        ("ba", "a$"),
    ]
    vocabulary = ["a", "b", "a$", "b$", *map("".join, merges)]
    automaton = compile_merges(
        {token: token_id for token_id, token in enumerate(vocabulary)}, merges, "$"
    )
    short_words = [
        "".join(letters)
        for length in range(1, 11)
        for letters in itertools.product("ab", repeat=length)
    ]
    ids, offsets = automaton.encode(short_words)
    for word, (start, end) in zip(short_words, itertools.pairwise(offsets)):
        expected = "".join(f"<{letter}>" for letter in word)[:-1] + "$>"
        for left, right in merges:
            expected = expected.replace(f"<{left}><{right}>", f"<{left}{right}>")
        assert (
            "".join(f"<{vocabulary[token_id]}>" for token_id in ids[start:end])
            == expected
        )


def test_encode_and_decode_handle_edge_cases(spark, words, monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_ENTRIES", 50)
    path = tokenizer_file(WORD_TOKENIZER)
    docs_df = documents(
        spark,
        random_token_rows(
            sorted(token.removesuffix("</w>") for token in words.get_vocab())
        ),
    )
    rows = collect_rows(bpe.decode(bpe.encode(docs_df, path), path))
    assert_same_rows(
        rows, docs_df, docs_df.drop("token_ids", "n_tokens", "decoded").columns
    )
    for row in rows:
        ids = words.encode(row["text"] or "", add_special_tokens=False).ids
        assert (row["token_ids"], row["n_tokens"]) == (ids, len(ids))
        assert row["decoded"] == words.decode(ids, skip_special_tokens=False)
    assert bpe.encode(documents(spark, []), path).count() == 0
    invalid_df = spark.createDataFrame(
        [(1, None), (2, [0, None, -1, 10**6, 1])], "doc_id long, token_ids array<int>"
    )
    assert index_by_key(bpe.decode(invalid_df, path), "doc_id", "decoded") == {
        1: "",
        2: '! "',
    }


def test_byte_level_encoding_matches_reference_and_round_trips(spark, sample_dir):
    path = tokenizer_file(BYTE_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    vocabulary = tokenizer.decode_batch(
        [[token_id] for token_id in range(tokenizer.get_vocab_size())], False
    )
    samples = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
    ]
    docs_df = documents(
        spark,
        [
            *random_token_rows(vocabulary),
            *whitespace_rows(),
            *samples,
            (-1, "".join(vocabulary)),
        ],
    )
    rows = collect_rows(bpe.encode(docs_df, path, decoded=True))
    assert_same_rows(
        rows, docs_df, docs_df.drop("token_ids", "n_tokens", "decoded").columns
    )
    for row in rows:
        assert (
            row["token_ids"]
            == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == (row["text"] or "")
    # Random sequences of single-byte token IDs, most of which are not valid UTF-8.
    random_ids = {
        seed: random.Random(seed).choices(range(256), k=12) for seed in range(200)
    }
    decoded_df = bpe.decode(
        spark.createDataFrame(random_ids.items(), "doc_id long, token_ids array<int>"),
        path,
    )
    assert index_by_key(decoded_df, "doc_id", "decoded") == {
        seed: tokenizer.decode(ids) for seed, ids in random_ids.items()
    }


def test_sample_documents_round_trip_without_a_shuffle(spark, sample_dir, words):
    expected = {}
    for row in read_rows(sample_dir, "documents"):
        ids = words.encode(row["text"] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), words.decode(ids, skip_special_tokens=False)
        expected[row["doc_id"]] = (
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )
    result_df = bpe_round_trip(spark, sample_dir)
    assert (
        index_by_key(result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_counts_sample_document_tokens_without_a_shuffle(spark, sample_dir, pieces):
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_rows(sample_dir, "documents")
    }
    counts = {doc_id: len(pieces.encode(text)) for doc_id, text in texts.items()}
    expected = {
        doc_id: (len(texts[doc_id].encode()), count, count > 4096)
        for doc_id, count in counts.items()
    }
    result_df = token_counts(spark, sample_dir)
    assert (
        index_by_key(result_df, "doc_id", "n_bytes", "n_tokens", "over_limit")
        == expected
    )
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("entries", [0, 300, 200_000])
def test_counts_are_independent_of_lookup_table_size(spark, pieces, entries):
    docs_df = documents(
        spark, random_token_rows(pieces.id_to_piece(list(range(len(pieces)))))
    )
    rows = collect_rows(
        count_tokens(
            docs_df,
            tokenizer_file(PIECE_TOKENIZER),
            table_entries=entries,
            cache_entries=100,
        )
    )
    assert_same_rows(rows, docs_df, docs_df.drop("n_tokens").columns)
    assert [row["n_tokens"] for row in rows] == [
        len(pieces.encode(row["text"] or "")) for row in rows
    ]
    assert [row["n_table_misses"] for row in rows if row["text"] == "ab " * 400] == [
        0 if entries else 401
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_counts_match_hugging_face_tokenizers(spark, name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    docs_df = documents(
        spark, [*random_token_rows(sorted(tokenizer.get_vocab())), *whitespace_rows()]
    )
    rows = collect_rows(count_tokens(docs_df, tokenizer_file(name), table_entries=300))
    expected = [
        len(tokenizer.encode(row["text"] or "", add_special_tokens=False))
        for row in rows
    ]
    assert [row["n_tokens"] for row in rows] == expected


def test_frequent_pretokens_are_counted_over_all_documents(spark):
    # The two most frequent words each occur in a single document; the third occurs in every partition.
    text_expr = "CASE id WHEN 7 THEN repeat('first ', 90000) WHEN 39000 THEN repeat('second ', 50000) ELSE '' END"
    docs_df = spark.range(0, 40_000, 1, 5).selectExpr(
        f"{text_expr} || 'third ' || id AS text"
    )
    assert find_frequent_pretokens(docs_df, PieceEncoder, 3).to_pylist() == [
        b" first",
        b" second",
        b" third",
    ]


def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(documents(spark, []), tokenizer_file(PIECE_TOKENIZER)).count() == 0
    )


@pytest.mark.parametrize(
    "part, change, message",
    [
        ("model", {"dropout": 0.1}, "all its merges"),
        ("pre_tokenizer", {"add_prefix_space": True}, "unchanged bytes"),
    ],
)
def test_rejects_unsupported_tokenizers(spark, tmp_path, part, change, message):
    config = json.loads(Path(tokenizer_file(BYTE_TOKENIZER)).read_bytes())
    path = tmp_path / "changed.json"
    path.write_text(json.dumps(config | {part: config[part] | change}))
    for operator in (bpe.encode, count_tokens):
        with pytest.raises(ValueError, match=message):
            operator(documents(spark, []), str(path))
