"""Small test corpora. All texts are synthetic."""

import os
import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ["ka", "lo", "mi", "ren", "ü", "sto", "é", "va", "nd", "or", "the", "ix"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  leading and   trailing  \n\n\n spaces \n",
    "no break em line\x1cunit\x85next \x00 nul",
    "ΣΊΣΥΦΟΣ İstanbul STRAßE é ǅ ﬁ ①",
    "漢字かな 😀👩‍👩‍👧 \U000e0041 � ▁marked▁▁ spaces",
    "it's 12,345.67 we'll I'M <|endoftext|>x<|STARTOFTEXT|> </s><s> a</w> <unk>",
    "same line\nsame line\r\n\n \nsame line\n#*$%&|<>",
    "a" * 3_000,
    "ab " * 400,
]
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "key",
        "block",
        "weight",
        "rank",
        "code",
        "size",
        "label",
        "count",
        "_",
        "a.b `c`",
        "KEPT",
        "shard",
    ),
    *(
        "fingerprint",
        "token_ids",
        "n_tokens",
        "decoded",
        "n_words",
        "secrets",
        "spans",
        "owner",
        "alignment",
        "id",
    ),
]


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 10 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, a duplicate id and null ids."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(0, 70_000),
                *(random_text(seed, 30 * seed) for seed in range(1, 9)),
            ]
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-2][0], random_text(9, 50)),
        (None, random_text(10, 50)),
        (None, random_text(11, 50)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a three-partition DataFrame with ``doc_id``, ``text``, string ``extra_columns`` and ``CONFLICTING_COLUMN_NAMES``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", *extra_columns], pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
    )


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
