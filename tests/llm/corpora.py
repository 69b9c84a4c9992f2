"""Small synthetic test corpora built from random syllables, noise and special characters."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cricflow import definitions
from cricflow.sources.batch import create_small_df

Row = tuple[int | None, str | None]

_SYLLABLES = "ka lo mi nu pe ra si tu vé wo xa yü".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  words ",
    "nul\x00inside and\x1cseparators\x85that\xa0are no white space",
    "ÀÉÎ İstanbul ΣΊΣΥΦΟΣ 日本語のテキスト 🏏🏏 é J̌",
    "x" * 3000,
    "la " * 400,
]


def make_random_text(seed: int, num_words: int) -> str:
    """Generate random words with occasional line breaks, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "".join(
        word + rng.choice(["\n", ". ", *" " * 12]) for word in words
    ).rstrip()


def replace_random_words(text: str, seed: int, edits: int) -> str:
    """Replace ``edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_overlapping_corpus(seed: int = 0, size: int = 120) -> list[Row]:
    """Build a corpus with exact and near duplicates, shared passages, edge cases and random ids."""
    rng = random.Random(seed)
    passages = [make_random_text(-n, 20 * n) for n in range(1, 5)]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[-3:], passages[3] + " " + passages[3]]
    while len(texts) < size:
        text, draw = make_random_text(rng.random(), rng.randint(30, 150)), rng.random()
        if draw < 0.4:
            passage = rng.choice(passages)
            texts.append(
                f"{text} {passage[rng.randrange(30) :]} {make_random_text(rng.random(), 5)}"
            )
        elif draw < 0.55:
            texts += [
                text,
                *[
                    replace_random_words(text, n, rng.randint(0, 3))
                    for n in range(rng.randint(1, 4))
                ],
            ]
        else:
            texts.append(text)
    return list(zip(rng.sample(range(-50, 10 * size), len(texts)), texts))


def make_edge_case_corpus() -> list[Row]:
    """Build edge-case texts, a very long text, null and duplicate ids, and duplicate rows."""
    duplicate_text = make_random_text(1, 80)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, make_random_text(2, 60_000)),
        (21, duplicate_text),
        (21, duplicate_text),
        (21, make_random_text(3, 70)),
        (None, duplicate_text),
        (None, make_random_text(4, 70)),
        (None, None),
        (-(2**63), make_random_text(5, 60)),
    ]


def documents(spark: SparkSession, rows: list[Row]) -> DataFrame:
    """Create a (doc_id, text) DataFrame from the rows."""
    return create_small_df(spark, rows, "doc_id long, text string")


def read_documents(data_dir: str) -> list[Row]:
    """Read the documents in a data directory as (doc_id, text) tuples."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in the text."""
    return (text or "").encode().lower().decode()


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named reference query in DuckDB against the corpus in a data directory."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(definitions.statements()[name]).to_arrow_table()
