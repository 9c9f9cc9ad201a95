"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.crosscheck import get_crosscheck_sql
from playmart.registry import Query
from tests.builders import arrow_table, make_df
from tests.compare import assert_rows

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "one",
    "Two WORDS",
    "  spaced   out  text ",
    "nul\x00byte and \x1f unit\x85next\xa0line end",
    "Ünïcödé İSTANBUL straße 日本語のテキスト 🙂🙂 \U0010ffff",
    "1234 5678 !!! ###",
    "again " * 40,
]

# Column names that collide with operator output or intermediate columns, or that need quoting.
CLASHING_COLUMNS = [
    "row",
    "doc",
    "count",
    "fingerprint",
    "score",
    "size",
    "group",
    "secrets",
    "n_hit",
    "a.b",
    "c `d",
]


def generate_text(
    seed: int,
    n_words: int,
    syllables: str = "ba de fi go hu ka le mi no pu ra se ti vo",
) -> str:
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return (doc_id, text) rows covering all edge-case texts, a long text, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(-1, 30_000)], first_id))
    duplicate_row = (first_id - 1, generate_text(-2, 60))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (first_id - 1, generate_text(-3, 60)),
        (None, generate_text(-4, 60)),
        (None, None),
    ]


def table(spark: SparkSession, name: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Build a DataFrame with the schema of the named corpus table. Unspecified columns default to null."""
    return make_df(spark, rows, **TABLES[name])


def documents(spark: SparkSession, rows: Iterable[tuple | dict]) -> DataFrame:
    """Build a documents DataFrame with every column in ``CLASHING_COLUMNS`` added and set to 'extra'."""
    return table(spark, "documents", rows).select(
        "*", *[F.lit("extra").alias(name) for name in CLASHING_COLUMNS]
    )


def write_corpus(corpus_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    for name, columns in TABLES.items():
        pq.write_table(
            arrow_table(columns, tables.get(name, [])), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def read_corpus_rows(corpus_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{corpus_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_matches_reference_sql(
    spark: SparkSession, query: Query, corpus_dir: str
) -> None:
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    actual = query(spark, corpus_dir)
    expected = connection.sql(get_crosscheck_sql(query))
    assert actual.columns == expected.columns
    assert_rows(actual, expected.fetchall())
