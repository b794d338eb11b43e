"""Small test corpora and helpers. All text defined here is synthetic."""

import hashlib
import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  Words",
    "ÄÖ İ ß ΟΔΟΣ naïve e\u0301 漢字 \U0001f600\u00a0wide\u2003space\x1fend\x00nul",
    "it's <|endoftext|> x\n\n <|startoftext|>'ll  \u00a0 123 4.5\r\n",
    "z" * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "node",
    "words",
    "score",
    "kept",
    "ids",
    "id_key",
    "shard",
    "count",
    "key",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def generate_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("aeioudlmnrst", k=rng.randint(3, 8))) for _ in range(count)
    ]


def generate_prose(rng: random.Random, count: int) -> str:
    """Generate random text in which every fourth word is a stop word."""
    words = generate_words(rng, count)
    words[::4] = rng.choices(["the", "of", "and"], k=len(words[::4]))
    return " ".join(words)


def mutate_words(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split()
    for index, word in zip(
        rng.sample(range(len(words)), num_changes), generate_words(rng, num_changes)
    ):
        words[index] = word
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a ``doc_id, text`` DataFrame coalesced to two partitions, plus conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows).coalesce(2)
    )


def make_edge_case_rows(
    long_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case texts, a long text, a duplicate row, a reused ID and a null ID."""
    rng = random.Random(0)
    duplicate_text = generate_prose(rng, 60)
    extra_rows = [
        (50, generate_prose(rng, long_words)),
        (51, duplicate_text),
        (51, duplicate_text),
        (51, generate_prose(rng, 70)),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *extra_rows, (None, generate_prose(rng, 80))]


def read_fixture_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def connect_duckdb_documents(table: pa.Table) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.register("documents", table)
    return connection


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``tests.builders.collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
