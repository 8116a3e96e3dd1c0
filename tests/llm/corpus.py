"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = (
    "th",
    "er",
    "on",
    "an",
    "re",
    "ing",
    "ou",
    "é",
    "sch",
    "ción",
    "a",
    "is",
    "ble",
    "ü",
)

# Names that collide with the operators' internal columns, plus some that require quoting.
CLASHING_COLUMNS = (
    *(
        "identity",
        "doc",
        "row",
        "key",
        "kept",
        "fingerprint",
        "score",
        "source",
        "rank",
        "place",
        "ids",
    ),
    *(
        "size",
        "count",
        "features",
        "probability",
        "_salt",
        "_block",
        "fragments",
        "a.b",
        "two words",
    ),
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        return word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]

    return "".join(generate_word() for _ in range(num_words)).strip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicate rows, duplicate ids and unusual characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, "Two  WORDS"),
        (6, generate_text(6, 50)),
        (6, generate_text(6, 50)),
        (6, generate_text(66, 50)),
        (None, generate_text(6, 50)),
        (None, generate_text(7, 30)),
        (None, generate_text(7, 30)),
        (None, None),
        (
            -8,
            "ÄÖ \U0001f600 naïve x\u0085 \x00\x1c 漢字 ﻿<|endoftext|> it's  \n\n 12,5",
        ),
        (9, generate_text(9, 40_000)),
        (10, "x" * 70_000),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text` from `rows`, with all `CLASHING_COLUMNS` appended."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return add_clashing_columns(spark.createDataFrame(table).coalesce(partitions))


def add_clashing_columns(df: DataFrame) -> DataFrame:
    """Append the `CLASHING_COLUMNS`, each with its own name as a literal value."""
    return df.select("*", *[lit(name).alias(name) for name in CLASHING_COLUMNS])


def collect_retained_rows(result: DataFrame) -> list[tuple[int | None, str | None]]:
    """Collect the `(doc_id, text)` pairs a filter retained, asserting that the other columns are unchanged."""
    assert result.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    rows = result.collect()
    assert all(row[2:] == CLASHING_COLUMNS for row in rows)
    return [row[:2] for row in rows]
