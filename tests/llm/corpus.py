"""Small synthetic corpora for tests."""

import random
import string
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import collect_rows

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = "doc_key row _salt count content digest bytes runs words start score ids a.b".split()


def prose(seed: int, num_words: int = 60) -> str:
    """Generate sentences of random words. Each seed produces different text."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


LONG_TEXT = "\n".join(prose(seed, 50) for seed in range(1000, 4000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, prose(4, 120)),
    (4, prose(4, 120)),
    (5, prose(5)),
    (5, "Ünïcode 文字 🙂 it's\x00   \x1c A\r\n"),
    (None, prose(4, 120)),
    (None, prose(6)),
    (None, None),
    (-(2**63), "x"),
    (2**63 - 1, LONG_TEXT),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of (ID, text) rows, with extra null and conflicting columns."""
    extra_cols = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    extra_cols |= {
        "source": F.lit(None).cast("string"),
        "notes": F.create_map(F.lit(1), F.lit(2)),
    }
    return (
        make_df(spark, "doc_id bigint, text string", rows)
        .repartition(3)
        .withColumns(extra_cols)
    )


def count_by_columns(df: DataFrame, *columns: str) -> Counter:
    """Count each combination of values in the given columns, converting lists to tuples."""
    values = (row.values() for row in collect_rows(df.select(*columns)))
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in values
    )


def read_input_rows(data_dir: str) -> list[tuple]:
    """Read the ID and text of every document in a data directory."""
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    return [tuple(row.values()) for row in table.to_pylist()]


def id_sort_key(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0
