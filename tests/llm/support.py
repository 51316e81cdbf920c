"""Synthetic corpora and helpers for testing the corpus operators."""

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score spans label digest start bytes item hash node kept row metadata count".split()

BLANK_TEXTS = [None, "", " \n\t "]


def words(rng: Random, num_words: int) -> list[str]:
    """Generate synthetic words with a skewed frequency distribution."""
    syllables = ["ba", "ce", "di", "fo", "gu", "lé", "mi", "no", "pü", "ra", "si", "to"]
    return [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 4])))
        for _ in range(num_words)
    ]


def generate_text(rng: Random, num_words: int) -> str:
    """Generate a text of ``num_words`` synthetic words."""
    return " ".join(words(rng, num_words))


def corpus(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    """Build a DataFrame from (id, text) rows, with extra columns to expose name collisions."""
    docs = frame(spark, "doc_id bigint, text string", rows).repartition(partitions)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def collect_by_id(df: DataFrame, column: str) -> dict:
    """Collect one column of a small DataFrame into a dict keyed by ``doc_id``."""
    return dict(df.select("doc_id", column).collect())


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a sample table into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))


def shingles(tokens: list[str], width: int = 5) -> set[tuple]:
    """Return the ``width``-word shingles; a shorter, non-empty input yields a single shingle."""
    starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    return {tuple(tokens[start : start + width]) for start in starts}
