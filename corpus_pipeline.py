"""Convert a raw corpus into token ids for training.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve their input
columns, including any extra ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadbook.llm import bpe, decontamination, near_duplicates, pii, quality
from squadbook.llm.corpus import read_table
from squadbook.llm.queries import DECISION_THRESHOLD, quality_model, vocabulary
from squadbook.scratch import materialize, scratch_scope, tidy
from squadbook.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that the quality classifier accepts. Null text is scored as an empty string."""
    return quality.filter_by_quality(
        docs, quality_model(spark, sf_dir), DECISION_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by 80% five-word shingle overlap and keep one lowest-id row per cluster.

    Documents with no words or no id never match, so they are all kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain 80% of a benchmark item's five-word shingles. Empty texts are kept."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. Null text stays null."""
    redacted = pii.redact(docs, pii.fit_span_model(docs))
    return redacted.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and whether the encoding is lossless.

    Null or empty text produces no tokens.
    """
    encoded = bpe.round_trip(docs, vocabulary())
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "token_ids", n_tokens, "lossless")


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("bpe", tokenize),
]


@tidy
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


@scratch_scope()
def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into token ids for training."
    )
    parser.add_argument(
        "corpus", help="folder of the Parquet tables documents, labels, benchmark"
    )
    parser.add_argument(
        "output", help="new folder to write the token ids to as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
