"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents``, their ``labels`` and ``benchmark`` items for decontamination.
"""

import os
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadbook.llm import bpe, pii, quality, toxicity
from squadbook.llm.corpus import read_table
from squadbook.llm.decontamination import find_contamination
from squadbook.llm.licenses import scan_licenses
from squadbook.llm.minhash import MinHash
from squadbook.llm.near_duplicates import near_duplicate_groups
from squadbook.llm.pii_labelers import PII_KINDS
from squadbook.llm.repeats import remove_repeats

# Minimum score at which a classifier predicts label 1.
DECISION_THRESHOLD = 0.3

RANK_FILE = "byte_bpe_50k.tiktoken"


@dataclass(frozen=True)
class Holdout:
    """A train/test split: the target column in ``labels`` and the fold excluded from training."""

    label: str
    folds: int
    held_fold: int

    def held_out(self) -> Column:
        fold = F.crc32(F.col("doc_id").cast("string")) % self.folds
        return fold.eqNullSafe(self.held_fold)

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels = read_table(spark, data_dir, "labels").filter(~self.held_out())
        return labels.select("doc_id", F.col(self.label).alias("label"))

    def report(self, scores: DataFrame) -> DataFrame:
        predicted = (
            (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
        )
        return scores.select(
            "doc_id", self.held_out().alias("held_out"), "score", predicted
        )


QUALITY = Holdout("quality", folds=5, held_fold=0)
TOXICITY = Holdout("toxic", folds=4, held_fold=2)


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality classifier on the text and length of the documents in the training folds."""
    docs = read_table(spark, data_dir, "documents")
    return quality.fit_quality(
        docs, QUALITY.training_labels(spark, data_dir), metadata=["n_chars"]
    )


def vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    directory = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return bpe.Vocabulary.from_rank_file(directory / RANK_FILE)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    return QUALITY.report(quality.score_quality(docs, quality_model(spark, data_dir)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, TOXICITY.training_labels(spark, data_dir))
    return TOXICITY.report(toxicity.score_toxicity(docs, model))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.round_trip(read_table(spark, data_dir, "documents"), vocabulary())
    serialised_ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialised_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated documents with the matching benchmark item and its overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of the base spans."""
    docs = read_table(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialise_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return pii.find_personal_data(docs, pii.fit_span_model(docs)).select(
        "doc_id",
        *(
            count_base_spans(kind.name).alias(f"n_{kind.name}")
            for kind in PII_KINDS
            if kind.base
        ),
        F.sha2(serialise_spans(base_spans), 256).alias("base_sha256"),
        serialise_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at 85% similarity over five-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(threshold=0.85)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte repeats of earlier documents; return removal counts and an output digest."""
    lengths = F.transform(
        "removed", lambda span: (span["end"] - span["start"]).cast("long")
    )
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_removed"
        ),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, most restrictive category, maximum coverage and notices."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.array_join(F.array_sort(F.array_distinct("notices.license")), ",").alias(
            "licenses"
        ),
        "category",
        F.array_max("notices.coverage").alias("coverage"),
        F.to_json("notices").alias("notices"),
    )
