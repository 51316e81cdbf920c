"""Corpus loading and preprocessing helpers shared by several operators."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from squadbook.llm.arrays import split_batches
from squadbook.operators.joins import broadcast_if_small
from squadbook.scratch import materialize

SLICE_BYTES = 2 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in a text column."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitised, non-null ``text``."""
    return docs.select("doc_id", sanitise_text().alias("text"))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the text that sorts last. Keep all rows with null ids.

    Only ids are shuffled to detect duplicates, so a corpus without any avoids a full shuffle.
    """
    counts = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = materialize(counts.where("count > 1").select("doc_id"))
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(duplicate_ids)
    row = F.struct("*")
    deduplicated = (
        docs.join(duplicate_ids, "doc_id", "left_semi")
        .select(
            "doc_id",
            row.alias("row"),
            F.struct(sanitise_text(), F.to_json(row)).alias("order"),
        )
        .groupBy("doc_id")
        .agg(F.max_by("row", "order").alias("row"))
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").unionByName(
        deduplicated.select("row.*")
    )


def map_documents(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Sequence],
    output_ddl: str,
    sized_by: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to Arrow batches, returning the first input column and the computed ones.

    ``batch_fn`` returns one array per column in ``output_ddl``. It receives slices with about
    ``slice_bytes`` in the ``sized_by`` column, or a single larger row, so its memory usage does
    not depend on Spark's batch size.
    """
    key = df.schema[0]
    schema = StructType(
        [StructField(key.name, key.dataType), *StructType.fromDDL(output_ddl)]
    )
    arrow_types = to_arrow_schema(schema).types[1:]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, sized_by, slice_bytes):
            outputs = [
                pa.array(values, dtype)
                for values, dtype in zip(batch_fn(batch), arrow_types)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), *outputs], schema.names)

    return df.mapInArrow(process_batches, schema)


@dataclass(frozen=True)
class SampleLimits:
    """The maximum row count and total text size of a classifier's training sample."""

    rows: int = 8_000
    text_bytes: int = 32 << 20


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    extra_columns: Sequence[Column] = (),
) -> DataFrame:
    """Sample distinct full texts within ``limits``, as ``example`` (digest and label) and ``text``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and multiple
    labels for a text are averaged. Texts are selected in hash order, so the sample is independent
    of ids and partitioning. Only the sampled texts are shuffled.
    """
    text = sanitise_text()
    hashed_docs = docs.select(
        "doc_id", F.xxhash64(text).alias("digest"), text.alias("text"), *extra_columns
    )
    valid_labels = labels.select("doc_id", F.col("label").try_cast("double")).where(
        "label IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    sampled = (
        hashed_docs.select("doc_id", "digest", F.octet_length("text").alias("size"))
        .where(F.col("size") <= limits.text_bytes)
        .join(valid_labels, "doc_id")
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.avg("label").alias("label"))
        .orderBy("digest")
        .limit(limits.rows)
        .withColumn("size", F.sum("size").over(Window.orderBy("digest")))
        .where(F.col("size") <= limits.text_bytes)
    )
    return (
        hashed_docs.join(F.broadcast(sampled), ["doc_id", "digest"])
        .groupBy("digest", "label")
        .agg(F.min(F.struct(*hashed_docs.columns[2:])).alias("row"))
        .select(F.struct("digest", "label").alias("example"), "row.*")
    )
