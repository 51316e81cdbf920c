"""Cross-document substring deduplication using suffix arrays built by prefix-free parsing.

The goal follows Lee et al., "Deduplicating training data makes language models better" (ACL
2022). Results are exact: short hashes only partition substrings and never decide a match.

1. A minimiser filter shuffles about one byte per input byte to find candidate passages that may
   occur in multiple documents. The candidates are a highly repetitive fraction of the corpus.
2. Identical passages are deduplicated, keeping the earliest. Their excerpts are partitioned into
   size-bounded shards that co-locate equal substrings. Skewed shards are repartitioned by substring.
3. Each shard is parsed into phrases, and its suffixes are sorted using the suffix arrays of the
   dictionary and the parse. Among equal substrings, only those in the earliest document are kept.
"""

import math
from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadbook.llm.corpus import deduplicate_by_doc_id, select_texts
from squadbook.llm.excerpts import (
    MAX_RUN_LENGTH,
    CHUNK_BYTES,
    MinimiserFilter,
    ShardedSearch,
    SuffixSearch,
    merged,
)
from squadbook.llm.expressions import let
from squadbook.operators.joins import broadcast_if_small, lookup
from squadbook.scratch import materialize, tidy

_RANGE_SCHEMA = "doc_id long, start int, end int"

# Approximate size increase when a passage is sharded, caused by excerpt overlap and padding.
_GROWTH_FACTOR = 5

# A shard is skewed if it exceeds its target size by this factor.
_SKEW_FACTOR = 4


@tidy
def remove_repeats(
    docs: DataFrame, length: int = 50, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs in a document with a lower id.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` ranges (``start``, exclusive ``end``)
    and the ``kept`` bytes. A removal may split a multi-byte character. Matches are computed on the
    original input and never span documents; repeats within a single document are kept. Null text
    is treated as empty, and texts shorter than ``length`` are unchanged. Rows are deduplicated by
    id, keeping the lexicographically greatest text. Rows with a null id are excluded from matching
    and returned unchanged.
    """
    if length < 16:
        raise ValueError("Repeats must be at least 16 bytes long.")
    corpus = deduplicate_by_doc_id(select_texts(docs)).select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("bytes")
    )
    docs_with_id = corpus.filter(F.col("doc_id").isNotNull()).withColumn(
        "start", F.lit(0)
    )
    prefilter = MinimiserFilter(
        length, shards=_total_bytes(docs_with_id) // (_SKEW_FACTOR * shard_bytes) + 1
    )
    candidate_ranges = _run_sharded_search(
        _split_into_chunks(docs_with_id, length), prefilter, shard_bytes
    )
    candidate_docs = corpus.join(_group_ranges_by_document(candidate_ranges), "doc_id")
    passages = _split_into_chunks(
        candidate_docs.select("doc_id", F.inline(_extract_passages())), length
    )

    originals, duplicate_ranges = _deduplicate_passages(passages)
    matched_ranges = _run_sharded_search(
        originals, _planned(originals, length, shard_bytes), shard_bytes
    )
    docs_with_ranges = corpus.join(
        _group_ranges_by_document(matched_ranges.unionByName(duplicate_ranges)),
        "doc_id",
        "left",
    )
    removed = F.coalesce("ranges", F.array())
    return docs_with_ranges.select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        removed.alias("removed"),
        let(F.col("bytes"), lambda data: _remove_ranges(data, removed)).alias("kept"),
    )


def _total_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(F.length("bytes"))).first()[0] or 0


def _split_into_chunks(rows: DataFrame, length: int) -> DataFrame:
    """Split rows into overlapping chunks so each ``length``-byte window falls in exactly one."""
    chunk_offsets = F.sequence(F.lit(0), F.length("bytes") - length, F.lit(CHUNK_BYTES))
    eligible_rows = rows.filter(F.length("bytes") >= length)
    return eligible_rows.withColumn("skipped", F.explode(chunk_offsets)).select(
        "doc_id",
        (F.col("start") + F.col("skipped")).alias("start"),
        F.substring("bytes", F.col("skipped") + 1, CHUNK_BYTES + length - 1).alias(
            "bytes"
        ),
    )


def _deduplicate_passages(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return passages with no exact copy in an earlier document, and the duplicates' byte ranges."""
    passages = materialize(passages.withColumn("digest", F.unhex(F.sha2("bytes", 256))))
    doc_id_bounds = F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    shared_digests = materialize(
        passages.groupBy("digest").agg(*doc_id_bounds).filter("earliest < latest")
    )
    joined = lookup(
        passages, shared_digests, ["digest"], spread_by=["doc_id"], how="left"
    )
    is_duplicate = F.col("doc_id") > F.coalesce("earliest", "doc_id")
    end = (F.col("start") + F.length("bytes")).alias("end")
    originals = joined.filter(~is_duplicate).select("doc_id", "start", "bytes")
    return originals, joined.filter(is_duplicate).select("doc_id", "start", end)


def _build_shard_payloads(chunks: DataFrame, search: ShardedSearch) -> DataFrame:
    return chunks.mapInArrow(
        lambda batches: search.parcels(batches), "shard long, runs binary"
    )


def _planned(passages: DataFrame, length: int, shard_bytes: int) -> SuffixSearch:
    """Choose the shard count and detect skew with a dry run that shuffles only shard sizes."""
    search = SuffixSearch(
        length, shards=_total_bytes(passages) * _GROWTH_FACTOR // shard_bytes + 1
    )
    sizes = (
        _build_shard_payloads(passages, search)
        .groupBy("shard")
        .agg(F.sum(F.length("runs")).alias("size"))
    )
    skewed_shards = dict(
        sizes.filter(F.col("size") > _SKEW_FACTOR * shard_bytes).collect()
    )
    n_overflow_shards = math.ceil(
        sum(skewed_shards.values()) * MAX_RUN_LENGTH / 2 / shard_bytes
    )
    return replace(search, crowded=tuple(skewed_shards), spare_shards=n_overflow_shards)


def _run_sharded_search(
    chunks: DataFrame, search: ShardedSearch, shard_bytes: int
) -> DataFrame:
    """Run ``search`` on each shard and return the matching byte ranges."""

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return search.answers(batches, limit=2 * _SKEW_FACTOR * shard_bytes)

    return (
        _build_shard_payloads(chunks, search)
        .groupBy("shard")
        .applyInArrow(search_shard, _RANGE_SCHEMA)
    )


def _group_ranges_by_document(matches: DataFrame) -> DataFrame:
    """Merge each document's matches into a sorted array of maximal ``ranges``."""
    sorted_matches = matches.repartition("doc_id").sortWithinPartitions(
        "doc_id", "start"
    )
    batch_merged = sorted_matches.mapInArrow(
        lambda batches: map(merged, batches), _RANGE_SCHEMA
    )
    sorted_ranges = F.sort_array(F.collect_list(F.struct("start", "end")))
    by_document = batch_merged.groupBy("doc_id").agg(sorted_ranges.alias("ranges"))
    fully_merged = by_document.withColumn(
        "ranges", let(F.col("ranges"), _merge_adjacent_ranges)
    )
    return broadcast_if_small(materialize(fully_merged))


def _merge_adjacent_ranges(ranges: Column) -> Column:
    """Merge sorted ranges that overlap or touch across batch boundaries."""

    def has_gap_before(i: Column) -> Column:
        return F.coalesce(
            F.get(ranges, i - 1)["end"] < F.get(ranges, i)["start"], F.lit(True)
        )

    return F.zip_with(
        F.filter(ranges["start"], lambda _, i: has_gap_before(i)),
        F.filter(ranges["end"], lambda _, i: has_gap_before(i + 1)),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, start + 1, end - start)


def _extract_passages() -> Column:
    def build_passage(data: Column, byte_range: Column) -> Column:
        excerpt = _slice_bytes(data, byte_range["start"], byte_range["end"])
        return F.struct(byte_range["start"].alias("start"), excerpt.alias("bytes"))

    return let(
        F.col("bytes"),
        lambda data: F.transform("ranges", lambda r: build_passage(data, r)),
    )


def _remove_ranges(data: Column, ranges: Column) -> Column:
    retained_segments = F.zip_with(
        F.array_prepend(ranges["end"], 0),
        F.array_append(ranges["start"], F.length(data)),
        lambda start, end: _slice_bytes(data, start, end).cast("string"),
    )
    return F.array_join(retained_segments, "").cast("binary")
