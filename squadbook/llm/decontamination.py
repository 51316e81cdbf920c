"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

A fixed-length signature would miss a short benchmark item inside a long document. Following
Zhu et al., "LSH Ensemble" (VLDB 2016), documents are therefore partitioned by size, here in powers
of two, and each partition's signature is tuned to its upper bound. Signatures use one-permutation
MinHash: the hash range is split into bins, and each keeps its minimum. A bin is a hit for an item
if its minimum is the hash of one of the item's shingles. Pairs with enough hits become candidates,
which are verified by exact shingle comparison.

The shortest item determines how many bins are needed to avoid false negatives: with 15-word items
most shingles get their own bin, and with 100-word items about one in three does.

Only built-in Spark functions are used. Signature hashes are prefiltered with a size-bounded Bloom
filter, so few are shuffled even if the benchmark is too large to broadcast.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadbook.llm.corpus import sanitise_text
from squadbook.llm.expressions import let, map_sliding_windows
from squadbook.operators.joins import broadcast_if_small, lookup
from squadbook.scratch import materialize, tidy

# Maximum Bloom filter size in 64-bit words. Five million shingles give about 1% false positives.
_BLOOM_FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class ContainmentRule:
    """Criteria for matching a document to a benchmark item.

    A document matches if it contains at least a ``threshold`` fraction of the item's distinct
    ``width``-word shingles. ``miss`` bounds the false negative probability in the worst case: the
    shortest item, exactly at the threshold. That probability falls exponentially for longer items
    and closer copies.
    """

    threshold: float = 0.8
    width: int = 5
    miss: float = 1e-5

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")

    def needed(self, n_shingles: Column) -> Column:
        """Return how many of an item's ``n_shingles`` must match to reach the threshold."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return F.ceil(n_shingles.cast("long") * ratio.numerator / ratio.denominator)

    def spare_bits(self, n_shared: int) -> int:
        """Return log2 of the bins per shingle needed to meet the false negative bound ``miss``.

        A false negative occurs when none of the ``n_shared`` shingles is the minimum of its bin.
        """

        def miss_probability(load_factor: float) -> float:
            return (1 + math.expm1(-load_factor) / load_factor) ** n_shared

        return next(
            bits for bits in count(-16) if miss_probability(2.0**-bits) <= self.miss
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, ``n_shared``, ``n_item_shingles`` and their ratio
    ``containment``; the threshold is inclusive. Words are case-insensitive runs of letters and
    digits. A text shorter than the shingle width is a single shingle, so such an item only matches
    a document of exactly those words. A text without words matches nothing. In both inputs,
    duplicate rows count once, and different texts with the same or a null id are evaluated
    separately. Texts are not truncated, other columns are ignored, and the result is empty if
    either input is empty.
    """
    return _find_benchmark_matches(docs, benchmark, rule).select(
        "document.doc_id",
        "item.item_id",
        "n_shared",
        "n_item_shingles",
        (F.col("n_shared") / F.col("n_item_shingles")).alias("containment"),
    )


@tidy
def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the rows of ``docs`` that match a benchmark item, preserving all columns."""
    contaminated = materialize(
        _find_benchmark_matches(docs, benchmark, rule).select("document")
    )
    return docs.join(
        broadcast_if_small(contaminated),
        _record_key("doc_id") == contaminated["document"],
        "left_anti",
    )


def signature(text: Column, width: int, extra_bits: int) -> Column:
    """Compute the MinHash signature: the minimum hash in each non-empty bin.

    A text with up to 2^n shingles has 2^(n + extra_bits) bins.
    """

    def select_bin_minima(hashes: Column) -> Column:
        size_partition = F.ceil(F.log2(F.greatest(F.size(hashes), F.lit(1))))
        bin_bits = F.least(F.greatest(size_partition + extra_bits, F.lit(1)), F.lit(64))

        # The high bits identify the bin, so in sorted order each bin's first hash is its minimum.
        def is_first_in_bin(value: Column, index: Column, low_bits: Column) -> Column:
            changed_bits = value.bitwiseXOR(F.get(hashes, index - 1))
            return ~F.call_function(
                "shiftrightunsigned", changed_bits, low_bits
            ).eqNullSafe(0)

        return let(
            (64 - bin_bits).cast("int"),
            lambda low_bits: F.filter(
                hashes, lambda value, index: is_first_in_bin(value, index, low_bits)
            ),
        )

    return let(
        F.sort_array(map_sliding_windows(_tokenise(text), width, F.xxhash64)),
        select_bin_minima,
    )


@tidy
def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule
) -> DataFrame:
    corpus = docs.select(
        _record_key("doc_id").alias("document"), sanitise_text().alias("text")
    )
    item_shingles = materialize(_build_item_shingles(benchmark, rule))
    candidates = materialize(_candidates(corpus, item_shingles, rule))

    candidate_docs = corpus.join(
        broadcast_if_small(candidates), "document", "left_semi"
    )
    shingles = F.array_distinct(
        map_sliding_windows(_tokenise(F.col("text")), rule.width, _join_words)
    )
    doc_shingles = candidate_docs.select(
        "document", F.explode(shingles).alias("shingle")
    )
    return (
        lookup(doc_shingles, item_shingles, ["shingle"], spread_by=["document"])
        .join(broadcast_if_small(candidates), ["document", "item"], "left_semi")
        .groupBy("document", "item", "n_item_shingles", "needed")
        .agg(F.count_distinct("shingle").alias("n_shared"))
        .filter("n_shared >= needed")
    )


def _candidates(
    corpus: DataFrame, item_shingles: DataFrame, rule: ContainmentRule
) -> DataFrame:
    min_shared = item_shingles.agg(F.min("needed")).first()[0] or 1
    minhashes = signature(F.col("text"), rule.width, rule.spare_bits(min_shared))
    doc_hashes = corpus.select("document", F.explode(minhashes).alias("hash"))
    doc_hashes = materialize(_apply_bloom_filter(doc_hashes, item_shingles))
    hits = lookup(
        doc_hashes,
        item_shingles.select("hash", "item", "needed"),
        ["hash"],
        spread_by=["document"],
    )
    # Expect at least one hit per `min_shared` shared shingles, so longer items require more hits.
    has_enough_hits = F.col("count") >= F.floor(F.col("needed") / min_shared)
    hit_counts = hits.groupBy("document", "item", "needed").count()
    return hit_counts.filter(has_enough_hits).select("document", "item")


def _apply_bloom_filter(probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
    """Keep the rows of ``probe_df`` whose ``hash`` passes a Bloom filter built from ``build_df``.

    Each hash sets three bits within a single 64-bit word.
    """
    word_index = F.pmod("hash", _BLOOM_FILTER_WORDS)
    bit_positions = (
        F.pmod(F.shiftright("hash", shift), 64).cast("int") for shift in (20, 26, 32)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda a, b: a.bitwiseOR(b), bit_masks)
    bloom_filter = F.broadcast(
        build_df.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )
    return probe_df.join(
        bloom_filter,
        [word_index == F.col("word"), mask.bitwiseAND(F.col("bits")) == mask],
        "semi",
    )


def _build_item_shingles(benchmark: DataFrame, rule: ContainmentRule) -> DataFrame:
    def build_shingle_struct(*words: Column) -> Column:
        return F.struct(
            F.xxhash64(*words).alias("hash"), _join_words(*words).alias("shingle")
        )

    exploded_shingles = F.inline(
        map_sliding_windows(
            _tokenise(sanitise_text()), rule.width, build_shingle_struct
        )
    )
    shingles = benchmark.select(
        _record_key("item_id").alias("item"), exploded_shingles
    ).distinct()
    shingle_counts = shingles.groupBy("item").agg(F.count("*").alias("n_item_shingles"))
    return shingles.join(shingle_counts, "item").withColumn(
        "needed", rule.needed(F.col("n_item_shingles"))
    )


def _record_key(id_column: str) -> Column:
    return F.struct(id_column, F.xxhash64(sanitise_text()).alias("digest"))


def _tokenise(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def _join_words(*words: Column) -> Column:
    return F.concat_ws(" ", *words)
