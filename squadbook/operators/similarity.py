"""Exact set similarity search that finds one near-duplicate per set.

Uses prefix filtering: with tokens sorted by ascending frequency, two sets that overlap enough must
share tokens in their prefixes (Xiao et al., "Efficient similarity joins for near duplicate
detection", WWW 2008), so very common tokens generate no candidates. The low bits of a token are its
*class*, and sets that share more tokens than they have classes must share two in one class. A set's
*signatures* are therefore its same-class pairs of prefix tokens, which are far more selective than
single tokens. Only sets with about one token per class also emit single-token signatures.

One match per set is enough, so the search for a set stops as soon as it is matched:

1. Identical sets are matched to each other and deduplicated to one representative.
2. Each set is paired with the first posting of each of its signatures, which resolves large
   clusters of near-duplicates.
3. Each set that is still unmatched is paired with all postings of its signatures, with no cap.

Candidate pairs are pruned by set size, signature position and 256-bit digests. The remaining pairs
are deduplicated and verified against their full token sets.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadbook.operators.joins import (
    broadcast_if_small,
    lookup,
    salt,
    with_group_aggregates,
)
from squadbook.operators.partitions import repartition_to_fit
from squadbook.operators.versions import keep_last
from squadbook.scratch import materialize

CLASS_BITS = 6

_DIGEST_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
_POSTING_COLUMNS = ("size", "id", "reach", *_DIGEST_COLUMNS)
_SETS_PER_SLICE = 2_000
# Prevents floating-point error from excluding a pair that lies exactly on the threshold.
_TOLERANCE = 1e-9


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Find a ``match_id`` for each row of ``id`` and sorted, distinct 64-bit ``tokens``.

    A match has a Jaccard ``similarity`` of at least ``threshold``, and one is returned for every
    set that has any. The search is fastest if frequently co-occurring tokens differ in their
    lowest ``CLASS_BITS`` bits.
    """
    # Use 128 bits to avoid checksum collisions even across billions of sets.
    checksum = F.array(*(F.xxhash64(F.lit(seed), "tokens") for seed in range(2)))
    sets = materialize(sets.withColumn("checksum", checksum))
    id_range = [F.min("id").alias("first"), F.max("id").alias("last")]
    groups = materialize(
        with_group_aggregates(sets.drop("tokens"), ["checksum"], id_range, ["id"])
    )
    is_first = F.col("id") == F.col("first")
    exact_matches = groups.filter(F.col("first") != F.col("last")).select(
        "id",
        F.when(is_first, F.col("last")).otherwise(F.col("first")).alias("match_id"),
        F.lit(1.0).alias("similarity"),
    )

    duplicate_ids = broadcast_if_small(
        materialize(groups.filter(~is_first).select("id"))
    )
    distinct_sets = sets.dropna(subset="id").join(duplicate_ids, "id", "left_anti")
    postings = build_signature_postings(distinct_sets, threshold)
    matched = exact_matches.unionByName(
        materialize(
            _verify_candidate_pairs(initial_candidate_pairs(postings), sets, threshold)
        )
    )
    remaining_matches = _verify_candidate_pairs(
        remaining_candidate_pairs(postings, matched), sets, threshold
    )
    return keep_last(
        matched.unionByName(remaining_matches), ["id"], ["similarity", "match_id"]
    )


def build_signature_postings(sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index with one posting per set and ``signature``.

    ``crowd`` is the length of the signature's posting list, or null if it fits in one slice.
    ``reach`` is the maximum overlap of two sets matched through this signature. ``listed`` marks
    signatures early enough in the prefix for the set to be the smaller side of a match; the first
    listed posting is the signature's leader.
    """
    min_similarity = threshold - _TOLERANCE
    size = F.col("size")
    position = F.col("position")

    def get_class(token: Column | str) -> Column:
        return F.pmod(token, 2**CLASS_BITS)

    def count_prefix_classes(prefix_length: Column) -> Column:
        return F.size(F.array_distinct(F.slice("classes", 1, prefix_length)))

    # Up to the first shared pair, two sets share at most one token per class.
    prefix = F.slice(
        "tokens",
        1,
        (size - F.ceil(size * min_similarity)).cast("int") + F.col("spread") + 1,
    )
    single_token_bound = F.when(
        F.col("earlier") == F.col("later"), F.least("spread", size - position)
    )
    is_listed = F.col("reach") * (1 + min_similarity) >= 2 * min_similarity * size
    signatures = (
        _sort_tokens_by_frequency(sets)
        .withColumn("classes", F.transform("tokens", get_class))
        .withColumn("spread", count_prefix_classes(size))
        .select("*", F.posexplode(prefix).alias("position", "later"))
        .withColumn("reach", size - position + count_prefix_classes(position))
        .withColumn("earlier", F.explode(F.slice("tokens", 1, position + 1)))
        .withColumn("reach", single_token_bound.otherwise(F.col("reach")))
        .filter(
            (get_class("earlier") == get_class("later"))
            & (F.col("reach") >= size * min_similarity)
        )
        .select(
            F.xxhash64("earlier", "later").alias("signature"),
            is_listed.alias("listed"),
            *_POSTING_COLUMNS,
        )
    )
    signatures = materialize(signatures)
    counts = signatures.groupBy("signature").agg(F.count("*").alias("crowd"))
    hot_signatures = materialize(counts.filter(F.col("crowd") > _SETS_PER_SLICE))
    return lookup(
        signatures, hot_signatures, ["signature"], spread_by=["id"], how="left"
    )


def initial_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Pair each posting with its signature's leader, the smallest listed set.

    Hot signatures are aggregated and joined back, so only small groups are sent to a single task.
    """
    leader = F.min(F.when(F.col("listed"), F.struct(*_POSTING_COLUMNS)))
    hot_postings = postings.filter(F.col("crowd").isNotNull())
    hot_leaders = materialize(
        hot_postings.groupBy("signature").agg(leader.alias("leader"))
    )
    return (
        repartition_to_fit(postings.filter(F.col("crowd").isNull()), "signature")
        .withColumn("leader", leader.over(Window.partitionBy("signature")))
        .unionByName(lookup(hot_postings, hot_leaders, ["signature"], spread_by=["id"]))
        .filter(F.col("leader").isNotNull())
        .withColumns(
            {f"other_{name}": F.col("leader")[name] for name in _POSTING_COLUMNS}
        )
    )


def remaining_candidate_pairs(postings: DataFrame, matched: DataFrame) -> DataFrame:
    """Pair listed postings with larger sets sharing the signature, unless both are ``matched``.

    Long posting lists are salted into slices so that no task receives a whole list. Their matched
    sets go in separate slices, which only unmatched sets probe.
    """
    matched_ids = materialize(
        matched.select("id", F.lit(True).alias("mark")).distinct()
    )
    flagged = postings.join(broadcast_if_small(matched_ids), "id", "left")
    flagged = flagged.withColumn("open", F.col("mark").isNull())
    num_slices = F.coalesce(F.ceil(F.col("crowd") / _SETS_PER_SLICE), F.lit(1)).cast(
        "int"
    )
    matched_offset = F.when(num_slices > 1, num_slices).otherwise(0)
    index_slice = salt(["id"], num_slices) + F.when(F.col("open"), 0).otherwise(
        matched_offset
    )
    probe_slices = F.sequence(
        F.lit(0), num_slices - 1 + F.when(F.col("open"), matched_offset).otherwise(0)
    )

    join_key = F.xxhash64("signature", "slice").alias("venue")
    columns = (*_POSTING_COLUMNS, "open")
    other_columns = [F.col(name).alias(f"other_{name}") for name in columns]
    index = flagged.withColumn("slice", index_slice).select(join_key, *other_columns)
    probes = (
        flagged.filter("listed")
        .withColumn("slice", F.explode(probe_slices))
        .select(join_key, *columns)
    )
    row_count = index.count() + probes.count()
    index, probes = (
        repartition_to_fit(side, "venue", load=row_count) for side in (index, probes)
    )
    size = F.col("size")
    other_size = F.col("other_size")
    is_smaller = (size < other_size) | (
        (size == other_size) & (F.col("id") < F.col("other_id"))
    )
    return probes.join(index, "venue").filter(
        is_smaller & (F.col("open") | F.col("other_open"))
    )


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each set's ``size``, digest and ``tokens`` sorted by ascending frequency."""
    token = F.col("token")
    exploded_token = F.explode("tokens").alias("token")
    token_counts = materialize(sets.select(exploded_token).groupBy("token").count())
    total_tokens = token_counts.agg(F.sum("count")).first()[0] or 0
    set_tokens = repartition_to_fit(sets, "id", load=total_tokens).select(
        "id", exploded_token
    )
    # Each token flips one digest bit, so the Hamming distance between two digests is at most the
    # number of differing tokens. The bit is chosen by hash because a token's own low bits are its
    # class, and there may be few distinct classes.
    token_hash = F.xxhash64(token)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(token_hash, 64).cast("int")
    )
    word_index = F.pmod(F.shiftright(token_hash, 6), len(_DIGEST_COLUMNS))
    digest_words = [
        F.bit_xor(F.when(word_index == index, bit_mask).otherwise(0)).alias(name)
        for index, name in enumerate(_DIGEST_COLUMNS)
    ]
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "token")))[
        "token"
    ].alias("tokens")
    with_counts = lookup(set_tokens, token_counts, ["token"], spread_by=["id"])
    return with_counts.groupBy("id").agg(
        F.count("*").cast("int").alias("size"), sorted_tokens, *digest_words
    )


def _verify_candidate_pairs(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the pairs whose Jaccard similarity meets ``threshold``, once in each direction."""
    set_id, other_id = F.col("id"), F.col("other_id")
    pairs = materialize(
        candidates.filter(
            (set_id != other_id) & (_similarity_upper_bound() >= threshold - _TOLERANCE)
        )
        .select(
            F.least(set_id, other_id).alias("low"),
            F.greatest(set_id, other_id).alias("high"),
        )
        .distinct()
    )
    candidate_ids = materialize(
        pairs.select(F.explode(F.array("low", "high")).alias("id")).distinct()
    )
    sets = materialize(
        sets.select("id", "tokens").join(
            broadcast_if_small(candidate_ids), "id", "semi"
        )
    )
    for side in ("low", "high"):
        pairs = lookup(
            pairs, sets.toDF(side, f"{side}_tokens"), [side], spread_by=["low", "high"]
        )
    overlap = F.size(F.array_intersect("low_tokens", "high_tokens"))
    similarity = overlap / (F.size("low_tokens") + F.size("high_tokens") - overlap)
    matches = pairs.withColumn("similarity", similarity).filter(
        F.col("similarity") >= threshold
    )
    symmetric_pairs = F.stack(F.lit(2), "low", "high", "high", "low").alias(
        "id", "match_id"
    )
    return matches.select(symmetric_pairs, "similarity")


def _similarity_upper_bound() -> Column:
    """Return an upper bound on the similarity of a pair matched through this signature."""
    hamming_distances = [
        F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}")))
        for name in _DIGEST_COLUMNS
    ]
    total_size = F.col("size") + F.col("other_size")
    max_overlap = F.least(
        (total_size - reduce(add, hamming_distances)) / 2, "reach", "other_reach"
    )
    return max_overlap / (total_size - max_overlap)
