"""Document fingerprints from closed syncmers (Edgar, PeerJ 2021), using only Spark built-ins.

A k-mer, here k consecutive words, is an *anchor* if its first or last s-mer has the lowest hash.
This depends only on the k-mer itself, so two texts select the same anchors in every shared passage,
regardless of context. At least one of any k - s consecutive k-mers is an anchor, so every shared
passage of 2k - s - 1 words is detected.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadbook.llm.corpus import sanitise_text
from squadbook.llm.expressions import let, map_sliding_windows

# Thai, Japanese and Chinese are written without spaces, so each character counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0E7F}\x{3040}-\x{9FFF}"
_WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|\S"


@dataclass(frozen=True)
class SyncmerScheme:
    """The k-mer and s-mer lengths, in words."""

    k: int = 8
    s: int = 2

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError(
                "An s-mer must have at least one word, and fewer than a k-mer."
            )


def extract_anchors(text: Column, scheme: SyncmerScheme = SyncmerScheme()) -> Column:
    """Return a text's anchors in order, each with its start word ``position`` and 64-bit ``hash``.

    The text is padded with empty words on both sides, so even a single word has an anchor and
    positions start at 1 - k. A text without words has no anchors.
    """
    return _map_anchors(
        text,
        scheme,
        lambda position, kmer_hash: F.struct(
            position.alias("position"), kmer_hash.alias("hash")
        ),
    )


def fingerprint(text: Column, scheme: SyncmerScheme = SyncmerScheme()) -> Column:
    """Return the distinct 32-bit anchor hashes in order as hex, or "" if the text has no words."""
    hex_hashes = _map_anchors(
        text, scheme, lambda _, kmer_hash: F.hex(F.shiftrightunsigned(kmer_hash, 32))
    )
    return F.array_join(F.array_distinct(hex_hashes), " ")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints. Equal ones score 1, even if empty."""

    def jaccard(a: Column, b: Column) -> Column:
        intersection_size = F.size(F.array_intersect(a, b))
        return let(
            intersection_size,
            lambda overlap: overlap / (F.size(a) + F.size(b) - overlap),
        )

    similarity = let(
        F.split(left, " "), lambda a: let(F.split(right, " "), lambda b: jaccard(a, b))
    )
    return F.when(left == right, 1.0).otherwise(similarity)


def fingerprint_documents(
    docs_df: DataFrame,
    compare_cols: Sequence[str] = (),
    scheme: SyncmerScheme = SyncmerScheme(),
) -> DataFrame:
    """Add a ``fingerprint`` of each row's full ``text``, in one pass without a shuffle.

    For each text column x in ``compare_cols``, also add ``x_fingerprint`` and ``near_x``, its
    similarity to ``fingerprint``. Existing columns with these names are overwritten. Null text is
    treated as empty. Null ids and duplicate rows get no special handling, and empty input produces
    empty output.
    """
    result_df = docs_df.withColumn("fingerprint", fingerprint(sanitise_text(), scheme))
    for name in compare_cols:
        fingerprint_col = f"{name}_fingerprint"
        result_df = result_df.withColumn(
            fingerprint_col, fingerprint(sanitise_text(name), scheme)
        )
        result_df = result_df.withColumn(
            f"near_{name}",
            fingerprint_similarity(F.col("fingerprint"), F.col(fingerprint_col)),
        )
    return result_df


def find_aligned_passages(
    pairs_df: DataFrame, scheme: SyncmerScheme = SyncmerScheme()
) -> DataFrame:
    """Find the passages shared by ``text`` and ``other_text`` for each ``pair_id``.

    Anchors that occur exactly once in each text are grouped by ``shift``, their word position in
    ``other_text`` minus that in ``text``. Each output row describes one group: the ``first`` and
    ``last`` word it spans in ``text``, and its ``n_anchors``. Pairs without such anchors produce no
    rows. Duplicate rows count once, and rows with the same or a null id but different texts are
    matched separately.
    """
    text = sanitise_text()
    other_text = sanitise_text("other_text")
    sides_df = pairs_df.select(
        "pair_id",
        F.xxhash64(text, other_text).alias("digest"),
        F.posexplode(F.array(text, other_text)).alias("side", "text"),
    )
    anchors_df = sides_df.select(
        "pair_id", "digest", "side", F.inline(extract_anchors(F.col("text"), scheme))
    )

    def get_unique_position(side: int) -> Column:
        position = F.when(F.col("side") == side, F.col("position"))
        return F.when(F.min(position) == F.max(position), F.min(position))

    matched_df = anchors_df.groupBy("pair_id", "digest", "hash").agg(
        get_unique_position(0).alias("position"),
        (get_unique_position(1) - get_unique_position(0)).alias("shift"),
    )
    return (
        matched_df.filter(F.col("shift").isNotNull())
        .groupBy("pair_id", "digest", "shift")
        .agg(
            F.greatest(F.min("position"), F.lit(0)).alias("first"),
            (F.max("position") + scheme.k - 1).alias("last"),
            F.count("*").alias("n_anchors"),
        )
        .drop("digest")
    )


def _map_anchors(
    text: Column, scheme: SyncmerScheme, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(position, hash)`` to each anchor. A k-mer's hash combines its s-mer hashes."""
    last_offset = scheme.k - scheme.s
    padding = F.array_repeat(F.lit(""), scheme.k - 1)

    def anchors_from_smers(smers: Column) -> Column:
        def get_kmer_smers(start: Column) -> list[Column]:
            return [
                smers[start],
                *(smers[start + offset] for offset in range(1, last_offset + 1)),
            ]

        def is_closed_syncmer(start: Column) -> Column:
            first, *inner, last = get_kmer_smers(start)
            return (
                F.least(first, last) <= F.least(*inner, last) if inner else F.lit(True)
            )

        anchor_starts = F.filter(
            F.sequence(F.lit(0), F.size(smers) - last_offset - 1), is_closed_syncmer
        )
        return F.transform(
            anchor_starts,
            lambda start: func(
                start - scheme.k + 1, F.xxhash64(*get_kmer_smers(start))
            ),
        )

    def anchors_from_words(words: Column) -> Column:
        smers = map_sliding_windows(
            F.concat(padding, words, padding), scheme.s, F.xxhash64
        )
        return F.when(F.size(words) > 0, let(smers, anchors_from_smers)).otherwise(
            F.array()
        )

    return let(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), anchors_from_words)
