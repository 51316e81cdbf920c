"""Near-duplicate document clustering using b-bit MinHash with exact verification.

1. Sketch every document in one pass. Documents with identical shingle sets are reduced to one
   representative, so exact duplicates add no comparison cost.
2. Documents that share an LSH band are candidates. Buckets with the same minimum document id are
   merged into a *cell*, so similar documents are compared a few times rather than once per band.
3. Each task processes a *tile* of bounded size. It estimates similarity from the packed signatures,
   verifies likely matches on the full shingle sets and skips documents that are already connected.
   It returns at most one edge per document rather than every matching pair.
4. A cell too large for one tile is first clustered using random tiles. Documents left outside its
   largest group are then compared with the whole cell, tile by tile, so cell size is not capped.
5. Before each of these two passes, shared shingle counts are used to prune documents with too much
   unique text to match outside their group. Large cells therefore take linear time, whether they
   contain true duplicates or documents that only share boilerplate.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadbook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    ranges,
    row_sums,
)
from squadbook.llm.corpus import map_documents, deduplicate_by_doc_id, select_texts
from squadbook.llm.expressions import let
from squadbook.llm.links import lowest_linked
from squadbook.llm.minhash import MinHash
from squadbook.llm.words import Words, shingle_sets
from squadbook.operators.joins import broadcast_if_small, lookup
from squadbook.scratch import materialize, tidy


@dataclass(frozen=True)
class TileSize:
    """Target number of documents and shingles on each side of a tile."""

    documents: int = 512
    shingles: int = 1 << 20

    def blocks(self, documents: Column, shingles: Column) -> Column:
        """Return the number of blocks needed for the given document and shingle counts."""
        return F.ceil(F.greatest(documents / self.documents, shingles / self.shingles))


@tidy
def near_duplicate_groups(
    docs: DataFrame, scheme: MinHash = MinHash(), tile: TileSize = TileSize()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle width
    yields one shingle; a text without words yields none and matches nothing. The similarity
    threshold is inclusive. ``component_id`` is the minimum integer id in the connected component,
    and that document is marked ``kept``. Rows are deduplicated by id, keeping the greatest text.
    A row with a null id matches nothing: it is kept, and its component is null.
    Texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    corpus = deduplicate_by_doc_id(
        select_texts(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    )
    sketches = _with_representatives(materialize(_compute_sketches(corpus, scheme)))
    representatives = sketches.filter(
        (F.col("doc_id") == F.col("node")) & (F.col("n_shingles") > 0)
    )
    cells = materialize(_build_candidate_buckets(representatives))
    candidates = broadcast_if_small(cells.select("doc_id").distinct())
    sets = materialize(
        _compute_signatures_and_shingles(
            corpus.join(candidates, "doc_id", "left_semi"), scheme
        )
    )
    edges = _find_duplicate_edges(cells, sets, scheme, tile)
    component = F.coalesce("lower", "node")
    return lookup(sketches, edges, ["node"], spread_by=["doc_id"], how="left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


@tidy
def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Keep one row, with all its columns, per group found by ``near_duplicate_groups``."""
    docs = deduplicate_by_doc_id(docs)
    duplicates = materialize(
        near_duplicate_groups(docs, scheme).filter(~F.col("kept")).select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _shingle_batch(batch: pa.RecordBatch, scheme: MinHash) -> tuple[np.ndarray, ...]:
    words = Words.split(pc.ascii_lower(batch["text"]))
    return shingle_sets(words.hashes(), words.bounds, scheme.width)


def _compute_sketches(corpus: DataFrame, scheme: MinHash) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> list:
        shingles, offsets = _shingle_batch(batch, scheme)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        band_keys = scheme.band_keys(scheme.minima(shingles, offsets))
        bands = to_list_array(band_keys.ravel(), np.arange(len(offsets)) * scheme.bands)
        return [np.diff(offsets), digests, bands]

    return map_documents(
        corpus, sketch_batch, "n_shingles long, digest binary, bands array<long>"
    )


def _compute_signatures_and_shingles(corpus: DataFrame, scheme: MinHash) -> DataFrame:
    def pack_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        shingles, offsets = _shingle_batch(batch, scheme)
        signatures = scheme.signatures(scheme.minima(shingles, offsets))
        packed = to_binary_array(
            signatures.ravel(), np.arange(len(offsets)) * signatures[0].size
        )
        return [packed, to_binary_array(shingles, offsets)]

    return map_documents(corpus, pack_batch, "signature binary, shingles binary")


def _with_representatives(sketches: DataFrame) -> DataFrame:
    """Add ``node``: the minimum id among documents with the same non-empty shingle set."""
    is_comparable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    duplicate_digests = materialize(
        _first_per_duplicate_key(sketches.filter(is_comparable), "digest")
    )
    joined = lookup(
        sketches, duplicate_digests, ["digest"], spread_by=["doc_id"], how="left"
    )
    return joined.withColumn(
        "node", F.coalesce(F.when(is_comparable, F.col("first")), "doc_id")
    )


def _build_candidate_buckets(sketches: DataFrame) -> DataFrame:
    buckets = sketches.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared_bands = materialize(_first_per_duplicate_key(buckets, "band"))
    members = lookup(buckets, shared_bands, ["band"], spread_by=["doc_id"])
    return members.select(
        F.col("first").alias("cell"), "doc_id", "n_shingles"
    ).distinct()


def _first_per_duplicate_key(rows: DataFrame, key: str) -> DataFrame:
    groups = rows.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.count("*").alias("members")
    )
    return groups.filter("members > 1").drop("members")


def _find_duplicate_edges(
    cells: DataFrame, sets: DataFrame, scheme: MinHash, tile: TileSize
) -> DataFrame:
    """Map each connected ``node`` to its component's minimum id, ``lower``, omitting self-edges."""
    members = _with_block_counts(cells.withColumn("group", F.col("doc_id")), tile)
    small_cells = members.filter("blocks IS NULL")
    large_cells = members.filter("blocks > 1")
    if large_cells.isEmpty():
        return lowest_linked(_compare(_build_random_tiles(small_cells), sets, scheme))
    large_cells = _with_block_counts(
        _prune_candidates(large_cells.drop("blocks"), sets, scheme), tile
    )
    edges = lowest_linked(
        _compare(
            _build_random_tiles(small_cells.unionByName(large_cells)), sets, scheme
        )
    )

    components = broadcast_if_small(edges.withColumnRenamed("node", "doc_id"))
    large_cells = large_cells.filter("blocks > 1").join(components, "doc_id", "left")
    large_cells = large_cells.withColumn("group", F.coalesce("lower", "group")).drop(
        "lower", "blocks"
    )
    assignments = _build_cross_group_tiles(
        _prune_candidates(large_cells, sets, scheme), tile
    )
    new_edges = materialize(_compare(assignments, sets, scheme))
    return edges if new_edges.isEmpty() else lowest_linked(edges.unionByName(new_edges))


def _with_block_counts(members: DataFrame, tile: TileSize) -> DataFrame:
    """Add ``blocks``: the block count of each member's cell, or null if it fits in one tile."""
    block_count = tile.blocks(F.count("*"), F.sum("n_shingles")).alias("blocks")
    large_cells = materialize(
        members.groupBy("cell").agg(block_count).filter("blocks > 1")
    )
    return lookup(members, large_cells, ["cell"], spread_by=["doc_id"], how="left")


def _prune_candidates(
    members: DataFrame, sets: DataFrame, scheme: MinHash
) -> DataFrame:
    """Keep only the members that could still match a member of another ``group``.

    A document's intersection with any one candidate is at most its intersection with all other
    groups combined, and their union is at least as large as its own shingle set. This gives an
    upper bound on Jaccard similarity, so documents whose bound is below the threshold cannot match.
    """

    def unpack_shingles(packed: Column) -> Column:
        offsets = F.sequence(F.lit(1), F.length(packed), F.lit(8))
        return F.transform(
            offsets, lambda offset: F.xxhash64(F.substring(packed, offset, 8))
        )

    groups = broadcast_if_small(
        materialize(members.select("doc_id", "group").distinct())
    )
    shingle = F.explode(let(F.col("shingles"), unpack_shingles)).alias("shingle")
    doc_shingles = sets.join(groups, "doc_id").select("doc_id", "group", shingle)
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("common")
    )
    cross_group_shingles = materialize(shingle_flags.filter("common").select("shingle"))
    shared_shingles = lookup(
        doc_shingles,
        cross_group_shingles,
        ["shingle"],
        spread_by=["doc_id"],
        how="left_semi",
    )
    overlap_counts = members.join(shared_shingles.groupBy("doc_id").count(), "doc_id")
    can_match = scheme.alike(F.col("count"), F.col("n_shingles"))
    return materialize(overlap_counts.filter(can_match).drop("count"))


def _assign_block(salt: Column, block_count_col: str) -> Column:
    return F.pmod(
        F.xxhash64(salt, "cell", "doc_id"), F.coalesce(block_count_col, F.lit(1))
    )


def _build_random_tiles(members: DataFrame) -> DataFrame:
    """Assign each small cell to one tile, and hash-partition large cells twice so tiles overlap."""
    salts = F.sequence(F.lit(0), F.col("blocks").isNotNull().cast("int"))
    return members.withColumn("row", F.explode(salts)).select(
        "cell",
        "row",
        _assign_block(F.col("row"), "blocks").alias("column"),
        "doc_id",
        "group",
        *(F.lit(True).alias(role) for role in ("outsider", "asks", "answers")),
    )


def _build_cross_group_tiles(members: DataFrame, tile: TileSize) -> DataFrame:
    """Build tiles that compare members outside a cell's largest group with the whole cell."""
    group_sizes = members.groupBy("cell", "group").agg(
        F.count("*").alias("documents"), F.sum("n_shingles").alias("shingles")
    )
    largest_group = F.max(F.struct("documents", "shingles", "group"))
    remaining_counts = [
        F.sum(name) - largest_group[name] for name in ("documents", "shingles")
    ]
    cell_blocks = group_sizes.groupBy("cell").agg(
        largest_group["group"].alias("largest"),
        tile.blocks(F.sum("documents"), F.sum("shingles")).alias("blocks"),
        tile.blocks(*remaining_counts).alias("outsider_blocks"),
    )
    cell_blocks = materialize(cell_blocks.filter("outsider_blocks > 0"))
    members = lookup(members, cell_blocks, ["cell"], spread_by=["doc_id"])
    members = members.withColumn("outsider", F.col("group") != F.col("largest"))

    def assign_tiles(
        rows: DataFrame, row: Column, column: Column, is_query: bool
    ) -> DataFrame:
        role_cols = [
            F.lit(is_query).alias("asks"),
            F.lit(not is_query).alias("answers"),
        ]
        tile_keys = ["cell", row.alias("row"), column.alias("column")]
        return rows.select(*tile_keys, "doc_id", "group", "outsider", *role_cols)

    def explode_blocks(block_count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(block_count_col) - 1))

    tile_row = _assign_block(F.lit(0), "outsider_blocks")
    tile_column = _assign_block(F.lit(1), "blocks")
    queries = assign_tiles(
        members.filter("outsider"), tile_row, explode_blocks("blocks"), is_query=True
    )
    return queries.unionByName(
        assign_tiles(
            members, explode_blocks("outsider_blocks"), tile_column, is_query=False
        )
    )


def _compare(seats: DataFrame, sets: DataFrame, scheme: MinHash) -> DataFrame:
    cutoff = scheme.cut_off()
    tiles = sets.join(broadcast_if_small(seats), "doc_id").groupBy(
        "cell", "row", "column"
    )
    return tiles.applyInArrow(
        lambda table: _merge_tile_groups(table, scheme, cutoff), "node long, lower long"
    )


def _merge_tile_groups(tile: pa.Table, scheme: MinHash, cutoff: float) -> pa.Table:
    """Merge groups within a tile wherever a query (``asks``) matches a candidate (``answers``)."""
    doc_ids, initial_groups, is_outsider, is_query, is_candidate = (
        tile[name].to_numpy()
        for name in ("doc_id", "group", "outsider", "asks", "answers")
    )
    signatures = flatten_bytes(tile["signature"].combine_chunks())[0].view(np.uint64)
    signatures = signatures.reshape(len(doc_ids), scheme.bits, -1)
    data, byte_offsets = flatten_bytes(tile["shingles"].combine_chunks())
    unique_shingles, codes = np.unique(data.view(np.uint64), return_inverse=True)
    starts = byte_offsets[:-1] // 8
    sizes = np.diff(byte_offsets) // 8
    query_mask = np.zeros(len(unique_shingles), bool)
    groups = initial_groups.copy()

    for query in np.flatnonzero(is_query):
        # Pairs of ``outsider`` documents occur in both directions, so only compare one of them.
        candidates = np.flatnonzero(
            is_candidate
            & (groups != groups[query])
            & (~is_outsider | (doc_ids > doc_ids[query]))
        )
        candidates = candidates[
            scheme.estimate(signatures[query], signatures[candidates]) >= cutoff
        ]
        if not len(candidates):
            continue
        query_codes = codes[starts[query] : starts[query] + sizes[query]]
        query_mask[query_codes] = True
        is_shared = query_mask[codes[ranges(starts[candidates], sizes[candidates])]]
        query_mask[query_codes] = False
        overlap_counts = row_sums(is_shared, lengths_to_offsets(sizes[candidates]))
        matches = candidates[
            scheme.alike(
                overlap_counts, sizes[query] + sizes[candidates] - overlap_counts
            )
        ]
        groups_to_merge = groups[np.append(matches, query)]
        groups[np.isin(groups, groups_to_merge)] = groups_to_merge.min()

    changed = groups != initial_groups
    return pa.table({"node": initial_groups[changed], "lower": groups[changed]})
