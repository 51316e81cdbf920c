"""Task-level map and reduce steps of the distributed search for duplicate substrings.

A *window* is a substring of the target length. Its *minimiser* is its lowest-hashing substring of
a fixed shorter length. Equal windows have the same minimiser, and adjacent windows usually do, so
the unit of work is a *run*: ``count`` consecutive windows with the same minimiser, starting at
offset ``first`` of a document. Runs are fixed-size records, packed into one binary payload per
shard for the shuffle.

A run whose result is already known is marked ``settled``. It can be sent to any shard, which simply
emits it. This prevents copies of a very frequent passage from skewing a single task.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from squadbook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    combine_hashes,
    sliding_uint64,
    flatten_bytes,
    mix_hash,
    owners,
    ranges,
    run_offsets,
    split_batches,
)
from squadbook.llm.prefix_free import suffix_order

CHUNK_BYTES = 1 << 20
MAX_RUN_LENGTH = 40

# Pads excerpts to the fixed record size. UTF-8 never contains this byte.
_PADDING_BYTE = 0xFF

# Once an excerpt has this many local copies, those in later documents are settled immediately.
_SKEW_THRESHOLD = 16


@dataclass(frozen=True)
class ShardedSearch(ABC):
    """Base class for searches that partition windows of ``length`` bytes across ``shards``."""

    length: int
    shards: int

    @property
    @abstractmethod
    def content_bytes(self) -> int:
        """Size of a run's content in bytes, excluding its metadata."""

    @abstractmethod
    def deal(self, chunks: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the runs in text chunks (``doc_id``, ``start``, ``bytes``) and their shard ids."""

    @abstractmethod
    def fold(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split a partial shard into runs to emit now and runs to keep buffered."""

    @abstractmethod
    def finish(self, runs: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield the matching byte ranges once the whole shard has been read."""

    @property
    def record(self) -> np.dtype:
        # The id is big-endian so its zero bytes adjoin the preceding ones and compress together.
        metadata = [
            ("count", "u1"),
            ("first", "<i4"),
            ("settled", "?"),
            ("doc_id", ">i8"),
        ]
        return np.dtype([("content", "u1", (self.content_bytes,)), *metadata])

    def parcels(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert text chunks into shuffle rows, each with a ``shard`` and its packed ``runs``."""
        for chunks in split_batches(batches, "bytes", CHUNK_BYTES):
            runs, shard_ids = self.deal(chunks)
            order = np.argsort(shard_ids)
            bounds = run_offsets(shard_ids[order])
            target_shards = shard_ids[order[bounds[:-1]]].astype(np.int64)
            payloads = to_binary_array(runs.take(order), bounds)
            yield pa.record_batch({"shard": target_shards, "runs": payloads})

    def answers(
        self, batches: Iterable[pa.RecordBatch], limit: int
    ) -> Iterator[pa.RecordBatch]:
        """Reduce one shard's rows to byte ranges, compacting the buffer above ``limit`` bytes."""
        buffer = bytearray()
        for batch in batches:
            buffer += flatten_bytes(batch["runs"])[0].data
            if len(buffer) > limit:
                ready, pending = self.fold(np.frombuffer(buffer, self.record))
                yield self._covered(ready)
                buffer = bytearray(pending.tobytes())
                limit = max(limit, 2 * pending.nbytes)
        yield from self.finish(np.frombuffer(buffer, self.record))

    def _runs(self, chunks: pa.RecordBatch, minimiser: int) -> tuple[np.ndarray, ...]:
        """Return runs without content, their minimiser hashes and their batch byte offsets."""
        data, bounds = flatten_bytes(chunks["bytes"])
        min_hashes = _sliding_minimum(
            _hash_substrings(data, minimiser), self.length - minimiser + 1
        )
        stops = np.maximum(bounds[1:] - self.length + 1, bounds[:-1])
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(
            min_hashes[1:], min_hashes[:-1], out=is_boundary[1 : len(min_hashes)]
        )
        is_boundary[bounds] = is_boundary[stops] = True
        splits = np.flatnonzero(is_boundary)
        num_runs = -(np.diff(splits) // -MAX_RUN_LENGTH)
        splits = splits[:-1].repeat(num_runs) + MAX_RUN_LENGTH * ranges(
            np.zeros_like(num_runs), num_runs
        )
        rows = owners(np.searchsorted(splits, bounds))
        valid_indices = np.flatnonzero(splits < stops[rows])
        offsets = splits[valid_indices]
        rows = rows[valid_indices]

        runs = np.zeros(len(offsets), self.record)
        runs["count"] = splits[valid_indices + 1] - offsets
        runs["first"] = (chunks["start"].to_numpy() - bounds[:-1])[rows] + offsets
        runs["doc_id"] = chunks["doc_id"].to_numpy()[rows]
        return runs, mix_hash(min_hashes[offsets]), offsets

    def _scattered(self, runs: np.ndarray) -> np.ndarray:
        location_hashes = combine_hashes(
            runs["doc_id"].astype(np.uint64), runs["first"].astype(np.uint64)
        )
        return mix_hash(location_hashes) % self.shards

    def _covered(self, runs: np.ndarray) -> pa.RecordBatch:
        ends = runs["first"] + runs["count"] + (self.length - 1)
        return _build_range_batch(runs["doc_id"], runs["first"], ends)


@dataclass(frozen=True)
class MinimiserFilter(ShardedSearch):
    """Prefilter for runs whose minimiser (half a window long) is a minimiser in another document.

    The output covers every occurrence of a window shared by two documents. Hashes are shuffled
    instead of text.
    """

    content_bytes = 4

    def deal(self, chunks: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        runs, hashes, _ = self._runs(chunks, minimiser=self.length // 16 * 8)
        runs["content"] = (hashes >> 32).astype(np.uint32).view(np.uint8).reshape(-1, 4)
        runs["settled"], is_needed = self._shared(runs, hashes)
        shard_ids = hashes % self.shards
        shard_ids[~is_needed] = self._scattered(runs.compress(~is_needed))
        return runs, shard_ids

    def fold(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        runs["settled"], is_needed = self._shared(
            runs, runs["content"].view(np.uint32).ravel()
        )
        return runs.compress(~is_needed), runs.compress(is_needed)

    def finish(self, runs: np.ndarray) -> Iterator[pa.RecordBatch]:
        for subset in self.fold(runs):
            yield self._covered(subset.compress(subset["settled"]))

    @staticmethod
    def _shared(runs: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the runs shared across documents and the runs still needed for matching.

        All unshared runs are still needed, plus one representative per shared key.
        """
        order = np.argsort(keys)
        bounds = run_offsets(keys[order])
        group_ids = owners(bounds)
        doc_ids = runs["doc_id"].astype(np.int64)[order]
        is_shared_key = np.zeros(len(bounds) - 1, bool)
        is_shared_key[
            group_ids[(doc_ids != doc_ids[bounds[group_ids]]) | runs["settled"][order]]
        ] = True
        is_shared = np.empty(len(runs), bool)
        is_shared[order] = is_shared_key[group_ids]
        is_needed = ~is_shared
        is_needed[order[bounds[:-1]]] = True
        return is_shared, is_needed


@dataclass(frozen=True)
class SuffixSearch(ShardedSearch):
    """Exact search for windows that also occur in a document with a lower id.

    Each run stores its text excerpt. Runs in the skewed shards listed in ``crowded`` are split into
    single windows, which are hash-partitioned by full content across ``spare_shards`` extra shards.
    """

    crowded: tuple[int, ...] = ()
    spare_shards: int = 1

    @property
    def content_bytes(self) -> int:
        return MAX_RUN_LENGTH + self.length - 1

    def deal(self, chunks: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        data = np.pad(flatten_bytes(chunks["bytes"])[0], (0, MAX_RUN_LENGTH))
        runs, hashes, offsets = self._runs(
            chunks, minimiser=max(8, self.length - MAX_RUN_LENGTH + 1)
        )
        self._fill(runs, data, offsets)
        shard_ids = hashes % self.shards
        needs_split = np.isin(shard_ids, self.crowded) & ~runs["settled"]
        if needs_split.any():
            counts = runs["count"][needs_split].astype(np.int64)
            windows = runs.compress(needs_split).repeat(counts)
            offsets = ranges(offsets[needs_split], counts)
            windows["first"], windows["count"] = (
                ranges(runs["first"][needs_split], counts),
                1,
            )
            self._fill(windows, data, offsets)
            spare_shard_ids = (
                self.shards
                + mix_hash(_hash_substrings(data, self.length)[offsets])
                % self.spare_shards
            )
            runs = np.concatenate(
                [runs.compress(~needs_split), windows], dtype=self.record
            )
            shard_ids = np.concatenate([shard_ids[~needs_split], spare_shard_ids])
        shard_ids[runs["settled"]] = self._scattered(runs.compress(runs["settled"]))
        return runs, shard_ids

    def fold(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_settled = runs["settled"] | self._later_copies(runs)
        return runs.compress(is_settled), runs.compress(~is_settled)

    def finish(self, runs: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield self._covered(runs.compress(runs["settled"]))
        runs = runs.compress(~runs["settled"])
        if not len(runs):
            return
        counts = runs["count"].astype(np.int64)
        content = runs["content"].ravel()
        data = content[content != _PADDING_BYTE]
        bounds = lengths_to_offsets(counts + self.length - 1)
        positions = ranges(bounds[:-1], counts)
        order = suffix_order(data, bounds, positions)

        # Equal windows are adjacent in suffix order.
        block_starts = np.flatnonzero(
            _is_block_start(data, positions[order], self.length)
        )
        doc_ids = runs["doc_id"].astype(np.int64).repeat(counts)
        ordered_doc_ids = doc_ids[order]
        min_doc_ids = np.minimum.reduceat(ordered_doc_ids, block_starts).repeat(
            np.diff(block_starts, append=len(doc_ids))
        )
        is_duplicate = np.zeros(len(doc_ids), bool)
        is_duplicate[order[ordered_doc_ids > min_doc_ids]] = True
        doc_ids = doc_ids[is_duplicate]
        starts = ranges(runs["first"], counts)[is_duplicate]
        yield _merge_ranges(
            doc_ids,
            starts,
            starts + self.length,
            continues=starts[1:] == starts[:-1] + 1,
        )

    def _fill(self, runs: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
        lengths = np.arange(MAX_RUN_LENGTH + 1)[:, None] + self.length - 1
        padding = np.where(
            np.arange(self.content_bytes) < lengths, 0, _PADDING_BYTE
        ).astype(np.uint8)
        excerpts = sliding_window_view(data, self.content_bytes)[offsets]
        runs["content"] = excerpts | padding[runs["count"]]
        runs["settled"] = self._later_copies(runs)
        runs["content"][runs["settled"]] = _PADDING_BYTE

    def _later_copies(self, runs: np.ndarray) -> np.ndarray:
        bounds = np.arange(len(runs) + 1) * self.content_bytes
        codes = (
            to_binary_array(runs["content"].ravel(), bounds)
            .dictionary_encode()
            .indices.to_numpy()
        )
        doc_ids = runs["doc_id"].astype(np.int64)
        min_doc_ids = np.full(len(runs), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, codes, doc_ids)
        return (np.bincount(codes)[codes] >= _SKEW_THRESHOLD) & (
            doc_ids > min_doc_ids[codes]
        )


def merged(found: pa.RecordBatch) -> pa.RecordBatch:
    """Merge sorted ranges that overlap or are adjacent.

    No two input ranges cover the same window, so none is nested inside another.
    """
    doc_ids, starts, ends = (column.to_numpy() for column in found.columns)
    return _merge_ranges(doc_ids, starts, ends, continues=starts[1:] <= ends[:-1])


def _merge_ranges(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, continues: np.ndarray
) -> pa.RecordBatch:
    is_boundary = np.ones(len(doc_ids) + 1, bool)
    is_boundary[1:-1] = (doc_ids[1:] != doc_ids[:-1]) | ~continues
    return _build_range_batch(
        doc_ids[is_boundary[:-1]], starts[is_boundary[:-1]], ends[is_boundary[1:]]
    )


def _build_range_batch(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    columns = [doc_ids.astype(np.int64), starts.astype(np.int32), ends.astype(np.int32)]
    return pa.record_batch(columns, names=["doc_id", "start", "end"])


def _word_offsets(length: int) -> list[int]:
    """Return the offsets of the eight-byte words covering ``length`` bytes, last word first."""
    return [length - 8, *range(0, length - 8, 8)]


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes."""
    words = sliding_uint64(data).copy()
    offsets = _word_offsets(length)
    words ^= words >> 31
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset, multiplier in zip(
        offsets, mix_hash(np.array(offsets, np.uint64) + 1) | 1
    ):
        hashes += words[offset : offset + len(hashes)] * multiplier
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _is_block_start(data: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions whose window differs from the previous position's window."""
    words = sliding_uint64(data)
    is_start = np.arange(len(positions)) == 0
    for offset in _word_offsets(length):
        window_words = words[offset:][positions]
        is_start[1:] |= window_words[1:] != window_words[:-1]
    return is_start
