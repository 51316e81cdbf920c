"""Suffix sorting by prefix-free parsing.

Based on Boucher et al., "Prefix-free parsing for building big BWTs" (WABI 2018). A short window
slides over the text. Wherever its hash meets the trigger condition, the window ends one phrase and
starts the next. No phrase suffix is then a proper prefix of another, so text suffixes can be sorted
by the remainder of their current phrase, with ties broken by the phrases that follow. Only the
distinct phrases and the phrase sequence need to be suffix-sorted, and for repetitive text both are
much smaller than the input.
"""

from dataclasses import dataclass

import numpy as np

from squadbook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    owners,
    ranges,
)

# The odd base of the polynomial hash, from Knuth's multiplicative hashing.
_HASH_BASE = np.uint32(2654435761)


@dataclass(frozen=True)
class Parse:
    """A dictionary of distinct phrases, with the code and start offset of each occurrence."""

    dictionary: np.ndarray
    dictionary_bounds: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray


def parse(
    data: np.ndarray, offsets: np.ndarray, window_size: int = 4, spacing: int = 16
) -> Parse:
    """Parse non-empty strings into phrases, with a trigger roughly every ``spacing`` bytes."""
    padded = np.concatenate([data, np.zeros(window_size, np.uint8)])
    hashes = np.zeros(len(data), np.uint32)
    for step in range(window_size):
        hashes += padded[step : step + len(data)]
        hashes *= _HASH_BASE
    suffix_lengths = _suffix_lengths(offsets)
    is_phrase_start = (hashes <= (2**32 - 1) // spacing) & (
        suffix_lengths >= window_size
    )
    is_phrase_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_phrase_start)
    lengths = np.minimum(
        np.diff(starts, append=len(data)) + window_size, suffix_lengths[starts]
    )
    phrases = to_binary_array(
        data[ranges(starts, lengths)], lengths_to_offsets(lengths)
    ).dictionary_encode()
    codes = phrases.indices.to_numpy()
    return Parse(
        *flatten_bytes(phrases.dictionary),
        codes,
        starts,
        np.searchsorted(starts, offsets)
    )


def suffix_order(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the permutation that sorts the suffixes at ``positions``.

    Each suffix stops at the end of its own string.
    """
    parsed = parse(data, offsets)
    entry_offsets = parsed.dictionary_bounds[parsed.codes]
    dictionary_ranks = suffix_ranks(parsed.dictionary, parsed.dictionary_bounds)
    next_ranks = np.roll(
        suffix_ranks(dictionary_ranks[entry_offsets], parsed.bounds), -1
    )
    next_ranks[parsed.bounds[1:] - 1] = 0

    phrase_indices = owners(np.append(parsed.starts, len(data)))[positions]
    remainder_ranks = dictionary_ranks[
        (entry_offsets - parsed.starts)[phrase_indices] + positions
    ]
    return np.argsort(remainder_ranks << 31 | next_ranks[phrase_indices])


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 1-based inverse suffix array of multiple strings. Equal suffixes share a rank.

    Each pass packs as many ranks as fit into a 64-bit key, multiplying the sorted prefix length.
    """
    suffix_lengths = _suffix_lengths(offsets)
    ranks = symbols.astype(np.int64) + 1
    prefix_length = 1
    max_length = suffix_lengths.max(initial=0)
    n_distinct = 0
    while prefix_length < max_length:
        rank_bits = int(ranks.max()).bit_length()
        keys = ranks.copy()
        for shift in range(
            prefix_length,
            min(63 // rank_bits * prefix_length, max_length),
            prefix_length,
        ):
            keys <<= rank_bits
            keys[:-shift] |= ranks[shift:] * (suffix_lengths[:-shift] > shift)
        unique_keys, ranks = np.unique(keys, return_inverse=True)
        ranks += 1
        if len(unique_keys) in (n_distinct, len(ranks)):
            break
        prefix_length = 63 // rank_bits * prefix_length
        n_distinct = len(unique_keys)
    return ranks


def _suffix_lengths(offsets: np.ndarray) -> np.ndarray:
    """Return the distance from each position to the end of its string."""
    ends = np.repeat(offsets[1:].astype(np.int32), np.diff(offsets))
    return ends - np.arange(len(ends), dtype=np.int32)
