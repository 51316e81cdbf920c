"""Dictionary-encoded tokens for a batch of texts, so each distinct word is processed once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from squadbook.llm.arrays import lengths_to_offsets, combine_hashes, mix_hash, ranges


@dataclass(frozen=True)
class Words:
    """Tokenized texts, where text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        ).without_blanks()

    def folded(self) -> "Words":
        """Lowercase tokens and strip surrounding punctuation and symbols. Some may become empty."""
        lowercased = pc.utf8_lower(self.vocabulary)
        non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
        trimmed = pc.replace_substring_regex(
            lowercased.filter(non_alnum), r"^[\pP\pS]+|[\pP\pS]+$", ""
        )
        encoded = pc.replace_with_mask(
            lowercased, non_alnum, trimmed
        ).dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.bounds
        )

    def without_blanks(self) -> "Words":
        """Drop empty tokens."""
        empty_indices = np.flatnonzero(self.codes == self.vocabulary.index("").as_py())
        offsets = self.bounds - np.searchsorted(empty_indices, self.bounds)
        return Words(self.vocabulary, np.delete(self.codes, empty_indices), offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]


def shingle_sets(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return each text's sorted, distinct ``width``-word shingle hashes and their offsets.

    A text shorter than ``width`` yields one shingle, and an empty text yields none.
    """
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    state = hashes
    for step in range(1, width):
        short_text_starts = offsets[:-1][(lengths > 0) & (lengths <= step)]
        next_state = combine_hashes(state, padded[step : step + len(hashes)])
        next_state[short_text_starts] = state[short_text_starts]
        state = next_state
    shingles = mix_hash(state[ranges(offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    distinct_mask = np.ones(len(shingles), bool)
    distinct_mask[1:] = shingles[1:] != shingles[:-1]
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]
