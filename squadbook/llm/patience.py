"""Word sequence alignment using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the index pairs of matching words, increasing in both sequences.

    Words that occur exactly once in each sequence are anchors, and their longest increasing
    subsequence is kept. The gaps between these anchors are aligned in the same way, since a word
    that is frequent overall is often unique within a gap. A gap without anchors falls back to
    matching its endpoints.
    """
    pairs: list[Pair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        left, right = gaps.pop()
        if not left or not right:
            continue
        left_positions, right_positions = _unique_word_positions(
            text, left
        ), _unique_word_positions(template, right)
        anchors = [
            (pos, right_positions[word])
            for word, pos in left_positions.items()
            if word in right_positions
        ]
        matches = longest_increasing_subsequence(anchors) or _match_endpoint(
            text, template, left, right
        )
        if matches:
            pairs += matches
            boundaries = [
                (left.start - 1, right.start - 1),
                *matches,
                (left.stop, right.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(boundaries, boundaries[1:])
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], positions: range
) -> dict[Hashable, int]:
    position_by_word: dict[Hashable, int | None] = {}
    for pos in positions:
        position_by_word[words[pos]] = None if words[pos] in position_by_word else pos
    return {word: pos for word, pos in position_by_word.items() if pos is not None}


def _match_endpoint(
    text: Sequence[Hashable], template: Sequence[Hashable], left: range, right: range
) -> list[Pair]:
    endpoints = [(left[0], right[0]), (left[-1], right[-1])]
    return [(i, j) for i, j in endpoints if text[i] == template[j]][:1]
