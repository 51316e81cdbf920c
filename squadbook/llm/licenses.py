"""License notice detection by patience alignment against templates.

A lossless word-count prefilter drops the texts and windows that cannot cover enough of a template.
Each remaining window, 1.5 times the template's length, is aligned with it. Words only need to be
unique within the window, so a text can contain any number of notices. Runs in one pass without a
shuffle.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadbook.llm.corpus import map_documents, select_texts
from squadbook.llm.license_templates import CATEGORIES, TEMPLATES, Template
from squadbook.llm.patience import align
from squadbook.llm.words import Words

_NOTICE_SCHEMA = (
    "struct<license: string, category: string, start: int, end: int, coverage: double>"
)


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Scan each full text and return its ``doc_id``, ``notices`` and strictest ``category``.

    Each notice has a ``license``, a ``category``, a ``start`` and exclusive ``end`` in code points,
    and a ``coverage``: the fraction of template words aligned, ignoring case and punctuation. When
    templates match the same words, the highest score (aligned minus missing and inserted words) is
    kept, with ties broken by order in ``templates``. Texts without notices, including null texts,
    get a null category. Null ids and duplicate rows get no special handling. Other columns are
    ignored, and empty input produces no rows.
    """
    scanner = LicenseScanner(templates, min_coverage)
    notices_df = map_documents(
        select_texts(docs_df),
        lambda batch: [scanner.scan(batch["text"])],
        f"notices array<{_NOTICE_SCHEMA}>",
    )
    matched_categories = F.array_intersect(
        F.lit(list(CATEGORIES)), F.col("notices.category")
    )
    return notices_df.withColumn(
        "category", F.try_element_at(matched_categories, F.lit(-1))
    )


@dataclass(frozen=True)
class _Match:
    template: int
    positions: list[int]
    length: int

    def merit(self) -> int:
        num_aligned = len(self.positions)
        span_length = self.positions[-1] - self.positions[0] + 1
        return num_aligned - (self.length - num_aligned) - (span_length - num_aligned)


class LicenseScanner:
    """Aligns batches of texts against dictionary-encoded license templates."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self.templates = tuple(templates)
        texts_and_keys = [template.text for template in templates] + [
            template.key for template in templates
        ]
        words = (
            Words.split(pa.array(texts_and_keys, pa.string())).folded().without_blanks()
        )
        encoded = [
            codes.tolist() for codes in np.split(words.codes, words.bounds[1:-1])
        ]
        self.vocabulary = words.vocabulary
        self.words = encoded[: len(templates)]
        self.keys = encoded[len(templates) :]
        self.needed = [
            max(1, math.ceil(len(w) * min_coverage - 1e-9)) for w in self.words
        ]

    def scan(self, batch: pa.Array) -> list[list[dict]]:
        """Return the notices in each text, ordered by position."""
        all_words = Words.split(batch).folded()
        words = all_words.without_blanks()
        codes = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        matches_by_row: dict[int, list[_Match]] = {}
        for row, template_index in self._candidates(codes, words.bounds):
            row_codes = codes[words.bounds[row] : words.bounds[row + 1]]
            for match in self._matches(row_codes, template_index):
                matches_by_row.setdefault(row, []).append(match)

        notices: list[list[dict]] = [[] for _ in range(len(batch))]
        blank_code = words.vocabulary.index("").as_py()
        for row, matches in matches_by_row.items():
            word_spans = np.array(
                [word.span() for word in re.finditer(r"(?a)\S+", batch[row].as_py())]
            )
            word_spans = word_spans[
                all_words.codes[all_words.bounds[row] : all_words.bounds[row + 1]]
                != blank_code
            ]
            notices[row] = [
                self._notice(match, word_spans)
                for match in _select_best_matches(matches)
            ]
        return notices

    def _candidates(
        self, codes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (row, template index) for texts with the key and enough template words anywhere."""
        vocab_size = len(self.vocabulary)
        known_positions = np.flatnonzero(codes >= 0)
        row_word_keys = (
            np.searchsorted(bounds, known_positions, "right") - 1
        ) * vocab_size + codes[known_positions]
        rows, present_codes = np.divmod(np.unique(row_word_keys), max(vocab_size, 1))

        def count_present(target_codes: list[int]) -> np.ndarray:
            weights = np.bincount(np.array(target_codes, int), minlength=vocab_size)[
                present_codes
            ]
            return np.bincount(rows, weights, len(bounds) - 1)

        for template_index, (words, key, min_words) in enumerate(
            zip(self.words, self.keys, self.needed)
        ):
            for row in np.flatnonzero(
                (count_present(words) >= min_words) & (count_present(key) == len(key))
            ):
                yield row, template_index

    def _matches(self, codes: np.ndarray, template_index: int) -> Iterator[_Match]:
        words = self.words[template_index]
        min_words = self.needed[template_index]
        width = len(words) + max(4, len(words) // 2)
        stride = max(1, len(words) // 8)
        hits = np.flatnonzero(np.isin(codes, words))
        hits_per_window = np.searchsorted(hits, hits + width) - np.arange(len(hits))
        next_start = 0
        for start in hits[hits_per_window >= min_words].tolist():
            if start < next_start:
                continue
            pairs = align(codes[start : start + width].tolist(), words)
            next_start = start + stride
            if len(pairs) >= min_words and {words[index] for _, index in pairs} >= set(
                self.keys[template_index]
            ):
                yield _Match(
                    template_index, [start + index for index, _ in pairs], len(words)
                )

    def _notice(self, match: _Match, word_spans: np.ndarray) -> dict:
        template = self.templates[match.template]
        return {
            "license": template.license,
            "category": template.category,
            "start": word_spans[match.positions[0], 0],
            "end": word_spans[match.positions[-1], 1],
            "coverage": len(match.positions) / match.length,
        }


def _select_best_matches(matches: list[_Match]) -> list[_Match]:
    """Select matches greedily by score, skipping any with at least half its words already covered."""
    covered_positions: set[int] = set()
    selected = []
    for match in sorted(matches, key=lambda m: (-m.merit(), m.template, m.positions)):
        if 2 * len(covered_positions.intersection(match.positions)) < len(
            match.positions
        ):
            selected.append(match)
            covered_positions.update(range(match.positions[0], match.positions[-1] + 1))
    return sorted(selected, key=lambda match: match.positions)
