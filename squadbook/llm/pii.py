"""PII detection and redaction using weak supervision.

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on each. A single
aggregation counts the vote combinations across the corpus. From these counts,
expectation-maximisation estimates each labeler's reliability per PII kind, and the resulting soft
labels train the span classifier. Detection, scoring and redaction use only built-in Spark functions
and need no shuffle.
"""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadbook.llm.corpus import sanitise_text
from squadbook.llm.expressions import let, prefix_scan
from squadbook.llm.label_model import (
    LabelPriors,
    estimate_reliabilities,
    fit_classifier,
)
from squadbook.llm.pii_labelers import (
    CONTEXT_CHARACTERS,
    PII_KINDS,
    LABELERS,
    SPAN_FEATURES,
    PiiKind,
    extract_span_features,
)


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities and the classifier's intercept and weights, keyed by PII kind."""

    reliabilities: dict[str, dict[str, float]]
    weights: dict[str, list[float]]


def fit_span_model(docs: DataFrame, priors: LabelPriors = LabelPriors()) -> SpanModel:
    """Fit a model to the votes on all candidates in ``docs``. Unseen kinds use ``priors``."""
    candidates = docs.select(F.inline(let(sanitise_text(), _candidates)))
    feature_counts = sorted(
        candidates.groupBy("kind", "base", "features").count().collect()
    )
    reliabilities, weights = {}, {}
    for kind_index, kind in enumerate(PII_KINDS):
        rows = [row for row in feature_counts if row.kind == kind_index]
        features = np.array([row.features for row in rows]).reshape(
            -1, len(LABELERS + SPAN_FEATURES)
        )
        is_known_positive, counts = (
            np.array([row[name] for row in rows]) for name in ("base", "count")
        )
        votes = features[:, : len(LABELERS)]
        kind_reliabilities, soft_labels = estimate_reliabilities(
            votes, is_known_positive, counts, priors
        )
        reliabilities[kind.name] = dict(zip(LABELERS, kind_reliabilities.tolist()))
        weights[kind.name] = fit_classifier(
            features, soft_labels, counts, kind_reliabilities, priors
        ).tolist()
    return SpanModel(reliabilities, weights)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` found in the full text of each row of ``docs``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and the classifier's
    ``score``. ``base`` marks well-formed emails, IP addresses, card numbers and international phone
    numbers, which are always reported and may overlap. Any other span must score at least 0.5 and
    not be contained in an earlier one. Spans are sorted by start, then in ``PII_KINDS`` order.
    Null or empty text has no spans. Null ids and duplicate rows are processed like any others.
    Other columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id",
        let(sanitise_text(), lambda text: _detect_spans(text, model)).alias("spans"),
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Nested spans are redacted with the enclosing span. Null texts and other columns are unchanged.
    """

    def redact_text(text: Column) -> Column:
        return let(
            _detect_spans(text, model),
            lambda spans: F.when(F.size(spans) > 0, _redact_spans(text, spans)),
        )

    return docs.withColumn(
        "text", F.coalesce(let(sanitise_text(), redact_text), "text")
    )


def _candidates(text: Column) -> Column:
    def extract_all_kinds(has_digit: Column) -> Column:
        span_arrays = []
        for kind_index, kind in enumerate(PII_KINDS):
            can_match = has_digit if kind.numeric else F.lit(True)
            if kind.marks:
                can_match &= reduce(operator.or_, map(text.contains, kind.marks))
            span_arrays.append(
                F.when(can_match, _extract_candidate_spans(text, kind, kind_index))
            )
        return F.flatten(
            F.filter(F.array(*span_arrays), lambda spans: spans.isNotNull())
        )

    return let(text.rlike("[0-9]"), extract_all_kinds)


def _extract_candidate_spans(text: Column, kind: PiiKind, kind_index: int) -> Column:
    """Return the matches for one PII kind with their votes, or null if there are none.

    Offsets are computed from the lengths of the matches and the gaps between them.
    """

    def build_candidates(matches: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            span = matches[i]
            right_context = F.substring(gaps[i + 1], 1, 2)

            def build_features(context: Column) -> Column:
                return F.concat(
                    kind.votes(span, context, right_context),
                    extract_span_features(span, context),
                )

            left_context = F.substring(gaps[i], -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS)
            return let(
                let(left_context, build_features),
                lambda features: F.struct(
                    (end - F.length(span)).alias("start"),
                    F.lit(kind_index).alias("kind"),
                    end.alias("end"),
                    ((features[LABELERS.index("format")] > 0) & kind.base).alias(
                        "base"
                    ),
                    features.alias("features"),
                ),
            )

        segment_lengths = F.transform(
            matches, lambda span, i: F.length(gaps[i]) + F.length(span)
        )
        return F.transform(prefix_scan(segment_lengths, operator.add), build_candidate)

    def build_if_matched(matches: Column) -> Column:
        gaps_expr = F.split(text, kind.pattern)
        return F.when(
            F.size(matches) > 0,
            let(gaps_expr, lambda gaps: build_candidates(matches, gaps)),
        )

    return let(F.regexp_extract_all(text, F.lit(kind.pattern), 0), build_if_matched)


def _detect_spans(text: Column, model: SpanModel) -> Column:
    kind_names = F.lit([kind.name for kind in PII_KINDS])
    weights = F.lit([model.weights[kind.name] for kind in PII_KINDS])

    def score_candidate(candidate: Column, kind_weights: Column) -> Column:
        terms = F.transform(
            candidate["features"], lambda value, i: value * kind_weights[i + 1]
        )
        logit = F.aggregate(terms, kind_weights[0], lambda acc, x: acc + x)
        return F.struct(
            kind_names[candidate["kind"]].alias("kind"),
            *(candidate[name].alias(name) for name in ("start", "end", "base")),
            (1 / (1 + F.exp(-logit))).alias("score"),
        )

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: span["base"] | (span["end"] > max_ends[i])
            ),
        )

    spans = F.transform(
        F.sort_array(_candidates(text)),
        lambda c: score_candidate(c, weights[c["kind"]]),
    )
    return let(
        F.filter(spans, lambda span: span["base"] | (span["score"] >= 0.5)),
        drop_nested_spans,
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the first n spans, for each n starting at 0."""
    return prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def _redact_spans(text: Column, spans: Column) -> Column:
    # UTF-32 is fixed-width, so slicing at an offset does not scan the preceding text. Prepend a
    # byte-order mark to each slice so the decoder does not strip one that belongs to the text.
    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = F.substring(
                utf32, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), slice_bytes), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            gap = slice_text(max_ends[i], span["start"])
            label = F.upper(span["kind"])
            return F.when(
                span["end"] > max_ends[i], F.concat(gap, F.lit("["), label, F.lit("]"))
            )

        trailing_text = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, redact_segment), ""), trailing_text
        )

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(
            _running_max_end(spans), lambda ends: build_redacted_text(utf32, ends)
        ),
    )
