"""Document quality classifier: a factorisation machine over words, text statistics and metadata.

Each feature has a linear weight and a latent factor vector, and pairwise interactions are dot
products of those vectors (Rendle, "Factorization machines", ICDM 2010). The interaction term equals
half the difference between the squared sum and the sum of squares, so scoring is linear in text
length. Scoring takes one pass with no shuffle; the fixed-size model ships in the task closure.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from squadbook.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    list_offsets,
    to_list_array,
    owners,
    ranges,
    row_sums,
)
from squadbook.llm.corpus import (
    SampleLimits,
    sample_labelled_texts,
    map_documents,
    sanitise_text,
)
from squadbook.llm.learning import (
    Adam,
    Weights,
    balanced_sampling_probabilities,
    sigmoid,
)
from squadbook.llm.words import Words, shingle_sets

# ASCII character classes whose relative frequencies are used as text statistics.
_CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*+<=>@\\^_`{|}~",
    b"\n",
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 7

# Feature index layout: text statistics, then hashed metadata, then hashed words.
_METADATA_BUCKETS = 1 << 10
_WORD_BUCKETS = 1 << 15
_NUM_FEATURES = _NUM_STATISTICS + _METADATA_BUCKETS + _WORD_BUCKETS

# Pseudo-count of words added to ratio denominators to reduce variance on short texts.
_SMOOTHING_WORDS = 2


@dataclass(frozen=True)
class Features:
    """Sparse feature matrix in CSR layout. Rows start with their statistics, so none is empty."""

    indices: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> "Features":
        lengths = np.diff(self.bounds)[rows]
        entries = ranges(self.bounds[rows], lengths)
        return Features(
            self.indices[entries], self.values[entries], lengths_to_offsets(lengths)
        )

    def statistics(self) -> np.ndarray:
        return self.values[self.indices < _NUM_STATISTICS].reshape(-1, _NUM_STATISTICS)

    def standardised(self, centre: np.ndarray, scale: np.ndarray) -> "Features":
        values = self.values.copy()
        scaled = np.clip((self.statistics() - centre) / scale, -4, 4)
        values[self.indices < _NUM_STATISTICS] = scaled.ravel()
        return Features(self.indices, values, self.bounds)


@dataclass(frozen=True)
class QualityModel:
    """Fitted weights, standardisation parameters and the names of the input metadata columns."""

    weights: Weights
    centre: np.ndarray
    scale: np.ndarray
    metadata: tuple[str, ...]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 4,
    steps: int = 400,
    limits: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Fit a model to ``labels`` (``doc_id``, ``label`` 0 or 1) on a sample capped by ``limits``.

    ``metadata`` lists extra feature columns. Numeric columns are bucketed by order of magnitude,
    other types are treated as categorical, and null is its own category. Null labels are
    ignored. If there is no labelled text, the model scores every document 0.5.
    """
    rng = np.random.default_rng(0)
    weights = zero_weights(rank)
    sample = sample_labelled_texts(
        docs, labels, limits, [_metadata_buckets(docs, metadata)]
    )
    features, targets = _collect_training_data(sample)
    if not len(targets):
        return QualityModel(
            weights,
            np.zeros(_NUM_STATISTICS),
            np.ones(_NUM_STATISTICS),
            tuple(metadata),
        )

    statistics = features.statistics()
    centre = statistics.mean(axis=0)
    scale = statistics.std(axis=0) + 0.02
    features = features.standardised(centre, scale)
    weights["factors"] += rng.normal(0, 0.01, weights["factors"].shape)
    optimiser = Adam(
        weights, rate=0.03, decay={"linear": 0.01, "factors": 0.2}, floor=1e-3
    )
    sampling_probs = balanced_sampling_probabilities(targets)
    for _ in range(steps):
        batch_indices = rng.choice(len(targets), 64, p=sampling_probs)
        optimiser.step(
            gradients(weights, features.take(batch_indices), targets[batch_indices])
        )
    return QualityModel(weights, centre, scale, tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1 under equal priors, for each row.

    Texts are never truncated. An empty text is scored from its metadata and all-zero statistics.
    Null ids and duplicate rows are scored normally. Columns the model does not use are ignored,
    and empty input returns no rows.
    """
    return _score_documents(docs, model, F.col("doc_id"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, preserving all columns."""
    scored = _score_documents(docs, model, F.struct("*").alias("row"))
    return scored.filter(F.col("score") >= threshold).select("row.*")


def zero_weights(rank: int) -> Weights:
    """Return zero-initialised weights with ``rank`` latent factors per feature."""
    shapes = {"bias": 1, "linear": _NUM_FEATURES, "factors": (rank, _NUM_FEATURES)}
    return {name: np.zeros(shape) for name, shape in shapes.items()}


def logits(weights: Weights, features: Features) -> np.ndarray:
    """Compute the logit for each row."""
    return _forward(weights, features)[0]


def gradients(weights: Weights, features: Features, targets: np.ndarray) -> Weights:
    """Compute the gradients of the mean logistic loss."""
    row_logits, factor_terms, factor_sums = _forward(weights, features)
    logit_grads = (sigmoid(row_logits) - targets) / len(targets)
    rows = owners(features.bounds)
    linear_grads = logit_grads[rows] * features.values
    factor_grads = linear_grads * (factor_sums[:, rows] - factor_terms)
    return {
        "bias": logit_grads.sum(keepdims=True),
        "linear": np.bincount(features.indices, linear_grads, _NUM_FEATURES),
        "factors": np.stack(
            [np.bincount(features.indices, g, _NUM_FEATURES) for g in factor_grads]
        ),
    }


def featurise(batch: pa.RecordBatch) -> Features:
    """Extract features from a batch with a ``text`` and a list of ``metadata`` buckets per row."""
    words = Words.split(batch["text"])
    hashes = words.hashes()
    rows = np.arange(len(batch))
    buckets = (hashes % np.uint64(_WORD_BUCKETS)).astype(np.int64)
    keys, counts = np.unique(
        owners(words.bounds) * _WORD_BUCKETS + buckets, return_counts=True
    )
    word_rows, buckets = np.divmod(keys, _WORD_BUCKETS)
    max_term_counts = np.zeros(len(batch), np.int64)
    np.maximum.at(max_term_counts, word_rows, counts)

    statistics = _compute_text_statistics(batch["text"], words, hashes, max_term_counts)
    metadata = batch["metadata"].flatten().to_numpy()
    # Square roots of the relative term frequencies give each text's word vector unit L2 norm.
    term_weights = np.sqrt(counts / np.diff(words.bounds)[word_rows])
    feature_groups = [
        (
            rows.repeat(_NUM_STATISTICS),
            np.tile(np.arange(_NUM_STATISTICS), len(rows)),
            statistics.ravel(),
        ),
        (
            rows.repeat(len(metadata) // len(rows)),
            _NUM_STATISTICS + metadata,
            np.ones(len(metadata)),
        ),
        (word_rows, _NUM_STATISTICS + _METADATA_BUCKETS + buckets, term_weights),
    ]
    entry_rows, indices, values = map(np.concatenate, zip(*feature_groups))
    order = np.argsort(entry_rows, kind="stable")
    offsets = lengths_to_offsets(np.bincount(entry_rows))
    return Features(
        indices[order].astype(np.int32), values[order].astype(np.float32), offsets
    )


def _forward(weights: Weights, features: Features) -> tuple[np.ndarray, ...]:
    starts = features.bounds[:-1]
    factor_terms = weights["factors"].take(features.indices, axis=1) * features.values
    factor_sums = np.add.reduceat(factor_terms, starts, axis=1)
    pairwise = 0.5 * (
        factor_sums**2 - np.add.reduceat(factor_terms**2, starts, axis=1)
    ).sum(axis=0)
    linear = np.add.reduceat(
        weights["linear"][features.indices] * features.values, starts
    )
    return weights["bias"] + linear + pairwise, factor_terms, factor_sums


def _compute_text_statistics(
    texts: pa.Array, words: Words, hashes: np.ndarray, max_term_counts: np.ndarray
) -> np.ndarray:
    data, byte_offsets = flatten_bytes(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_CHARACTER_CLASSES, 1):
        byte_to_class[list(chars)] = class_id
    classes = byte_to_class[data]
    n_bytes = np.diff(byte_offsets)
    n_words = np.diff(words.bounds)
    class_counts = [
        np.diff(np.searchsorted(np.flatnonzero(classes == class_id), byte_offsets))
        for class_id in range(1, len(_CHARACTER_CLASSES) + 1)
    ]

    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    repeats_previous = np.append(words.codes == np.roll(words.codes, 1), False)
    repeats_previous[words.bounds] = False
    n_distinct_trigrams = np.diff(shingle_sets(hashes, words.bounds, 3)[1])
    word_counts = [
        n_bytes / 10,
        row_sums(~has_letter[words.codes], words.bounds),
        row_sums(
            (pc.utf8_length(words.vocabulary).to_numpy() <= 3)[words.codes],
            words.bounds,
        ),
        row_sums(repeats_previous, words.bounds),
        np.maximum(n_words - 2 - n_distinct_trigrams, 0),
        np.maximum(max_term_counts - 1, 0),
    ]
    ratios = [count / (n_bytes + 6 * _SMOOTHING_WORDS) for count in class_counts]
    ratios += [count / (n_words + _SMOOTHING_WORDS) for count in word_counts]
    # Most ratios are near 0 in high-quality text; the square root separates small values from 0.
    return np.column_stack([*np.sqrt(ratios), np.log1p(n_words)])


def _metadata_buckets(docs: DataFrame, columns: Sequence[str]) -> Column:
    def hash_to_bucket(name: str) -> Column:
        value = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.floor(F.log2(F.abs(value.cast("double")) + 1))
        return F.pmod(
            F.xxhash64(F.lit(name), value.cast("string")), F.lit(_METADATA_BUCKETS)
        )

    return F.array(*map(hash_to_bucket, columns)).cast("array<int>").alias("metadata")


def _collect_training_data(sample: DataFrame) -> tuple[Features, np.ndarray]:
    def extract_feature_arrays(batch: pa.RecordBatch) -> list[pa.Array]:
        features = featurise(batch)
        return [
            to_list_array(array, features.bounds)
            for array in (features.indices, features.values)
        ]

    featurised = map_documents(
        sample, extract_feature_arrays, "indices array<int>, values array<float>"
    )
    table = (
        featurised.select("example.*", "indices", "values").toArrow().sort_by("digest")
    )
    indices, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("indices", "values")
    )
    return (
        Features(indices, values, list_offsets(table["indices"])),
        table["label"].to_numpy(),
    )


def _score_documents(
    docs: DataFrame, model: QualityModel, passthrough_col: Column
) -> DataFrame:
    def score_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        features = featurise(batch).standardised(model.centre, model.scale)
        return [sigmoid(logits(model.weights, features))]

    inputs = docs.select(
        passthrough_col,
        sanitise_text().alias("text"),
        _metadata_buckets(docs, model.metadata),
    )
    return map_documents(inputs, score_batch, "score double")
