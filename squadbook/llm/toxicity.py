"""Toxicity classifier: a bidirectional GRU with attention, applied to sliding windows of text.

Each word is represented by its embedding and its max-pooled character n-gram embeddings, so the
model generalises to inflected and unseen forms of known words. A text is split into overlapping
windows and takes the maximum window score, regardless of position. If the labels show that
non-toxic texts can have one high-scoring window (e.g. from an ambiguous word), such isolated
windows are discounted.

Labels are per document, so training alternates between selecting each text's top-scoring windows
and training on them. One dimension of each embedding is initialised from the word's or n-gram's
association with toxic texts, so the first round can locate a few toxic words in a long text.
Scoring takes one pass with no shuffle; the bounded-size model ships in the task closure.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from squadbook.llm import bigru
from squadbook.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64,
    flatten_bytes,
    owners,
    ranges,
    row_sums,
    run_offsets,
    split_batches,
)
from squadbook.llm.corpus import (
    SampleLimits,
    sample_labelled_texts,
    map_documents,
    select_texts,
)
from squadbook.llm.learning import (
    Adam,
    Weights,
    balanced_sampling_probabilities,
    sigmoid,
)
from squadbook.llm.words import Words, shingle_sets

WINDOW, STRIDE = 32, 28

# Character n-gram lengths in bytes, taken over the word wrapped in "<" and ">".
_NGRAM_LENGTHS = (4, 5, 6, 8)
_WORD_WIDTH, _GRAM_WIDTH, _UNITS = 4, 4, 8

# Maximum size of each vocabulary (words and n-grams). Out-of-vocabulary entries share index 0.
_LEXICON_SIZE = 8192

# Input noise masks weak signals that the network could use to overfit the training sample.
_INPUT_NOISE = 0.3

_WINDOW_BATCH_SIZE = 1024

# Candidate discounts in log odds, and the standard deviation of their zero-centred prior.
_DISCOUNTS = np.linspace(0, 12, 121)
_DISCOUNT_SPREAD = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """Word and n-gram vocabularies and model weights; all empty if no training text was toxic.

    ``discount`` is subtracted from the logit of an isolated toxic window in a long text.
    """

    words: pa.Array
    grams: pa.Array
    weights: Weights
    discount: float = 0.0


@dataclass(frozen=True)
class Windows:
    """Sliding windows over a batch of texts. Word codes map to indices in the embedding tables."""

    codes: np.ndarray
    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    text_of: np.ndarray

    @classmethod
    def of(cls, words: Words, model: ToxicityModel) -> "Windows":
        ngram_to_word, ngrams = _extract_ngrams(words.vocabulary)
        ngram_indices = _lookup_embedding_indices(ngrams, model.grams)
        # Keep each word's first n-gram, even if out of vocabulary, so every word has at least one.
        keep_mask = ngram_indices > 0
        keep_mask[run_offsets(ngram_to_word)[:-1]] = True
        n_words = np.diff(words.bounds)
        n_windows = np.where(
            n_words > 0, 1 - np.minimum(WINDOW - n_words, 0) // STRIDE, 0
        )
        text_indices = owners(lengths_to_offsets(n_windows))
        offsets = STRIDE * ranges(np.zeros_like(n_windows), n_windows)
        return cls(
            words.codes,
            _lookup_embedding_indices(words.vocabulary, model.words),
            ngram_indices[keep_mask],
            run_offsets(ngram_to_word[keep_mask]),
            words.bounds[text_indices] + offsets,
            np.minimum(n_words[text_indices] - offsets, WINDOW),
            text_indices,
        )

    def steps(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected windows' word codes by time step, and a mask of non-padding steps."""
        step = np.arange(WINDOW)[:, None]
        return (
            self.codes.take(self.starts[indices] + step, mode="clip"),
            step < self.lengths[indices],
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    searches: int = 3,
    steps: int = 80,
    limits: SampleLimits = SampleLimits(rows=6_000, text_bytes=16 << 20),
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``label`` 0 or 1) on a sample capped by ``limits``.

    Runs ``searches`` rounds of window selection, each followed by ``steps`` gradient updates. Null
    labels are ignored. If no text labelled toxic contains words, the model scores every document 0.
    """
    sample = (
        sample_labelled_texts(docs, labels, limits)
        .select("example.*", "text")
        .toArrow()
    )
    return train(sample.sort_by("digest"), searches, steps)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``n_windows`` and ``worst_window`` for each row of ``docs``.

    The score comes from the most toxic window in the full text, discounted by its isolation; ties
    go to the first window. Window n starts at word ``n * STRIDE``. A text with no words scores 0
    and has a null ``worst_window``. Null ids and duplicate rows are scored normally. Other columns
    are ignored, and empty input returns no rows.
    """
    schema = "score double, n_windows long, worst_window long"
    return map_documents(
        select_texts(docs), lambda batch: score_texts(batch["text"], model), schema
    )


def score_texts(texts: pa.Array, model: ToxicityModel) -> list[np.ndarray]:
    """Return the score, window count and index of the most toxic window for each text."""
    windows = Windows.of(extract_normalised_words(texts), model)
    window_logits = logits(windows, model.weights)
    n_windows = np.bincount(windows.text_of, minlength=len(texts))
    top_indices, isolation = _compute_isolation(window_logits, windows.text_of)
    scores = np.zeros(len(texts))
    positions = np.ma.masked_all(len(texts), np.int64)
    scores[n_windows > 0] = sigmoid(
        window_logits[top_indices] - model.discount * isolation
    )
    positions[n_windows > 0] = (
        top_indices - lengths_to_offsets(n_windows)[windows.text_of[top_indices]]
    )
    return [scores, n_windows, positions]


def train(sample: pa.Table, searches: int, steps: int) -> ToxicityModel:
    """Fit a model to a table of ``text`` and ``label``."""
    sample = _deduplicate_sample(sample)
    targets = sample["label"].to_numpy()
    if not targets.any():
        return ToxicityModel(pa.array([], pa.string()), pa.array([], pa.uint64()), {})
    rng = np.random.default_rng(0)
    words = extract_normalised_words(sample["text"].combine_chunks())
    model = _initialise_model(words, targets, rng)
    windows = Windows.of(words, model)
    word_scores = _embed(windows, model.weights)[0][[0, _WORD_WIDTH]].sum(axis=0) ** 2
    prefix_sums = np.append(0, np.cumsum(word_scores[windows.codes], dtype=np.float64))
    window_scores = (
        prefix_sums[windows.starts + windows.lengths] - prefix_sums[windows.starts]
    )

    network_optimiser = Adam(model.weights, rate=0.02, decay={})
    embedding_optimiser = Adam(model.weights, rate=0.004, decay={}, floor=1e-3)
    for round_index in range(searches):
        if round_index:
            window_scores = logits(windows, model.weights)
        # Train on the top window of each toxic text and several hard negatives per non-toxic text.
        negatives = _top_windows(window_scores, windows.text_of, 3)
        negatives = negatives[targets[windows.text_of[negatives]] == 0]
        train_indices = np.union1d(
            _top_windows(window_scores, windows.text_of, 1), negatives
        )
        sampling_probs = balanced_sampling_probabilities(
            targets[windows.text_of[train_indices]]
        )
        for batch_indices in rng.choice(train_indices, (steps, 96), p=sampling_probs):
            noise = rng.normal(
                0, _INPUT_NOISE, (WINDOW, _WORD_WIDTH + _GRAM_WIDTH, len(batch_indices))
            )
            batch_targets = targets[windows.text_of[batch_indices]]
            grads = gradients(
                windows,
                model.weights,
                batch_indices,
                batch_targets,
                noise.astype(np.float32),
            )
            embedding_optimiser.step(
                {name: grads.pop(name) for name in ("words", "grams")}
            )
            network_optimiser.step(grads)
    return replace(model, discount=_estimate_discount(windows, model.weights, targets))


def logits(windows: Windows, weights: Weights) -> np.ndarray:
    """Compute the logit for each window, or negative infinity if ``weights`` is empty."""
    window_logits = np.full(len(windows.starts), -np.inf)
    if weights and len(window_logits):
        embeddings = _embed(windows, weights)[0]
        for start in range(0, len(window_logits), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            codes, mask = windows.steps(batch_slice)
            inputs = embeddings.take(codes, axis=1).swapaxes(0, 1)
            window_logits[batch_slice] = bigru.forward(weights, inputs, mask)[0]
    return window_logits


def gradients(
    windows: Windows,
    weights: Weights,
    indices: np.ndarray,
    targets: np.ndarray,
    noise: np.ndarray,
) -> Weights:
    """Compute mean logistic loss gradients for the windows at ``indices``, with input noise."""
    codes, mask = windows.steps(indices)
    unique_codes, codes = np.unique(codes, return_inverse=True)
    embeddings, ngram_indices, ngram_to_word = _embed(windows, weights, unique_codes)
    inputs = embeddings[:, codes].swapaxes(0, 1) + noise
    window_logits, trace = bigru.forward(weights, inputs, mask, traced=True)
    logit_grads = ((sigmoid(window_logits) - targets) / len(targets)).astype(
        window_logits.dtype
    )
    network_grads, input_grads = bigru.backward(weights, trace, logit_grads)

    def scatter_add(bins: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        return np.stack(
            [np.bincount(bins.ravel(), value.ravel(), size) for value in values]
        )

    word_grads, pooled_grads = np.split(
        scatter_add(codes, input_grads.swapaxes(0, 1), len(unique_codes)), [_WORD_WIDTH]
    )
    is_max = (
        weights["grams"][:, ngram_indices] == embeddings[_WORD_WIDTH:, ngram_to_word]
    )
    grads_per_max = pooled_grads / scatter_add(ngram_to_word, is_max, len(unique_codes))
    return network_grads | {
        "words": scatter_add(
            windows.word_rows[unique_codes], word_grads, weights["words"].shape[1]
        ),
        "grams": scatter_add(
            ngram_indices,
            grads_per_max[:, ngram_to_word] * is_max,
            weights["grams"].shape[1],
        ),
    }


def extract_normalised_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words with punctuation removed."""
    return Words.split(texts).folded().without_blanks()


def _extract_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of source word indices and integer-packed character n-grams."""
    data, offsets = flatten_bytes(pc.binary_join_element_wise("<", vocabulary, ">", ""))
    byte_to_word = owners(offsets).astype(np.int32)
    remaining_bytes = offsets[1:][byte_to_word] - np.arange(len(data))
    is_valid = remaining_bytes[:, None] >= _NGRAM_LENGTHS
    is_valid[offsets[:-1], 0] = True
    masks = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)
    ngrams = (sliding_uint64(data) & masks[np.minimum(remaining_bytes, 8)])[
        :, None
    ] & masks[list(_NGRAM_LENGTHS)]
    return (
        np.broadcast_to(byte_to_word[:, None], is_valid.shape)[is_valid],
        ngrams[is_valid],
    )


def _lookup_embedding_indices(
    values: pa.Array | np.ndarray, vocabulary: pa.Array
) -> np.ndarray:
    return pc.index_in(values, vocabulary).fill_null(-1).to_numpy() + 1


def _embed(
    windows: Windows, weights: Weights, codes: np.ndarray | slice = slice(None)
) -> tuple[np.ndarray, ...]:
    """Return input embeddings (one column per word), n-gram indices and an n-gram-to-word map."""
    counts = np.diff(windows.gram_bounds)[codes]
    ngram_indices = windows.gram_rows[ranges(windows.gram_bounds[:-1][codes], counts)]
    offsets = lengths_to_offsets(counts)
    pooled_ngrams = np.maximum.reduceat(
        weights["grams"].take(ngram_indices, axis=1), offsets[:-1], axis=1
    )
    word_embeddings = weights["words"].take(windows.word_rows[codes], axis=1)
    return (
        np.concatenate([word_embeddings, pooled_ngrams]),
        ngram_indices,
        owners(offsets),
    )


def _top_windows(scores: np.ndarray, text_indices: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest-scoring windows in each text."""
    n_windows = np.diff(run_offsets(text_indices))
    return np.lexsort((-scores, text_indices))[
        ranges(np.zeros_like(n_windows), n_windows) < k
    ]


def _compute_isolation(
    window_logits: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's top-scoring window and its isolation score, from 0 to 1.

    Isolation is higher when the rest of the text is longer and less toxic. Adjacent windows are
    excluded because they overlap the top window and may contain the same word.
    """
    top_indices = _top_windows(window_logits, text_indices, 1)
    offsets = run_offsets(text_indices)
    is_disjoint = (
        np.abs(np.arange(len(window_logits)) - top_indices.repeat(np.diff(offsets))) > 1
    )
    max_disjoint_score = np.maximum.reduceat(
        sigmoid(window_logits) * is_disjoint, offsets[:-1]
    )
    n_disjoint = row_sums(is_disjoint, offsets)
    return top_indices, (1 - max_disjoint_score) * n_disjoint / (n_disjoint + 2)


def _estimate_discount(
    windows: Windows, weights: Weights, targets: np.ndarray
) -> float:
    """Grid-search the MAP estimate of the discount on texts flagged as possibly toxic."""
    window_logits = logits(windows, weights)
    top_indices, isolation = _compute_isolation(window_logits, windows.text_of)
    is_flagged = sigmoid(window_logits[top_indices]) > 0.25
    top_indices = top_indices[is_flagged]
    isolation = isolation[is_flagged]
    discounted_logits = window_logits[top_indices] - np.outer(_DISCOUNTS, isolation)
    losses = (
        np.logaddexp(0, discounted_logits)
        - targets[windows.text_of[top_indices]] * discounted_logits
    ).sum(axis=1)
    return float(
        _DISCOUNTS[np.argmin(losses + (_DISCOUNTS / _DISCOUNT_SPREAD) ** 2 / 2)]
    )


def _deduplicate_sample(sample: pa.Table) -> pa.Table:
    """Keep one text per minimum shingle hash and label, so near-duplicates don't bias word scores."""
    rows_by_key = {}
    for batch in split_batches(sample.to_batches(), "text", 1 << 20):
        words = extract_normalised_words(batch["text"])
        shingles, offsets = shingle_sets(words.hashes(), words.bounds, 5)
        for row in np.flatnonzero(np.diff(offsets)):
            dedup_key = (shingles[offsets[row]], batch["label"][row].as_py())
            rows_by_key.setdefault(dedup_key, batch.slice(row, 1))
    return pa.Table.from_batches(rows_by_key.values(), sample.schema).combine_chunks()


def _initialise_model(
    words: Words, targets: np.ndarray, rng: np.random.Generator
) -> ToxicityModel:
    vocab_size = len(words.vocabulary)
    text_indices, codes = np.divmod(
        np.unique(owners(words.bounds) * vocab_size + words.codes), vocab_size
    )
    doc_counts = np.bincount(codes, minlength=vocab_size)
    toxic_doc_counts = np.bincount(codes, targets[text_indices], vocab_size)
    base_rate = toxic_doc_counts.sum() / doc_counts.sum()

    ngram_to_word, ngrams = _extract_ngrams(words.vocabulary)
    encoded = pa.array(ngrams).dictionary_encode()
    ngram_counts, toxic_ngram_counts = (
        np.bincount(encoded.indices, n[ngram_to_word])
        for n in (doc_counts, toxic_doc_counts)
    )

    def build_embeddings(
        terms: pa.Array, n_toxic: np.ndarray, n_total: np.ndarray, dim: int
    ) -> tuple:
        scores = _excess_toxicity_score(n_toxic, n_total, base_rate)
        most_toxic = np.argsort(-scores, kind="stable")[: _LEXICON_SIZE // 2]
        most_frequent = np.argsort(-n_total, kind="stable")[: _LEXICON_SIZE // 2]
        selected = np.union1d(
            most_toxic[scores[most_toxic] > 0],
            most_frequent[n_total[most_frequent] >= 10],
        )
        embeddings = rng.normal(0, 0.01, (dim, len(selected) + 1)).astype(np.float32)
        embeddings[0, 1:] = 4 * scores[selected]
        return terms.take(selected), embeddings

    word_vocab, word_embeddings = build_embeddings(
        words.vocabulary, toxic_doc_counts, doc_counts, _WORD_WIDTH
    )
    ngram_vocab, ngram_embeddings = build_embeddings(
        encoded.dictionary, toxic_ngram_counts, ngram_counts, _GRAM_WIDTH
    )
    network_weights = bigru.initialise_weights(_WORD_WIDTH + _GRAM_WIDTH, _UNITS, rng)
    weights = network_weights | {"words": word_embeddings, "grams": ngram_embeddings}
    return ToxicityModel(word_vocab, ngram_vocab, weights)


def _excess_toxicity_score(
    n_toxic: np.ndarray, n_total: np.ndarray, base_rate: float
) -> np.ndarray:
    """Score from 0 to 1 how far the toxic rate's lower confidence bound exceeds ``base_rate``.

    Uses the Wilson score interval at three standard deviations.
    """
    margin = 3 * np.sqrt(
        n_toxic * np.maximum(n_total - n_toxic, 0) / np.maximum(n_total, 1) + 9 / 4
    )
    lower_bound = (n_toxic + 9 / 2 - margin) / (n_total + 9)
    return np.maximum(lower_bound - base_rate, 0) / max(1 - base_rate, 1e-9)
