"""Text quality classifier: a linear SVM over naive Bayes features (NBSVM).

Each text is a vector of binary n-gram features, each scaled by its log-count ratio between high- and low-quality
texts (Wang and Manning, "Baselines and bigrams", ACL 2012). A linear hinge-loss model is fitted by dual coordinate
descent (Hsieh et al., ICML 2008), and its margin is calibrated to a probability on out-of-fold predictions.

Features are n-grams of words and of word shapes: case, trailing punctuation, and whether the previous word repeats.
Shape features let the model detect all-caps text, lists and repetition even in out-of-vocabulary words.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from settlebook.llm.batches import Columns, chunk_texts, with_text_columns
from settlebook.llm.training import (
    SampleBounds,
    fit_logistic,
    collect_labelled_sample,
    sigmoid,
)
from settlebook.llm.words import (
    Words,
    ngram_hashes,
    positions_in_groups,
    normalize_code_points,
    split_words,
)

_FEATURE_BITS = 20
_NUM_FEATURES = 1 << _FEATURE_BITS
_WORD_NGRAM_ORDER = 2
_SHAPE_NGRAM_ORDER = 3
_NUM_FOLDS = 3
_MAX_EPOCHS = 30
_TOLERANCE = 0.05
# Prior intercept and slope for converting a margin to log odds.
_PRIOR_CALIBRATION = (0.0, 3.0)


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM classifier. Its size is 8 MB regardless of the training data.

    Attributes:
        ratios: The log-count ratio of each hashed n-gram; 0 for n-grams not seen in training.
        weights: The SVM weights over the scaled, L2-normalised features.
        bias: The SVM intercept.
        calibration: Intercept and slope that convert a margin to the log odds of high quality.
    """

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    calibration: tuple[float, float] = _PRIOR_CALIBRATION

    def margins(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the signed margin of each text encoded by `extract_hashed_features`; positive means high quality."""
        return (
            np.array(
                [
                    self.weights[indices] @ _scale_features(indices, self.ratios)
                    for indices in texts
                ],
                float,
            )
            + self.bias
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    cost: float = 1.0,
    bounds: SampleBounds = SampleBounds(),
    key: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Train the classifier on a labelled sample within `bounds`; `label` is 1 for high quality and 0 for low.

    `cost` is the SVM's C parameter, which trades hinge loss against L2 regularisation. Without labels every text
    scores 0.5; with a single class, every score is biased towards that class.
    """
    texts, is_good = collect_labelled_sample(
        documents, labels, label, bounds, key, text
    )
    examples = [
        indices
        for chunk in chunk_texts(texts)
        for indices in extract_hashed_features(chunk)
    ]

    # Calibrate on out-of-fold margins, because the log-count ratios alone already separate their training data.
    margins = np.zeros(len(examples))
    for fold in range(_NUM_FOLDS):
        train_indices = [i for i in range(len(examples)) if i % _NUM_FOLDS != fold]
        model = _fit([examples[i] for i in train_indices], is_good[train_indices], cost)
        margins[fold::_NUM_FOLDS] = model.margins(examples[fold::_NUM_FOLDS])
    design_matrix = np.column_stack([np.ones(len(margins)), margins])
    intercept, slope = fit_logistic(
        design_matrix, is_good, np.array(_PRIOR_CALIBRATION), stiffness=0.5
    )
    return replace(_fit(examples, is_good, cost), calibration=(intercept, slope))


def score_quality(
    documents: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add the classifier's `margin` and `score`, the probability that the full text is high quality.

    A null or blank text has no n-grams and is scored by the bias alone. Identical texts get identical scores. All
    rows are preserved, including duplicates; existing columns with the same names are overwritten.
    """
    return with_text_columns(
        documents,
        text,
        partial(_score_batch, model=model),
        "margin double, score double",
    )


def extract_hashed_features(texts: Sequence[str]) -> list[np.ndarray]:
    """Return the sorted, distinct feature indices of each text's hashed word and shape n-grams."""
    words, word_counts = split_words(texts, _case_sensitive_code)
    hashes = words.hashes()
    text_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint64) << _FEATURE_BITS, word_counts
    )
    key_arrays = [
        text_offsets[is_complete] | ngrams >> (64 - _FEATURE_BITS)
        for tokens, order in (
            (hashes, _WORD_NGRAM_ORDER),
            (_encode_word_shapes(words, hashes, word_counts), _SHAPE_NGRAM_ORDER),
        )
        for is_complete, ngrams in ngram_hashes(tokens, word_counts, order)
    ]
    packed_keys = np.sort(np.concatenate(key_arrays)).view(np.int64)
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
    split_points = packed_keys.searchsorted(np.arange(1, len(texts)) << _FEATURE_BITS)
    return np.split((packed_keys & (_NUM_FEATURES - 1)).astype(np.int32), split_points)


def log_count_ratios(texts: Sequence[np.ndarray], is_good: np.ndarray) -> np.ndarray:
    """Return each observed n-gram's log frequency ratio of high- to low-quality texts, with add-one smoothing."""
    counts = np.zeros((2, _NUM_FEATURES), np.int32)
    for indices, label in zip(texts, is_good, strict=True):
        counts[int(label)][indices] += 1
    is_seen = counts.any(axis=0)
    smoothed = counts[:, is_seen] + 1.0
    negative_freq, positive_freq = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(_NUM_FEATURES, np.float32)
    ratios[is_seen] = np.log(positive_freq / negative_freq)
    return ratios


def dual_coordinate_descent(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: Sequence[float],
    cost: float,
    tolerance: float = _TOLERANCE,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise (|weights|^2 + bias^2) / 2 + `cost` * the total hinge loss.

    `vectors` are sparse (indices, values) pairs and `labels` are 1 or -1. Each step optimises one example's dual
    variable within [0, `cost`]. Training stops early once every projected gradient is smaller than `tolerance`.
    """
    weights = np.zeros(_NUM_FEATURES, np.float32)
    bias = 0.0
    duals = [0.0] * len(vectors)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(vectors)):
            (indices, values), label, dual = vectors[i], labels[i], duals[i]
            gradient = label * (float(weights.take(indices) @ values) + bias) - 1
            if (gradient < 0 and dual < cost) or (gradient > 0 and dual > 0):
                max_violation = max(max_violation, abs(gradient))
                duals[i] = min(
                    max(dual - gradient / (float(values @ values) + 1), 0.0), cost
                )
                delta = label * (duals[i] - dual)
                weights[indices] += delta * values
                bias += delta
        if max_violation < tolerance:
            break
    return weights, bias


def _fit(texts: Sequence[np.ndarray], is_good: np.ndarray, cost: float) -> QualityModel:
    ratios = log_count_ratios(texts, is_good)
    vectors = [(indices, _scale_features(indices, ratios)) for indices in texts]
    return QualityModel(
        ratios,
        *dual_coordinate_descent(vectors, np.where(is_good, 1.0, -1.0).tolist(), cost)
    )


def _scale_features(indices: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    values = ratios.take(indices)
    return values / (np.sqrt(values @ values) or 1)


def _case_sensitive_code(character: str) -> int:
    return 0 if character.isspace() else ord(character)


def _character_class(character: str) -> int:
    if character.isalpha():
        return ord("A" if character.isupper() else "a")
    return ord("0" if character.isdigit() else character)


def _encode_word_shapes(
    words: Words, hashes: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Encode each word's first, middle and last character classes, and whether it repeats the previous word."""
    shapes = (
        (hashes == np.roll(hashes, 1)) & (positions_in_groups(word_counts) > 0)
    ).astype(np.uint64)
    for position in (words.starts, (words.starts + words.ends) // 2, words.ends - 1):
        shapes = shapes << 21 | normalize_code_points(
            words.letters[position], _character_class
        )
    return shapes


def _score_batch(texts: list[str], model: QualityModel) -> Columns:
    margins = model.margins(extract_hashed_features(texts))
    intercept, slope = model.calibration
    return {"margin": margins, "score": sigmoid(intercept + slope * margins)}
