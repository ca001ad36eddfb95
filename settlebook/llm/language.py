"""Language identification for documents that may mix several languages.

Each language is modelled as a distribution over character n-grams, and each word is assumed to come from one
language. Expectation-maximisation estimates the proportions. Languages are then added in descending order of
proportion, and the set with the highest penalised likelihood is selected, so that a few foreign-looking words do not
make a text multilingual (based on Lui, Lau and Baldwin, "Automatic detection and language identification of
multilingual documents", TACL 2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from settlebook.llm.batches import Columns, chunk_texts, with_text_columns
from settlebook.llm.columns import sanitize_text
from settlebook.llm.words import GOLDEN_RATIO_64, Words, single_space_mask, split_words
from settlebook.validation import InputError

UNDETERMINED = "und"

_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 16
_NUM_BUCKETS = _MAX_NGRAM_ORDER << _BUCKET_BITS
_MAX_BUFFERED_LANGUAGES = 32
# Interpolate each language with the average distribution at this weight, so no n-gram has zero probability.
_SMOOTHING_WEIGHT = 0.01
_UNSEEN_PROBABILITY = 1e-9
_KNOWN_NGRAM_PROBABILITY = 1e-6
# Floor on a word's relative likelihood. Names and loanwords occur in any language, so one word must not rule any out.
_MIN_LIKELIHOOD = 1e-4
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, proportion: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed character n-gram distributions. Uses one megabyte per language, regardless of corpus size.

    Attributes:
        languages: The language names, in column order.
        log_probabilities: One row per hash bucket and one column per language.
        is_familiar: For each bucket, whether it has non-negligible probability in at least one language.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    is_familiar: np.ndarray


def train_language_model(
    documents: DataFrame,
    max_languages: int = 256,
    language: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Train a model from the character 1- to 4-gram counts of all documents with a non-null `language`.

    Counts are pre-aggregated within each task before the shuffle. Duplicate rows are counted each time. Languages
    whose texts are all null or have no letters are omitted, and empty input gives a model with no languages. To
    bound the model size, more than `max_languages` distinct labels raises `InputError`.
    """
    labelled = documents.select(
        col(language).cast("string").alias("language"),
        sanitize_text(text).alias("text"),
    )
    labelled = labelled.filter(col("language").isNotNull())
    names = sorted(
        row.language
        for row in labelled.select("language").distinct().take(max_languages + 1)
    )
    if len(names) > max_languages:
        raise InputError(
            f"column {language} has over {max_languages} values; clean it or raise max_languages"
        )

    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, names=names), "cell long, count long"
    )
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(names), _MAX_NGRAM_ORDER, 1 << _BUCKET_BITS), np.float32)
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()

    trained_indices = np.flatnonzero(counts.any(axis=(1, 2)))
    probs = (counts / np.maximum(counts.sum(axis=2, keepdims=True), 1))[
        trained_indices
    ].reshape(-1, _NUM_BUCKETS)
    mean_probs = probs.sum(axis=0) / max(len(trained_indices), 1)
    return LanguageModel(
        languages=tuple(names[index] for index in trained_indices),
        log_probabilities=np.log(
            (1 - _SMOOTHING_WEIGHT) * probs
            + _SMOOTHING_WEIGHT * mean_probs
            + _UNSEEN_PROBABILITY
        ).T.copy(),
        is_familiar=(probs >= _KNOWN_NGRAM_PROBABILITY).any(axis=0),
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    penalty: float = 0.02,
    iterations: int = 12,
    text: str = "text",
) -> DataFrame:
    """Add `languages` (with proportions, in descending order), the primary language `lang_pred` and a `score`.

    Each additional language must increase the log likelihood of an n-word text by 1 + log(n) + `penalty` * n.
    `score`, from 0 to 1, is the proportion of `lang_pred`, discounted for letters unknown to the model and for texts
    too short to classify reliably. Ties are broken by language name.

    Texts that are null or have no letters get `und`, a score of 0 and no languages, as do all texts if the model has
    no languages. All rows are preserved, including duplicates. Existing columns with these names are overwritten.
    """
    identify = partial(
        _identify_batch, model=model, penalty=penalty, iterations=iterations
    )
    return with_text_columns(documents, text, identify, _RESULT_SCHEMA)


def estimate_proportions(
    likelihoods: np.ndarray,
    word_counts: np.ndarray,
    initial_weights: np.ndarray,
    iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximisation on a batch of texts and return their proportions and log likelihoods.

    Args:
        likelihoods: One row per language and one column per word, with all texts concatenated.
        word_counts: The number of words in each text, at least 1.
        initial_weights: One row per language and one column per text. A weight initialised to 0 stays at 0.
        iterations: The number of EM iterations.
    """
    offsets = np.cumsum(word_counts) - word_counts
    proportions = (initial_weights / initial_weights.sum(axis=0)).astype(
        likelihoods.dtype
    )
    for _ in range(iterations):
        responsibilities = likelihoods * np.repeat(proportions, word_counts, axis=1)
        responsibilities /= responsibilities.sum(axis=0)
        proportions = np.add.reduceat(responsibilities, offsets, axis=1)
        proportions /= proportions.sum(axis=0)
    mixture_likelihoods = (
        likelihoods * np.repeat(proportions, word_counts, axis=1)
    ).sum(axis=0)
    return proportions, np.add.reduceat(
        np.log(mixture_likelihoods), offsets, dtype=float
    )


def select_languages(
    likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float, iterations: int
) -> np.ndarray:
    """Return proportions per language and text, using the top-k languages that maximise the penalised likelihood."""
    n_languages = len(likelihoods)
    full_proportions, upper_bound = estimate_proportions(
        likelihoods, word_counts, np.ones((n_languages, len(word_counts))), iterations
    )
    rank = np.argsort(np.argsort(-full_proportions, axis=0, kind="stable"), axis=0)
    language_penalty = 1 + np.log(word_counts) + penalty * word_counts

    best_proportions = np.zeros_like(full_proportions)
    best_scores = np.full(len(word_counts), -np.inf)
    for k in range(1, n_languages + 1):
        # No subset fits better than the full mixture, so this bound prunes most texts after the first language.
        can_improve = upper_bound - k * language_penalty > best_scores
        if not can_improve.any():
            break
        active = np.flatnonzero(can_improve)
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, word_counts), axis=1
        )
        initial_weights = (full_proportions * (rank < k))[:, active]
        proportions, scores = estimate_proportions(
            active_likelihoods,
            word_counts[active],
            initial_weights,
            iterations if k > 1 else 0,
        )
        scores -= k * language_penalty[active]
        improved = scores > best_scores[active]
        best_proportions[:, active[improved]], best_scores[active[improved]] = (
            proportions[:, improved],
            scores[improved],
        )
    return best_proportions


def _lower_letter(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else 0


def _ngram_buckets(words: Words) -> Iterator[np.ndarray]:
    """For each n-gram order, yield the hash buckets of the n-grams starting at each letter and each leading space.

    N-grams are truncated at the end of the word, so a word's n-grams do not depend on its context.
    """
    letters = np.pad(
        words.letters[single_space_mask(words.letters)], (0, _MAX_NGRAM_ORDER)
    )
    n_positions = len(letters) - _MAX_NGRAM_ORDER - 1
    hashes = np.zeros(n_positions, np.uint64)
    in_word = np.ones(n_positions, bool)
    for order in range(_MAX_NGRAM_ORDER):
        next_letters = letters[order : order + n_positions]
        if order:
            in_word &= next_letters != 0
        hashes += next_letters * in_word
        hashes *= GOLDEN_RATIO_64
        yield (hashes >> (64 - _BUCKET_BITS)).view(np.int64) + (order << _BUCKET_BITS)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(_NUM_BUCKETS, np.int64)
    )

    def flush_counts(name: str) -> pa.RecordBatch:
        bucket_counts = counts.pop(name)
        nonzero = np.flatnonzero(bucket_counts)
        return pa.record_batch(
            {
                "cell": names.index(name) * _NUM_BUCKETS + nonzero,
                "count": bucket_counts[nonzero],
            }
        )

    for batch in batches:
        for name in batch["language"].unique().to_pylist():
            for texts in chunk_texts(
                batch["text"].filter(pc.equal(batch["language"], name)).to_pylist()
            ):
                for part in split_words(texts, _lower_letter)[0].parts():
                    for buckets in _ngram_buckets(part):
                        np.add.at(counts[name], buckets, 1)
            if len(counts) > _MAX_BUFFERED_LANGUAGES:
                yield flush_counts(name)
    yield from map(flush_counts, list(counts))


def _compute_word_likelihoods(
    words: Words, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's likelihood per language, relative to its maximum, and its fraction of known letters."""
    lengths = words.ends - words.starts
    offsets = np.cumsum(lengths + 1) - lengths - 1
    buckets_by_order = list(_ngram_buckets(words))
    letter_log_probs = sum(
        model.log_probabilities.take(buckets, axis=0) for buckets in buckets_by_order
    )
    # All n-gram orders cover the same letters, so average their log probabilities.
    word_log_probs = (
        np.ascontiguousarray(np.add.reduceat(letter_log_probs, offsets).T)
        / _MAX_NGRAM_ORDER
    )
    known_ratio = (
        np.add.reduceat(
            model.is_familiar.take(buckets_by_order[0]), offsets, dtype=np.int32
        )
        - 1
    ) / lengths
    return (
        np.exp(word_log_probs - word_log_probs.max(axis=0)) + _MIN_LIKELIHOOD,
        known_ratio,
    )


def _identify_batch(
    texts: list[str], model: LanguageModel, penalty: float, iterations: int
) -> Columns:
    words, word_counts = split_words(texts, _lower_letter)
    mixtures: list[list[tuple[str, float]]] = [[] for _ in texts]
    scores = np.zeros(len(texts))
    if len(words) and model.languages:
        non_empty = np.flatnonzero(word_counts)
        word_counts = word_counts[non_empty]
        offsets = np.cumsum(word_counts) - word_counts
        likelihoods, known_ratio = map(
            np.hstack,
            zip(
                *(_compute_word_likelihoods(part, model) for part in words.parts()),
                strict=True,
            ),
        )
        proportions = select_languages(likelihoods, word_counts, penalty, iterations)

        monolingual_log_likelihoods = np.add.reduceat(
            np.log(likelihoods), offsets, axis=1, dtype=float
        )
        odds = np.exp(
            monolingual_log_likelihoods - monolingual_log_likelihoods.max(axis=0)
        )
        confidence = (odds * (proportions > 0)).sum(axis=0) / odds.sum(axis=0)
        scores[non_empty] = (
            proportions.max(axis=0)
            * confidence
            * np.add.reduceat(known_ratio, offsets)
            / word_counts
        )
        for index, text_proportions in zip(
            non_empty, proportions.T.tolist(), strict=True
        ):
            detected = [
                entry
                for entry in zip(model.languages, text_proportions, strict=True)
                if entry[1] > 0
            ]
            mixtures[index] = sorted(detected, key=lambda entry: -entry[1])
    primary_languages = [
        mixture[0][0] if mixture else UNDETERMINED for mixture in mixtures
    ]
    return {
        "lang_pred": primary_languages,
        "score": scores.clip(0, 1),
        "languages": mixtures,
    }
