"""Context-aware toxicity scoring with fuzzy lexicon matching.

`LexiconAutomaton` matches words against the lexicon. The context window around each hit splits its weight between
abuse ("you idiot") and quotation (he was called an "idiot"). A small logistic regression converts a document's abuse
and quotation totals to a probability. Both the lexicon and the regression are learned from labelled documents.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from settlebook.llm.batches import Columns, chunk_texts, with_text_columns
from settlebook.llm.levenshtein import SUFFIX_WILDCARD, LexiconAutomaton
from settlebook.llm.training import (
    SampleBounds,
    fit_logistic,
    collect_labelled_sample,
    sigmoid,
)
from settlebook.llm.words import (
    Words,
    to_code_points,
    lower_alphanumeric,
    ngram_hashes,
    normalize_code_points,
)

# Common English insults that seed the lexicon before training.
SEED_TERMS = tuple(
    "asshole bastard bitch cretin dumbass idiot imbecile jerk loser moron scumbag stupid".split()
)
# Second-person and reported-speech cues in English, French, German and Spanish.
_SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself tu toi vous du dich dein deine eres usted vosotros".split()
)
_REPORTING_WORDS = frozenset(
    """called calling quote quoted reported said says term word wrote
    cité dit écrit mot traité nannte sagte schrieb wort zitiert citó dijo escribió llamó palabra""".split()
)
# Leetspeak substitutions. Symbols are replaced only between two letters.
_LEETSPEAK_DIGITS = str.maketrans("013457", "oieast")
_LEETSPEAK_SYMBOLS = {"@": "a", "$": "s", "!": "i", "*": "_"}
_OPEN_QUOTE = re.compile(
    r"""(?:[“„«]|(?<!\w)["'‘](?=\w))(?:[^"“”„«»'‘’\n]|(?<=\w)['’](?=\w))*\Z"""
)
_CLOSE_QUOTE = re.compile(r"""[^"“”„«»\n]*?(?:[”“»]|["'’](?!\w))""")

_WINDOW_WORDS = 4
_QUOTE_WINDOW_CHARS = 160
# Log odds that a hit is abusive: the baseline, followed by the adjustment for each context cue.
_PLAIN = 2.5
_ADDRESSED = 1.5
_QUOTED = -5.0
_REPORTED = -3.0
_WEIGHT_PER_EDIT = 0.8

_STEM_LENGTHS = range(4, 11)
_MAX_TERM_LENGTH = 40
_MIN_PRECISION = 0.7
_MIN_LOG_LIKELIHOOD_RATIO = 10.0
_COPY_SHINGLE, _COPY_SKETCH = 5, 4
# Added to the word count when computing rates, so that one ambiguous hit cannot dominate a short text's score.
_RATE_SMOOTHING = 50
# Priors for the intercept and the weights of abuse, abuse per hundred words, and quotation.
_PRIOR_COEFFICIENTS = (-4.0, 2.5, 3.0, 0.0)
_RESULT_SCHEMA = (
    "score double, abuse double, quotation double, "
    "hits array<struct<start: long, end: long, term: string, edits: int, weight: double, abusive: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and the logistic regression that converts its hits to a probability.

    Attributes:
        terms: The weight, from 0 to 1, of each lower-case word, or stem ending in `*`.
        misspelt: Per-term confidence in fuzzy matches, from 0 to 1; defaults to 1 for unlisted terms.
        innocent: Allowlist of benign words that would otherwise fuzzy-match a term, such as "closer".
        coefficients: The logistic regression coefficients.
    """

    terms: Mapping[str, float]
    misspelt: Mapping[str, float]
    innocent: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS

    def weight(self, term: str, edits: int) -> float:
        """Return the weight of a word at edit distance `edits` from `term`."""
        return self.terms[term] * (
            self.misspelt.get(term, 1.0) * _WEIGHT_PER_EDIT**edits if edits else 1.0
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    seed_terms: Sequence[str] = SEED_TERMS,
    max_terms: int = 1_000,
    bounds: SampleBounds = SampleBounds(),
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train a model on a labelled sample within `bounds`; `label` is 1 for toxic texts and 0 for clean ones.

    The lexicon is `seed_terms` plus the `max_terms` words and stems most strongly associated with toxic texts.
    Near-duplicates are removed first; otherwise every word of a heavily duplicated toxic text would qualify. Without
    labels, the model uses the seed terms with default weights.
    """
    texts, is_toxic = collect_labelled_sample(
        documents, labels, label, bounds, key, text
    )
    unique_indices = list(_deduplicate_text_indices(texts, is_toxic))
    texts, is_toxic = [texts[i] for i in unique_indices], is_toxic[unique_indices]

    toxic_counts, clean_counts = (
        _count_document_frequencies([texts[i] for i in np.flatnonzero(mask)])
        for mask in (is_toxic, ~is_toxic)
    )
    terms = {
        term: (toxic_counts[term] + 1) / (toxic_counts[term] + clean_counts[term] + 1)
        for term in seed_terms
    }
    terms.update(_select_discriminative_terms(toxic_counts, clean_counts, max_terms))
    automaton = LexiconAutomaton(list(terms))

    # A term with many known false positives probably has unseen ones too, so downweight its fuzzy matches.
    allowlist, false_positives = set(), Counter()
    vocabulary = _read(
        [
            " ".join(
                word
                for word in clean_counts
                if clean_counts[word] >= toxic_counts[word]
            )
        ]
    )[0]
    for word_index, matches in automaton.find(vocabulary):
        if fuzzy_matches := [term for term, edits in matches if edits]:
            allowlist.add(vocabulary[word_index])
            false_positives.update(fuzzy_matches)
    model = ToxicityModel(
        terms,
        {term: 3 / (3 + count) for term, count in false_positives.items()},
        frozenset(allowlist),
    )

    prior = np.array(_PRIOR_COEFFICIENTS)
    feature_batches = [
        np.empty((0, len(prior))),
        *(
            _score_batch(chunk, model, automaton)["evidence"]
            for chunk in chunk_texts(texts)
        ),
    ]
    return replace(
        model,
        coefficients=tuple(
            fit_logistic(np.vstack(feature_batches), is_toxic, prior, stiffness=2.0)
        ),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add `score`, the probability that the full text is toxic, and the lexicon hits that explain it.

    `hits` lists the matched words: zero-based `start` and `end` offsets in code points, the `term`, the edit distance
    `edits`, the `weight`, and how `abusive` the context is, from 0 to 1. Ties between equally weighted terms are
    broken alphabetically. `abuse` and `quotation` split the total weight according to that context.

    A null or empty text scores the same as any other text without hits. All rows are preserved, including
    duplicates; existing columns with the same names are overwritten.
    """
    score_fn = partial(
        _score_batch, model=model, automaton=LexiconAutomaton(list(model.terms))
    )
    return with_text_columns(documents, text, score_fn, _RESULT_SCHEMA)


def _score_batch(
    texts: list[str], model: ToxicityModel, automaton: LexiconAutomaton
) -> Columns:
    words, text_starts = _read(texts)
    word_counts = words.per_text(text_starts)
    text_ends = np.cumsum(word_counts)
    hits: list[list[tuple]] = [[] for _ in texts]
    abuse, quotation = np.zeros((2, len(texts)))
    for word_index, matches in automaton.find(words):
        if words[word_index] in model.innocent:
            matches = [(term, edits) for term, edits in matches if not edits]
        if matches:
            term, edits = max(matches, key=lambda match: model.weight(*match))
            text_index = text_ends.searchsorted(word_index, side="right")
            start, end = (
                int(offsets[word_index] - text_starts[text_index])
                for offsets in (words.starts, words.ends)
            )
            window_start = max(
                word_index - _WINDOW_WORDS,
                text_ends[text_index] - word_counts[text_index],
            )
            window = {
                words[i]
                for i in range(
                    window_start,
                    min(word_index + _WINDOW_WORDS + 1, text_ends[text_index]),
                )
            }
            weight = model.weight(term, edits)
            abuse_prob = _score_abuse(window, _is_quoted(texts[text_index], start, end))
            hits[text_index].append((start, end, term, edits, weight, abuse_prob))
            abuse[text_index] += weight * abuse_prob
            quotation[text_index] += weight * (1 - abuse_prob)

    abuse_rate = 100 * abuse / (word_counts + _RATE_SMOOTHING)
    features = np.column_stack(
        [np.ones(len(texts)), *np.log1p([abuse, abuse_rate, quotation])]
    )
    score = sigmoid((features * model.coefficients).sum(axis=1))
    return {
        "score": score,
        "abuse": abuse,
        "quotation": quotation,
        "hits": hits,
        "evidence": features,
    }


def _score_abuse(window: set[str], is_quoted: bool) -> float:
    log_odds = _PLAIN + _QUOTED * is_quoted
    log_odds += _ADDRESSED * bool(window & _SECOND_PERSON_WORDS) + _REPORTED * bool(
        window & _REPORTING_WORDS
    )
    return 1 / (1 + math.exp(-log_odds))


def _is_quoted(text: str, start: int, end: int) -> bool:
    """Return whether the word is enclosed by nearby quotation marks on the same line."""
    closing_quote = _CLOSE_QUOTE.match(text, end, end + _QUOTE_WINDOW_CHARS)
    return bool(
        closing_quote
        and _OPEN_QUOTE.search(text, max(start - _QUOTE_WINDOW_CHARS, 0), start + 1)
    )


def _normalize_leetspeak(character: str) -> int:
    return lower_alphanumeric(character.translate(_LEETSPEAK_DIGITS))


def _read(texts: Sequence[str]) -> tuple[Words, np.ndarray]:
    """Return the lower-case words of `texts`, with leetspeak such as "1d!ot" decoded, and each text's start offset."""
    code_points, text_starts = to_code_points(texts)
    letters = normalize_code_points(code_points, _normalize_leetspeak)
    for symbol, letter in _LEETSPEAK_SYMBOLS.items():
        positions = np.flatnonzero(code_points == ord(symbol))
        letters[
            positions[(letters[positions - 1] != 0) & (letters[positions + 1] != 0)]
        ] = ord(letter)
    return Words.of(letters), text_starts


def _deduplicate_text_indices(
    texts: Sequence[str], is_toxic: np.ndarray
) -> Iterator[int]:
    """Yield the indices of texts whose bottom-k MinHash sketch shares no hash with an earlier text of the same class."""
    seen_by_class: tuple[set[int], set[int]] = (set(), set())
    for i, text in enumerate(texts):
        tokens = _read([text])[0].hashes()
        *_, (_, shingles) = ngram_hashes(tokens, np.array([len(tokens)]), _COPY_SHINGLE)
        sketch = np.sort(shingles)[:_COPY_SKETCH].tolist()
        seen_hashes = seen_by_class[int(is_toxic[i])]
        if seen_hashes.isdisjoint(sketch):
            yield i
        seen_hashes.update(sketch)


def _count_document_frequencies(texts: Sequence[str]) -> Counter:
    counts: Counter = Counter()
    for text in texts:
        normalized = _read([text])[0].letters.tobytes().decode("utf-32-le")
        counts.update(set(normalized.split("\0")) - {""})
    return counts


def _select_discriminative_terms(
    toxic_counts: Counter, clean_counts: Counter, max_terms: int
) -> dict[str, float]:
    """Return the words and stems significantly overrepresented in toxic texts, with their smoothed precision."""
    if not toxic_counts or not clean_counts:
        return {}
    base_rate = toxic_counts.total() / (toxic_counts.total() + clean_counts.total())
    toxic_term_counts = Counter(toxic_counts)
    clean_term_counts = Counter(clean_counts)
    for word, count in toxic_counts.items():
        toxic_term_counts.update(dict.fromkeys(_get_stems(word), count))
    for word, count in clean_counts.items():
        clean_term_counts.update(
            {stem: count for stem in _get_stems(word) if stem in toxic_term_counts}
        )

    llr = {}
    for term, true_positives in toxic_term_counts.items():
        false_positives = clean_term_counts[term]
        precision = true_positives / (true_positives + false_positives)
        if (
            precision >= max(_MIN_PRECISION, (1 + base_rate) / 2)
            and len(term) <= _MAX_TERM_LENGTH
        ):
            clean_llr = (
                false_positives * math.log((1 - precision) / (1 - base_rate))
                if false_positives
                else 0.0
            )
            llr[term] = true_positives * math.log(precision / base_rate) + clean_llr

    # Keep a stem only if its log-likelihood ratio exceeds that of every term it covers; it then replaces longer stems.
    redundant_stems = {
        stem
        for term in llr
        for stem in _get_stems(term)
        if llr.get(stem, math.inf) <= llr[term]
    }
    selected = {
        term for term in llr if llr[term] >= _MIN_LOG_LIKELIHOOD_RATIO
    } - redundant_stems
    selected -= {
        term
        for term in selected
        if term.endswith(SUFFIX_WILDCARD) and not selected.isdisjoint(_get_stems(term))
    }
    top_terms = sorted(selected, key=lambda term: (-llr[term], term))[:max_terms]
    return {
        term: toxic_term_counts[term]
        / (toxic_term_counts[term] + clean_term_counts[term] + 1)
        for term in top_terms
    }


def _get_stems(term: str) -> list[str]:
    """Return the wildcard stems that match everything `term` matches, excluding `term` itself."""
    max_length = len(term) - 2 if term.endswith(SUFFIX_WILDCARD) else len(term)
    return [
        term[:length] + SUFFIX_WILDCARD
        for length in _STEM_LENGTHS
        if length <= max_length
    ]
