"""Vectorized tokenization and word hashing for batches of text, using NumPy."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Maps a character to its normalized code point, or to 0 if it is a word separator.
CharNormalizer = Callable[[str], int]

# SplitMix64 generator constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_WORDS_PER_CHUNK = 1 << 15


def lower_alphanumeric(character: str) -> int:
    """Return the lowercase code point of a letter, combining mark or number, or 0 for any other character."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


def to_code_points(
    texts: Sequence[str], pad_width: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return one code point array with `pad_width` newlines around each text, and each text's start offset."""
    padding = "\n" * pad_width
    code_points = np.frombuffer(
        padding.join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return code_points, np.cumsum(lengths + pad_width) - lengths


def normalize_code_points(
    code_points: np.ndarray, spelling: CharNormalizer
) -> np.ndarray:
    """Apply the `spelling` normalizer to every code point, calling it once per distinct value."""
    counts = np.bincount(code_points)
    distinct_codes = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), np.uint32)
    lookup_table[distinct_codes] = [spelling(chr(code)) for code in distinct_codes]
    return lookup_table.take(code_points)


def single_space_mask(code_points: np.ndarray) -> np.ndarray:
    """Return a boolean mask that collapses each run of separators to its first element."""
    mask = code_points != 0
    mask[1:] |= code_points[:-1] != 0
    mask[:1] = True
    return mask


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def positions_in_groups(group_sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within consecutive groups, e.g. sizes [2, 3] give [0, 1, 0, 1, 2]."""
    return np.arange(group_sizes.sum()) - np.repeat(
        np.cumsum(group_sizes) - group_sizes, group_sizes
    )


def ngram_hashes(
    tokens: np.ndarray, token_counts: np.ndarray, max_order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to `max_order`, yield a mask of the tokens that end a complete n-gram, and those n-grams' hashes.

    `tokens` holds the 64-bit token codes of consecutive texts, and `token_counts` the number of tokens per text.
    """
    positions = positions_in_groups(token_counts)
    hashes = np.ones(len(tokens), np.uint64)
    for context_length in range(max_order):
        hashes = mix_hash64(np.roll(hashes, 1) * GOLDEN_RATIO_64 + tokens)
        is_complete = positions >= context_length
        yield is_complete, hashes[is_complete]


@dataclass(frozen=True)
class Words:
    """Word spans over `letters`, an array of normalized code points that begins and ends with a separator."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, code_points: np.ndarray) -> "Words":
        """Tokenize normalized code points, treating each run of nonzero values as a word."""
        in_word = code_points != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        return cls(code_points, boundaries[::2], boundaries[1::2])

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, number: int) -> str:
        return (
            self.letters[self.starts[number] : self.ends[number]]
            .tobytes()
            .decode("utf-32-le")
        )

    def per_text(self, text_starts: np.ndarray) -> np.ndarray:
        """Return the word count of each text, given the texts' start offsets."""
        return np.diff(np.searchsorted(self.starts, text_starts), append=len(self))

    def parts(self) -> Iterator["Words"]:
        """Yield the words in bounded chunks to limit memory use on very long texts."""
        for chunk_start in range(0, len(self), _WORDS_PER_CHUNK):
            starts, ends = (
                bounds[chunk_start : chunk_start + _WORDS_PER_CHUNK]
                for bounds in (self.starts, self.ends)
            )
            offset = starts[0] - 1
            yield Words(
                self.letters[offset : ends[-1] + 1], starts - offset, ends - offset
            )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return np.concatenate(
            [np.empty(0, np.uint64), *map(_polynomial_hashes, self.parts())]
        )


def split_words(
    texts: Sequence[str], spelling: CharNormalizer = lower_alphanumeric
) -> tuple[Words, np.ndarray]:
    """Tokenize `texts`, returning all words in order and the word count of each text."""
    code_points, text_starts = to_code_points(texts)
    words = Words.of(normalize_code_points(code_points, spelling))
    return words, words.per_text(text_starts)


def _polynomial_hashes(words: Words) -> np.ndarray:
    """Compute each word's polynomial hash from prefix sums, dividing by its first power to remove the offset."""
    powers = np.cumprod(np.full(len(words.letters), _SPLITMIX_MULTIPLIERS[0]))
    prefix_sums = np.cumsum(words.letters * powers)
    last_power_inverse = np.uint64(pow(int(powers[-1]), -1, 1 << 64))
    return mix_hash64(
        (prefix_sums[words.ends - 1] - prefix_sums[words.starts - 1])
        * powers[::-1][words.starts]
        * last_power_inverse
    )
