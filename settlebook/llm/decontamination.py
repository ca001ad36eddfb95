"""Detect exact and fuzzy matches of benchmark text in a corpus, to keep test data out of the training set.

A passage is any substring of an item, at any offset, that has a minimum length. By the q-gram lemma, a passage of m
characters that occurs with at most k edits shares at least m + 1 - (k + 1) q of its q-grams with the text, all within
k + 1 neighbouring diagonals of the alignment matrix. Shared q-grams are therefore counted in a window that slides along
overlapping bands of diagonals, and item and text are aligned only around the windows that reach this bound (Rasmussen,
Stoye and Myers, "Efficient q-gram filters for finding all ε-matches over a given length", 2006). No occurrence
within the edit budget is missed. Unless the benchmark is too large to broadcast, the corpus is not shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    inline,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from settlebook.llm.batches import Columns, apply_text_udf
from settlebook.llm.columns import pack_rows, sanitize_text, unpack_rows
from settlebook.llm.words import (
    to_code_points,
    lower_alphanumeric,
    positions_in_groups,
    normalize_code_points,
    single_space_mask,
)
from settlebook.storage.scratch import materialize
from settlebook.validation import InputError

# Document separator. It is outside the Unicode range, so it never matches a character.
_TEXT_SENTINEL = 0x110000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_POSITIONS_PER_STEP = 1 << 20
_HITS_PER_STEP = 1 << 21
_SEEDS_PER_STEP = 1 << 12
_ROWS_PER_STEP = 20
# A reported span includes an extra edit only if that extends it by more than this many characters.
_EDIT_PENALTY = 4
_LEAKS_SCHEMA = "leaks array<struct<item_id: long, start: long, end: long, edits: int>>"

# An item's ID and its text as normalized by `_normalize_text`.
BenchmarkItem = tuple[int | None, str]


@dataclass(frozen=True)
class MatchConfig:
    """Fuzzy matching settings. Text is lowercased and runs of non-alphanumeric characters become one space.

    Attributes:
        error_rate: The edits allowed per character of a passage. Must be less than one per `q` characters.
        q: The length of the q-grams.
        passage_length: The minimum length of the item substrings to search for, at any offset in the item.
            A shorter item is searched for as a whole.
        min_length: The minimum item length. Shorter items would match by chance and are skipped.
    """

    error_rate: float = 0.1
    q: int = 8
    passage_length: int = 50
    min_length: int = 24

    @property
    def is_valid(self) -> bool:
        """Whether the settings guarantee that every passage shares at least one q-gram with a match."""
        return (
            1 <= self.q <= self.min_length <= self.passage_length
            and 0 <= self.error_rate * self.q < 1
        )

    @property
    def window(self) -> int:
        """The maximum passage length to search. If a longer one is within the error rate, so is one of its halves."""
        return 2 * self.passage_length - 1

    @property
    def most_edits(self) -> int:
        """The edit budget of the longest passage."""
        return int(self.edit_budget(np.array(self.window)))

    @property
    def band(self) -> int:
        """The band width in diagonals, a power of two. Bands overlap by half, so every alignment fits in one."""
        return 2 << self.most_edits.bit_length()

    def edit_budget(self, length: np.ndarray) -> np.ndarray:
        """Return the number of edits allowed in passages of the given lengths."""
        return np.minimum((self.error_rate * length).astype(int), length // self.q - 1)

    def fewest_shared(self, item_length: np.ndarray) -> np.ndarray:
        """Return the q-gram lemma's lower bound on the q-grams a match shares with items of the given lengths."""
        lengths = np.arange(self.window + 1)
        min_shared = lengths + 1 - (self.edit_budget(lengths) + 1) * self.q
        min_shared[self.passage_length :] = np.minimum.accumulate(
            min_shared[self.passage_length :]
        )
        return min_shared.take(item_length, mode="clip")


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_characters: int = 2_000_000,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row for each document span that matches an item of `benchmark` (`item_id`, `text`).

    The columns are `key`, `text_hash` (which distinguishes rows with duplicate or null keys), `item_id`, `start`
    and `end` (zero-based code point offsets) and `edits`. Overlapping matches of one item are merged, keeping the
    lowest edit count. All items that tie for a span are listed, and duplicate document rows produce duplicate
    results. Null and empty texts on either side match nothing. Other columns are ignored.

    A benchmark of up to `block_characters` is indexed in a task and broadcast. A larger one is joined to the documents
    by q-gram, which shuffles a row for each character of the corpus. Both strategies give the same result.
    """
    if not matching.is_valid:
        raise InputError(
            "matching needs 1 <= q <= min_length <= passage_length, and an error rate below 1 / q"
        )
    items = materialize(_prepare_benchmark_items(benchmark, matching), "items")
    total_chars = items.agg(F.sum(F.length("letters"))).first()[0] or 0
    texts = documents.select(
        col(key).alias("id"), xxhash64(text).alias("text_hash"), col(text).alias("text")
    )
    if total_chars <= block_characters:
        matches = _find_leaks_by_broadcast(texts, items, matching)
    else:
        matches = _find_leaks_by_join(
            texts, items, matching, blocks=total_chars // max(block_characters, 1) + 1
        )
    return materialize(
        matches.select(col("id").alias(key), "text_hash", inline("leaks")), "leaks"
    )


def summarize_leaks(
    documents: DataFrame, leaks: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add `contaminated`, `n_leaks` and `leaked_chars` columns to each document, from the output of `find_leaks`.

    Existing columns with these names are overwritten. Duplicate rows are preserved and get the same values.
    """
    totals = leaks.distinct().groupBy(xxhash64(key).alias("key_hash"), "text_hash")
    totals = totals.agg(
        F.count("*").alias("n_leaks"),
        F.sum(col("end") - col("start")).alias("leaked_chars"),
    )
    packed = pack_rows(documents, key_hash=xxhash64(key), text_hash=xxhash64(text))
    return unpack_rows(
        packed.join(totals, ["key_hash", "text_hash"], "left"),
        contaminated=col("n_leaks").isNotNull(),
        n_leaks=coalesce("n_leaks", lit(0)),
        leaked_chars=coalesce("leaked_chars", lit(0)),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows that `find_leaks` matches and return the rest unchanged. An empty benchmark drops nothing."""
    leaks = find_leaks(documents, benchmark, matching, key=key, text=text)
    contaminated_keys = leaks.select(xxhash64(key).alias("key_hash"), "text_hash")
    packed = pack_rows(documents, key_hash=xxhash64(key), text_hash=xxhash64(text))
    return unpack_rows(
        packed.join(contaminated_keys, ["key_hash", "text_hash"], "left_anti")
    )


def _prepare_benchmark_items(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the `item_id`, normalized text (`letters`) and q-gram `bound` of each item that is long enough."""

    def prepare_batch(texts: list[str]) -> Columns:
        normalized = [
            _normalize_text(text)[1:-1].tobytes().decode("utf-32-le") for text in texts
        ]
        return {
            "letters": normalized,
            "bound": matching.fewest_shared(np.fromiter(map(len, normalized), int)),
        }

    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text("text").alias("text")
    ).distinct()
    items = items.select(
        "item_id",
        apply_text_udf("text", prepare_batch, "letters string, bound long").alias(
            "item"
        ),
    )
    return items.select("item_id", "item.*").where(
        F.length("letters") >= matching.min_length
    )


def _find_leaks_by_broadcast(
    texts: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Add a `leaks` column to `texts` using a single broadcast index of all items."""
    [index] = (
        items.agg(_collect_items())
        .rdd.map(lambda row: _QGramIndex(row["items"], matching))
        .collect()
    )
    return texts.withColumn(
        "leaks",
        apply_text_udf(
            "text", partial(_find_leaks_in_batch, index=index), _LEAKS_SCHEMA
        )["leaks"],
    )


def _find_leaks_by_join(
    texts: DataFrame, items: DataFrame, matching: MatchConfig, blocks: int
) -> DataFrame:
    """Return the `texts` that reach an item's q-gram bound in some band, with their `leaks`, one row per item block.

    Texts and items are keyed by hash. A collision only adds a false candidate, which the alignment then rejects.
    """

    def explode_qgrams(column: str, encode: Callable[[str], np.ndarray]) -> Column:
        def hash_batch(batch: list[str]) -> Columns:
            return {
                "grams": [
                    _hash_qgrams(encode(text), matching.q).view(np.int32)
                    for text in batch
                ]
            }

        return posexplode(
            apply_text_udf(column, hash_batch, "grams array<int>")["grams"]
        )

    texts = texts.withColumn("document", xxhash64("id", "text_hash"))
    items = items.withColumn("item", xxhash64("item_id", "letters"))
    postings = items.select(
        "item",
        "bound",
        explode_qgrams("letters", _to_code_points).alias("offset", "gram"),
    )
    hits = texts.select(
        "document", explode_qgrams("text", _normalize_text).alias("position", "gram")
    )
    hits = hits.join(postings.hint("merge"), "gram")

    half_band = floor((col("position") - col("offset")) / (matching.band // 2))
    bands = hits.withColumn("band", explode(array(half_band - 1, half_band))).groupBy(
        "document", "item", "bound", "band"
    )
    pairs = (
        bands.count()
        .where(col("count") >= col("bound"))
        .select("document", "item")
        .distinct()
    )
    block = pmod(xxhash64("item_id"), lit(blocks)).alias("block")
    candidates = (
        pairs.join(items.hint("merge"), "item")
        .groupBy("document", block)
        .agg(_collect_items())
    )

    spark_type = StructType.fromDDL(_LEAKS_SCHEMA)["leaks"].dataType
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def align_candidates(documents: pa.Array, item_lists: pa.Array) -> pa.Array:
        results = []
        for text, item_list in zip(documents, item_lists, strict=True):
            index = _QGramIndex(
                [(item["item_id"], item["letters"]) for item in item_list.as_py()],
                matching,
            )
            results += _find_leaks_in_batch([text.as_py()], index)["leaks"]
        return pa.array(results, arrow_type)

    leaks = align_candidates.asNondeterministic()(sanitize_text("text"), "items")
    return texts.join(candidates.hint("merge"), "document").withColumn("leaks", leaks)


def _collect_items() -> Column:
    return collect_list(struct("item_id", "letters")).alias("items")


def _normalize_text(text: str) -> np.ndarray:
    """Return the normalized code points of `text`, with one leading and one trailing separator."""
    code_points = normalize_code_points(to_code_points([text])[0], lower_alphanumeric)
    return code_points[single_space_mask(code_points)]


def _to_code_points(letters: str) -> np.ndarray:
    return np.frombuffer(letters.encode("utf-32-le"), np.uint32)


def _hash_qgrams(letters: np.ndarray, q: int) -> np.ndarray:
    count = max(len(letters) - q + 1, 0)
    hashes = np.zeros(count, np.uint32)
    for shift in range(q):
        hashes += letters[shift : shift + count]
        hashes *= _HASH_MULTIPLIER
    return hashes


class _QGramIndex:
    """Inverted index of the q-grams in a block of items, by hash bucket. Collisions add hits but never lose a match.

    The items are concatenated in `self.letters`. An offset indexes that array; a position indexes the searched text.
    """

    def __init__(self, items: list[BenchmarkItem], matching: MatchConfig) -> None:
        self.matching = matching
        self.item_ids = [item_id for item_id, _ in items]
        self.letters = _to_code_points("".join(item_text for _, item_text in items))
        self.lengths = np.array([len(item_text) for _, item_text in items], int)
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.bounds = np.repeat(
            matching.fewest_shared(self.lengths).astype(np.int32), self.lengths
        )

        qgram_counts = self.lengths - matching.q + 1
        offsets = np.repeat(self.firsts, qgram_counts) + positions_in_groups(
            qgram_counts
        )
        self.bits = min(len(offsets).bit_length() + 3, 22)
        buckets = self._buckets(self.letters)[offsets]
        self.sizes = np.bincount(buckets, minlength=1 << self.bits).astype(np.int32)
        self.starts = np.cumsum(self.sizes, dtype=np.int32) - self.sizes
        self.offsets = offsets[np.argsort(buckets)]

    def search(self, letters: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield (item, start, end, edits) for each seed that extends to a match within the edit budget."""
        for hits in self._dense_hits(letters, 0):
            offsets, positions = self._seeds(letters, *hits)
            for batch_start in range(0, len(offsets), _SEEDS_PER_STEP):
                batch = slice(batch_start, batch_start + _SEEDS_PER_STEP)
                yield from self._matches(
                    letters, offsets[batch], positions[batch]
                ).T.tolist()

    def _buckets(self, letters: np.ndarray) -> np.ndarray:
        return _hash_qgrams(letters, self.matching.q) >> (32 - self.bits)

    def _dense_hits(
        self, letters: np.ndarray, base_position: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the offsets and positions of the hits in every window where a band reaches the q-gram bound.

        To limit memory use, a chunk with too many positions or hits is split in half recursively. The halves
        overlap by the longest possible match.
        """
        overlap = self.matching.window + self.matching.most_edits + self.matching.q
        can_split = len(letters) > 4 * overlap
        if len(letters) <= _POSITIONS_PER_STEP or not can_split:
            buckets = self._buckets(letters)
            hit_counts = self.sizes.take(buckets)
            if hit_counts.sum() <= _HITS_PER_STEP or not can_split:
                offsets, positions = self._count_hits(buckets, hit_counts)
                yield offsets, positions + base_position
                return
        middle = len(letters) // 2
        yield from self._dense_hits(letters[: middle + overlap], base_position)
        yield from self._dense_hits(letters[middle:], base_position + middle)

    def _count_hits(
        self, buckets: np.ndarray, hits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positions = np.flatnonzero(hits > 0)
        hits = hits[positions]
        offsets = self.offsets[
            np.repeat(self.starts[buckets[positions]], hits) + positions_in_groups(hits)
        ]
        diagonals = np.repeat(positions, hits) + len(self.letters) - offsets

        window = self.matching.window
        band = self.matching.band
        band_bits = band.bit_length() - 1
        offset_bits = (len(self.letters) + window).bit_length()
        offset_mask = (1 << offset_bits) - 1
        dense_keys, ranks = [], np.arange(len(offsets))
        for shift in (0, band // 2):
            # Pack band, offset and diagonal within the band into a single integer sort key, in that order.
            shifted = diagonals + shift
            keys = np.sort(
                (shifted & -band) << offset_bits
                | offsets << band_bits
                | shifted & (band - 1)
            )
            band_offsets = keys >> band_bits
            end_ranks = ranks + self.bounds.take(band_offsets & offset_mask) - 1
            is_window_start = (end_ranks < len(keys)) & (
                band_offsets.take(end_ranks, mode="clip") - band_offsets <= window
            )
            keys = keys[
                np.maximum.accumulate(np.where(is_window_start, end_ranks, -1)) >= ranks
            ]
            diagonal = (keys >> offset_bits & -band | keys & (band - 1)) - shift
            dense_keys.append(diagonal << offset_bits | keys >> band_bits & offset_mask)
        keys = np.sort(np.concatenate(dense_keys))
        keys = keys[np.diff(keys, prepend=-1) > 0]
        offsets = keys & offset_mask
        return offsets, (keys >> offset_bits) + offsets - len(self.letters)

    def _seeds(
        self, letters: np.ndarray, offsets: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select the alignment seeds: the first hit of each exactly matching run, then one per passage length.

        Hash collisions are filtered out, so that a match's boundaries depend only on its item and its text.
        """
        item_offsets = offsets - self.firsts[self._items_at(offsets)]
        mask = (self.letters[offsets - 1] != letters[positions - 1]) | (
            item_offsets % self.matching.passage_length == 0
        )
        for shift in range(self.matching.q):
            offsets = offsets[mask]
            positions = positions[mask]
            mask = self.letters[offsets + shift] == letters[positions + shift]
        return offsets[mask], positions[mask]

    def _items_at(self, offsets: np.ndarray) -> np.ndarray:
        return self.firsts.searchsorted(offsets, side="right") - 1

    def _matches(
        self, letters: np.ndarray, offsets: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Extend each seed left and right, and try every split of the edit budget between the two sides."""
        items = self._items_at(offsets)
        item_offsets = offsets - self.firsts[items]
        max_lengths = np.minimum(
            [item_offsets, self.lengths[items] - item_offsets], self.matching.window
        )
        min_lengths = np.minimum(self.lengths[items], self.matching.passage_length)
        (left, right), _ = self._extend(letters, offsets, positions, max_lengths)

        seeds = np.flatnonzero(left[-1] + right[-1] >= min_lengths)
        left_edits, right_edits = np.indices((len(left), len(right))).reshape(2, -1)
        lengths = left[:, seeds][left_edits] + right[:, seeds][right_edits]
        edits = (left_edits + right_edits)[:, None]
        is_valid = (lengths >= min_lengths[seeds]) & (
            edits <= self.matching.edit_budget(lengths)
        )
        is_match = is_valid.any(axis=0)
        min_edits = np.where(is_valid, edits, edits.max()).min(axis=0)[is_match]
        best_split = np.where(
            is_valid, lengths - _EDIT_PENALTY * edits, -np.inf
        ).argmax(axis=0)[is_match]

        seeds = seeds[is_match]
        best_lengths = np.stack(
            [left[left_edits[best_split], seeds], right[right_edits[best_split], seeds]]
        )
        _, (left_chars, right_chars) = self._extend(
            letters, offsets[seeds], positions[seeds], best_lengths
        )
        return np.stack(
            [
                items[seeds],
                positions[seeds] - left_chars,
                positions[seeds] + right_chars,
                min_edits,
            ]
        )

    def _extend(
        self,
        letters: np.ndarray,
        offsets: np.ndarray,
        positions: np.ndarray,
        max_lengths: np.ndarray,
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Run a banded alignment of `max_lengths` item characters left (row 0) and right (row 1) of each seed.

        For each side, return how many of those characters align with 0, 1, ... `most_edits` edits and, if all of
        them align, how many characters of the text they consume.
        """
        max_edits = self.matching.most_edits
        width = 2 * max_edits + 1
        budgets = np.arange(max_edits + 1)
        cost_dtype = np.min_scalar_type(self.matching.window + width + _ROWS_PER_STEP)
        directions = np.repeat([-1, 1], len(offsets))
        max_lengths = max_lengths.ravel()
        offsets = np.append(offsets - 1, offsets)
        positions = np.append(positions - 1, positions)
        aligned = np.zeros((max_edits + 1, len(max_lengths)), np.int32)
        consumed = np.zeros(len(max_lengths), int)

        active = np.flatnonzero(max_lengths > 0)
        costs = np.repeat(
            abs(np.arange(-max_edits, max_edits + 1)).astype(cost_dtype)[:, None],
            len(active),
            axis=1,
        )
        rows_done = 0
        while len(active):
            steps = (
                np.arange(
                    rows_done - max_edits, rows_done + _ROWS_PER_STEP + max_edits
                )[:, None]
                * directions[active]
            )
            text_chars = letters.take(positions[active] + steps, mode="clip")
            item_chars = self.letters.take(
                offsets[active] + steps[max_edits : max_edits + _ROWS_PER_STEP],
                mode="clip",
            )
            min_costs = np.empty(item_chars.shape, cost_dtype)
            remaining = max_lengths[active] - rows_done
            for row in range(_ROWS_PER_STEP):
                prev_costs = costs
                costs = costs + (text_chars[row : row + width] != item_chars[row]).view(
                    np.uint8
                )
                np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
                for insertions in (
                    1 << power for power in range(max_edits.bit_length())
                ):
                    np.minimum(
                        costs[insertions:],
                        costs[:-insertions] + insertions,
                        out=costs[insertions:],
                    )
                min_costs[row] = costs.min(axis=0)
                finished = np.flatnonzero(remaining == row + 1)
                consumed[active[finished]] = (
                    rows_done + row + 1 + costs[:, finished].argmin(axis=0) - max_edits
                )
            aligned[:, active] += (
                min_costs <= budgets.astype(cost_dtype)[:, None, None]
            ).sum(axis=1, dtype=cost_dtype)
            still_active = (min_costs[-1] <= max_edits) & (remaining > _ROWS_PER_STEP)
            active = active[still_active]
            costs = costs.compress(still_active, axis=1)
            rows_done = rows_done + _ROWS_PER_STEP
        return np.hsplit(np.minimum(aligned, max_lengths), 2), np.hsplit(consumed, 2)


def _find_leaks_in_batch(texts: list[str], index: _QGramIndex) -> Columns:
    # The gap exceeds the combined edit budget of both sides of a seed, so a match cannot span two texts.
    gap = 2 * index.matching.most_edits + 1
    code_points, text_starts = to_code_points(texts, gap)
    normalized = normalize_code_points(code_points, lower_alphanumeric)
    normalized[
        np.append(text_starts, len(code_points))[:, None] - np.arange(1, gap + 1)
    ] = _TEXT_SENTINEL
    source_positions = np.flatnonzero(single_space_mask(normalized))

    matches: list[dict[int | None, list]] = [{} for _ in texts]
    for item, start, end, edits in index.search(normalized[source_positions]):
        matched = source_positions[max(start, 0) : end]
        matched = matched[normalized[matched] != _TEXT_SENTINEL]
        text_idx = text_starts.searchsorted(matched[0], side="right") - 1
        first, last = (matched[[0, -1]] - text_starts[text_idx]).tolist()
        matches[text_idx].setdefault(index.item_ids[item], []).append(
            (first, last + 1, edits)
        )
    return {
        "leaks": [
            [
                (item, *span)
                for item, spans in by_item.items()
                for span in _merge_spans(spans)
            ]
            for by_item in matches
        ]
    }


def _merge_spans(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    merged: list[tuple[int, int, int]] = []
    for start, end, edits in sorted(spans):
        if merged and start <= merged[-1][1]:
            start, prev_end, prev_edits = merged.pop()
            end = max(end, prev_end)
            edits = min(edits, prev_edits)
        merged.append((start, end, edits))
    return merged
