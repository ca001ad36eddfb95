"""Document scoring with a stupid-backoff n-gram model built from the same corpus.

A word's score is count(context word) / count(context) for the longest context in which it was seen, multiplied by a
fixed factor for each context word dropped (Brants et al., "Large language models in machine translation", EMNLP
2007). Counts are leave-one-out: a document's own n-grams are excluded, as otherwise all of them would count as seen.

The model is never collected on a single node. The plan has three relational steps:

1. explode each block of documents into its distinct n-grams and their per-block counts;
2. partition the n-grams by hash, aggregate each partition into a shard of the count table, and join the totals back;
3. shuffle the joined counts back to their source blocks, and sum the word scores per document.

A frequent n-gram is therefore shuffled only once per block. All n-grams sent from one block to one partition are
packed into a single row of compressed columns, since one row per n-gram would use several times the corpus size on
disk. With millions of blocks and partitions these rows would be nearly empty, so step 2 becomes a multi-level
aggregation: groups of blocks are pre-aggregated over wide hash ranges, and only the partial sums are repartitioned
into narrower ranges.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    floor,
    lit,
    octet_length,
    pmod,
    try_divide,
    xxhash64,
)

from settlebook.distributed.sizing import get_shuffle_partitions
from settlebook.llm.batches import Columns, chunk_texts, apply_text_udf
from settlebook.llm.words import ngram_hashes, split_words
from settlebook.validation import InputError

_BYTES_PER_ROW = 16
_NGRAMS_SCHEMA = "sender int, partition int, hash_gaps binary, counts binary"
_JOINED_SCHEMA = "sender int, partition int, counts binary"
_SCORES_SCHEMA = "n_words long, n_backoffs long, log_score double"


def score_documents(
    documents: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 8 << 20,
    max_fanout: int = 4096,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score each document against the n-gram counts of all other documents.

    Words are lowercased runs of letters and digits, and n-grams are identified by a 64-bit hash. Words at the start
    of a text use the available context without penalty. A word that appears in no other document backs off once
    more, to 1 / (1 + the total word count of the other documents).

    Returns one row per input row: `key`, `n_words`, `n_backoffs` (the number of words not seen with their full
    context), `log_score` (the sum of the natural logarithms of the word scores) and `perplexity`. A text that is null
    or has no words gets a word count of 0, a log score of 0 and a null perplexity. Duplicate rows and rows with a null
    key are treated as separate documents, so duplicates raise each other's scores. Other columns are ignored.

    `block_bytes` is the target amount of text per task, and `max_fanout` is the maximum number of partitions that a
    task sends n-grams to. Both affect the execution plan but not the result.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise InputError(
            "the order must be at least 1, and the backoff factor above 0 and at most 1"
        )
    texts = documents.select(col(key).alias("id"), col(text).alias("text"))
    total_bytes = (
        texts.agg(
            F.sum(coalesce(octet_length("text"), lit(0)) + _BYTES_PER_ROW)
        ).first()[0]
        or 1
    )
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    levels = max(math.ceil(math.log(num_blocks, max_fanout)), 1)
    fanout = math.ceil(num_blocks ** (1 / levels))
    group_by = partial(
        _group_by_task,
        tasks=max(fanout**levels, get_shuffle_partitions(documents.sparkSession)),
    )

    compressed_text = apply_text_udf("text", _compress_texts, "text binary")["text"]
    block_id = pmod(xxhash64("id", "text"), lit(num_blocks))
    # Both consumers of `blocks` reuse the same shuffle output.
    blocks = group_by(
        texts.select("id", block_id.alias("group"), compressed_text.alias("text")),
        col("group"),
    )
    ngrams = blocks.applyInArrow(
        lambda rows: _explode_ngrams(rows, order, fanout), _NGRAMS_SCHEMA
    )
    joined = group_by(
        _with_corpus_counts(ngrams, group_by, fanout, levels), col("sender")
    )
    schema = f"id {texts.dtypes[0][1]}, {_SCORES_SCHEMA}"
    scores = blocks.cogroup(joined).applyInArrow(
        lambda rows, totals: _score_block(rows, totals, order, backoff), schema
    )
    perplexity = exp(-try_divide("log_score", "n_words"))
    return scores.select(
        col("id").alias(key),
        "n_words",
        "n_backoffs",
        "log_score",
        perplexity.alias("perplexity"),
    )


def _group_by_task(rows: DataFrame, number: Column, tasks: int) -> GroupedData:
    """Group by an ID below `tasks`, with one task per group. Hash partitioning would give some tasks several groups."""
    return (
        rows.withColumn("group", number.cast("int"))
        .repartitionById(tasks, "group")
        .groupBy("group")
    )


def _with_corpus_counts(
    ngrams: DataFrame,
    group_by: Callable[[DataFrame, Column], GroupedData],
    fanout: int,
    levels: int,
    level: int = 1,
) -> DataFrame:
    """Replace the counts in each row of `ngrams` with corpus-wide counts."""
    num_partitions = fanout**level
    sender = col("sender")
    partition = col("partition")
    shards = group_by(ngrams, floor(sender / fanout) * num_partitions + partition)
    if level == levels:
        return shards.applyInArrow(lambda rows: _join_counts(rows), _JOINED_SCHEMA)
    partial_sums = shards.applyInArrow(
        lambda rows: _combine_and_repartition(rows, fanout, num_partitions * fanout),
        _NGRAMS_SCHEMA,
    )
    corpus_counts = _with_corpus_counts(
        partial_sums, group_by, fanout, levels, level + 1
    )
    counts_by_shard = group_by(
        corpus_counts, sender * num_partitions + floor(partition / fanout)
    )
    return shards.cogroup(counts_by_shard).applyInArrow(_join_counts, _JOINED_SCHEMA)


def _explode_ngrams(block: pa.Table, order: int, num_partitions: int) -> pa.Table:
    return _partition_by_hash_range(
        block["group"][0].as_py(),
        *_count_distinct_ngrams(*_hash_tokens(block), order),
        num_partitions,
    )


def _combine_and_repartition(
    ngrams: pa.Table, fanout: int, num_partitions: int
) -> pa.Table:
    hashes, counts, _ = _build_count_table(ngrams)
    return _partition_by_hash_range(
        ngrams["sender"][0].as_py() // fanout, hashes, counts, num_partitions
    )


def _partition_by_hash_range(
    sender: int, hashes: np.ndarray, counts: np.ndarray, num_partitions: int
) -> pa.Table:
    """Range-partition sorted n-gram hashes and their counts, returning one row per non-empty partition."""
    partition_ids, starts = np.unique(
        (hashes >> 32) * np.uint64(num_partitions) >> 32, return_index=True
    )
    slices = [slice(*bounds) for bounds in pairwise([*starts, len(hashes)])]
    return pa.table(
        {
            "sender": np.full(len(partition_ids), sender, np.int32),
            "partition": partition_ids.astype(np.int32),
            "hash_gaps": [
                _compress_integers(np.diff(hashes[part], prepend=np.uint64(0)))
                for part in slices
            ],
            "counts": [_compress_integers(counts[part]) for part in slices],
        }
    )


def _build_count_table(
    ngrams: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct hashes, their summed counts, and each input row's indices into those arrays."""
    row_hashes = [
        np.cumsum(_decompress_integers(deltas)) for deltas in ngrams["hash_gaps"]
    ]
    hashes, inverse = np.unique(np.concatenate(row_hashes), return_inverse=True)
    counts = np.bincount(
        inverse,
        weights=np.concatenate(
            [_decompress_integers(counts) for counts in ngrams["counts"]]
        ),
    )
    return (
        hashes,
        counts,
        np.split(inverse, np.cumsum([len(part) for part in row_hashes])[:-1]),
    )


def _join_counts(ngrams: pa.Table, totals: pa.Table | None = None) -> pa.Table:
    """Join the rows to their aggregated counts, or to `totals` from the next aggregation level if provided."""
    _, counts, indices_by_row = _build_count_table(ngrams)
    counts = counts if totals is None else _concat_sorted_counts(totals)
    joined_counts = pa.array(
        [_compress_integers(counts[indices]) for indices in indices_by_row]
    )
    return ngrams.select(["sender", "partition"]).append_column("counts", joined_counts)


def _concat_sorted_counts(totals: pa.Table) -> np.ndarray:
    """Concatenate the counts for one sender in partition order, which aligns them with its sorted hashes."""
    return np.concatenate(
        [
            _decompress_integers(counts)
            for counts in totals.sort_by("partition")["counts"]
        ]
    ).view(np.int64)


def _score_block(
    block: pa.Table, joined_counts: pa.Table, order: int, backoff: float
) -> pa.Table:
    tokens, doc_lengths = _hash_tokens(block)
    hashes = _count_distinct_ngrams(tokens, doc_lengths, order)[0]
    totals = _concat_sorted_counts(joined_counts)

    doc_index = np.repeat(np.arange(len(doc_lengths)), doc_lengths)
    context_counts = (totals[0] - doc_lengths)[doc_index]
    scores = -np.log1p(context_counts)
    backed_off = np.zeros(len(tokens), bool)
    for has_context, ngrams in ngram_hashes(tokens, doc_lengths, order):
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        other_doc_counts = np.zeros(len(tokens), np.int64)
        other_doc_counts[has_context] = totals[hashes.searchsorted(unique_ngrams)][
            inverse
        ] - _count_occurrences(doc_index[has_context] << 32 | inverse)
        is_seen = other_doc_counts > 0
        scores[has_context] += math.log(backoff)
        scores[is_seen] = np.log(other_doc_counts[is_seen] / context_counts[is_seen])
        backed_off |= has_context & ~is_seen
        context_counts = np.roll(other_doc_counts, 1)

    return pa.table(
        {
            "id": block["id"],
            "n_words": doc_lengths,
            "n_backoffs": np.bincount(
                doc_index[backed_off], minlength=len(doc_lengths)
            ),
            "log_score": np.bincount(
                doc_index, weights=scores, minlength=len(doc_lengths)
            ).astype(float),
        }
    )


def _hash_tokens(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word in the block and the word count of each document."""
    decompress = zstandard.ZstdDecompressor().decompress
    texts = (decompress(text.as_py()).decode() for text in block["text"])
    hashes, doc_lengths = zip(
        *(
            (words.hashes(), lengths)
            for words, lengths in map(split_words, chunk_texts(texts))
        ),
        strict=True,
    )
    return np.concatenate(hashes), np.concatenate(doc_lengths)


def _count_distinct_ngrams(
    tokens: np.ndarray, doc_lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted n-gram hashes and their counts. Index 0 is the empty n-gram, which holds the total word count."""
    ngrams = np.concatenate(
        [
            np.zeros(1, np.uint64),
            *(hashes for _, hashes in ngram_hashes(tokens, doc_lengths, order)),
        ]
    )
    hashes, counts = np.unique(ngrams, return_counts=True)
    counts[0] = len(tokens)
    return hashes, counts


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _compress_texts(texts: list[str]) -> Columns:
    compress = zstandard.ZstdCompressor().compress
    return {"text": [compress(text.encode()) for text in texts]}


def _compress_integers(values: np.ndarray) -> bytes:
    """Compress integers after splitting them into byte planes, since the high-order bytes are mostly zero."""
    return zstandard.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_integers(compressed: pa.BinaryScalar) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(compressed.as_py()), np.uint8
    ).reshape(8, -1)
    return byte_planes.T.copy().view("<u8").ravel()
