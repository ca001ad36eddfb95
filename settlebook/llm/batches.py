"""Helpers for running NumPy code on batches of bounded size and returning the results as columns."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from settlebook.llm.columns import pack_rows, sanitize_text, unpack_rows

Columns = Mapping[str, Any]

# Sized so that arrays with one element per character fit in the CPU cache.
_CHARACTERS_PER_CHUNK = 1 << 19
_BYTES_PER_CALL = 16 << 20


def chunk_texts(texts: Iterable[str]) -> Iterator[list[str]]:
    """Yield `texts` in order, in chunks of about half a million characters. Individual texts are never split."""
    chunk, num_chars = [], 0
    for text in texts:
        chunk.append(text)
        num_chars += len(text) + 1
        if num_chars >= _CHARACTERS_PER_CHUNK:
            yield chunk
            chunk, num_chars = [], 0
    if chunk:
        yield chunk


def apply_text_udf(
    text: str, func: Callable[[list[str]], Columns], schema: str
) -> Column:
    """Apply `func` to chunks of the `text` column in an Arrow UDF, returning a struct that matches `schema`."""
    spark_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_type)

    @arrow_udf(spark_type)
    def apply(texts: pa.Array) -> pa.Array:
        results = [
            pa.RecordBatch.from_pydict(func(chunk), arrow_schema)
            for chunk in chunk_texts(texts.to_pylist())
        ]
        return pa.chunked_array(
            [batch.to_struct_array() for batch in results], pa.struct(arrow_schema)
        ).combine_chunks()

    # Mark as nondeterministic so the optimizer does not inline the UDF into a downstream filter and run it twice.
    return apply.asNondeterministic()(sanitize_text(text))


def with_text_columns(
    rows: DataFrame, text: str, func: Callable[[list[str]], Columns], schema: str
) -> DataFrame:
    """Add the fields from `apply_text_udf` as columns. No shuffle is needed, and only the text leaves the JVM."""
    packed_df = pack_rows(rows, result=apply_text_udf(text, func, schema))
    return unpack_rows(
        packed_df,
        **{
            name: col("result")[name]
            for name in packed_df.schema["result"].dataType.names
        }
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` like `groupBy(keys).applyInArrow`, but batch small groups to amortize the per-call overhead.

    `func` receives a table of complete groups and the group ID of each row. Keys must be non-null integers, and
    the caller must ensure that no single group is large.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, keys):
            yield pa.RecordBatch.from_pydict(
                func(table, _assign_group_ids(table, keys)), arrow_schema
            )

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(apply, schema)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    num_bytes = 0
    for batch in batches:
        buffer.append(batch)
        num_bytes += batch.nbytes
        if num_bytes >= _BYTES_PER_CALL:
            table = pa.Table.from_batches(buffer)
            last_group_start = int(_assign_group_ids(table, keys).argmax())
            if last_group_start:
                yield table.slice(0, last_group_start)
            buffer, num_bytes = table.slice(last_group_start).to_batches(), 0
    if any(len(batch) for batch in buffer):
        yield pa.Table.from_batches(buffer)


def _assign_group_ids(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.any([np.diff(table[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.concatenate([[0], np.cumsum(key_changed)])
