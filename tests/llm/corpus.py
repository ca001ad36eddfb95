"""Helpers for building small test corpora. All texts, including toxic and corrupted ones, are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from settlebook.llm.queries import read_table

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "xa": "ka ki ko ma mi mo na ni no ta te to".split(),
    "xb": "brü schl ung ach eit pf erz ört ich".split(),
    "xc": "eau oux lé què ille vré ç oi ge".split(),
}
# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMNS = "row id key result tokens blocks lines removed text_hash draw level_0 fingerprint _salt a.b".split()


def prose(seed, words=60, language="xa"):
    """Generate deterministic random text in a synthetic language."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )


def make_arrow_documents(rows):
    """Build an Arrow table from texts (indexed from 0) or tuples starting with (doc_id, text, lang, source)."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows],
        DOCUMENT_SCHEMA,
    )


def arrow_to_df(spark, table):
    """Convert an Arrow table to a DataFrame. Two partitions cover partition boundaries while keeping tests fast."""
    return spark.createDataFrame(table).coalesce(2)


def make_documents_df(spark, rows=()):
    return arrow_to_df(spark, make_arrow_documents(rows))


def make_edge_case_rows():
    """Return rows with null, empty, blank and very long texts, a duplicate row, and a row with only its text set."""
    duplicate_row = (904, prose(904), "xa", "s1")
    return [
        (900, None, None, None),
        (901, "", "xa", "s1"),
        (902, " \t\n 12 ?!", "xa", None),
        (903, prose(903, 150_000), None, "s2"),
        duplicate_row,
        duplicate_row,
        (None, prose(905), None, None),
    ]


def with_conflicting_columns(spark, table):
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["mine"] * len(table), pa.string()))
    return arrow_to_df(spark, table)


def make_edge_case_documents_df(spark, rows=()):
    """Build a DataFrame of `rows` plus `make_edge_case_rows()`, with the `CONFLICTING_COLUMNS` appended."""
    return with_conflicting_columns(
        spark, make_arrow_documents([*rows, *make_edge_case_rows()])
    )


def conflicting_columns_preserved(rows):
    return bool(rows) and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def write_documents(output_dir, rows):
    pq.write_table(make_arrow_documents(rows), output_dir / "documents.parquet")
    return str(output_dir)


def collect_by_key(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for left, right in edges:
            if labels[left] != labels[right]:
                labels[left] = labels[right] = min(labels[left], labels[right])
                changed = True
    return labels


def make_indexed_df(spark, id_col, value_col, data_type, values):
    """Build a DataFrame with `values` in `value_col` and a zero-based index in `id_col`."""
    return arrow_to_df(
        spark,
        pa.table(
            {
                id_col: pa.array(range(len(values)), "int64"),
                value_col: pa.array(values, data_type),
            }
        ),
    )


def compute_holdout_positive_rates(spark, query, data_dir, label_col):
    """Return the fraction of held-out documents for which `query` predicts 1, grouped by `label_col`."""
    holdout_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    return dict(holdout_df.groupBy(label_col).avg("predicted").collect())
