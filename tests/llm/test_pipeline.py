"""Test the corpus pipeline stage by stage on a synthetic corpus containing rows for each stage to filter out."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from settlebook.storage.scratch import materialize
from tests.llm import corpus
from tests.llm.corpus import make_edge_case_documents_df, prose

QUESTION = prose(500, 40)
NOTICE = prose(501, 8)


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [0], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return corpus.write_documents(tmp_path, [])


def test_each_stage_removes_only_expected_rows(spark, data_dir):
    valid_rows = [
        (i, f"{prose(i, 80, lang)}\n{NOTICE}", lang, f"s{i % 5}")
        for i, lang in enumerate(["xa", "xb"] * 30)
    ]
    invalid_rows = [
        (100, "совсем другой язык", None, "s0"),
        (101, NOTICE, "xa", "s0"),
        (102, prose(0, 80).upper(), "xa", "s1"),
        (103, f"{prose(103)} {QUESTION}", "xa", "s2"),
    ]
    docs_df = make_edge_case_documents_df(spark, valid_rows + invalid_rows)
    input_dtypes = docs_df.dtypes
    current_rows = corpus.collect_by_key(docs_df)
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        output_rows = corpus.collect_by_key(docs_df)
        assert docs_df.dtypes == input_dtypes
        removed_ids[name], current_rows = (
            current_rows.keys() - output_rows.keys(),
            output_rows,
        )

    assert list(removed_ids.values()) == [{100, 900, 901, 902}, {101}, {102}, {103}]
    assert (current_rows[1].text, current_rows[1].n_chars) == (
        prose(1, 80, "xb"),
        len(prose(1, 80, "xb")),
    )
    assert current_rows[903].lang == "xa"
    sampled_rows = corpus_pipeline.STAGES[-1][1](
        spark, docs_df.filter("doc_id < 100"), data_dir
    ).collect()
    assert 15 < len(sampled_rows) < 45
    assert corpus.conflicting_columns_preserved(sampled_rows)


def test_pipeline_handles_empty_corpus(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).collect() == []
