"""Build a training set from raw documents: language ID, line dedup, near-dedup, decontamination and mixing.

Each stage takes the previous stage's output and preserves its schema, except the last, which adds columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from settlebook.llm import (
    decontamination,
    language,
    line_dedup,
    mixing,
    simhash,
    topics,
)
from settlebook.llm.columns import ROW_COLUMN, pack_rows, unpack_rows
from settlebook.llm.queries import MIX_FRACTION, MIX_TARGETS, read_table
from settlebook.storage.scratch import materialize, new_scratch_path, scratch_scope

# Low enough to keep a document that is split evenly between two languages.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a model on the `lang` labels, overwrite `lang` with its prediction, and drop low-scoring documents.

    Null texts and texts without letters are dropped. If no document has a label, the result is empty.
    """
    predictions = language.identify_languages(
        pack_rows(docs, text=col("text")), language.train_language_model(docs)
    )
    return unpack_rows(
        predictions.filter(col("score") >= MIN_LANGUAGE_SCORE), lang=col("lang_pred")
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that contain only such lines.

    `n_chars` is recomputed. Documents without boilerplate are kept unchanged, including null and empty ones.
    """
    packed = pack_rows(
        docs, **{name: col(name) for name in ("doc_id", "source", "text")}
    )
    # Replace the text in the packed struct with an empty placeholder to avoid shuffling it twice.
    cleaned = line_dedup.remove_boilerplate(
        packed.withColumn(ROW_COLUMN, col(ROW_COLUMN).withField("text", lit("")))
    )
    should_keep = (col("n_removed") == 0) | col("text").rlike(r"\S")
    return unpack_rows(
        cleaned.filter(should_keep),
        text=col("text"),
        n_chars=length("text").cast("long"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each cluster. Blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_length=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from the `benchmark` table in `sf_dir`."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, balanced by source, language and topic; add `topic`, `n_tokens` and `probability`."""
    return mixing.sample_mixture(
        materialize(topics.tag_topics(docs), "topics"), MIX_TARGETS, MIX_FRACTION
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written to shared scratch storage and read back, and its intermediate tables are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
