"""Queries that run each corpus operator with its production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, lower, lpad

from settlebook.llm import (
    backoff,
    decontamination,
    embedding_dedup,
    extraction,
    language,
    line_dedup,
    mixing,
    page_layouts,
    quality,
    simhash,
    topics,
    toxicity,
)
from settlebook.storage.scratch import materialize

# Minimum score for flagging a document. It is below 0.5 because a false negative costs more than an extra review.
DECISION_THRESHOLD = 0.3
# Downweight large sources and languages in favour of small ones; rebalance topics only slightly.
MIX_TARGETS = {
    "source": mixing.TemperedTarget(0.5),
    "lang": mixing.TemperedTarget(0.7),
    "topic": mixing.TemperedTarget(0.9),
}
MIX_FRACTION = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_length=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, holding out 25% of documents for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    model = toxicity.train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(toxicity.score_toxicity(documents, model), held_out)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark text and how much, allowing edits to 10% of the characters."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    leaks = decontamination.find_leaks(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.summarize_leaks(documents, leaks).drop("text")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mix, holding out 20% of documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    predictions = language.identify_languages(
        documents, language.train_language_model(documents.filter(~held_out))
    )
    language_mix = array_join("languages.lang", "+").alias("languages")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", language_mix
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training set with half of the corpus tokens, balanced by source, language and topic."""
    tagged = topics.tag_topics(read_table(spark, data_dir, "documents"))
    doc_metadata = materialize(
        tagged.select("doc_id", *MIX_TARGETS, "n_tokens"), "topics"
    )
    return mixing.sample_mixture(doc_metadata, MIX_TARGETS, MIX_FRACTION)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out 20% of documents for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = quality.train_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(quality.score_quality(documents, model), held_out)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and perplexity under a leave-one-out trigram model of the corpus."""
    return backoff.score_documents(read_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding navigation, adverts and comments."""
    classifier = extraction.train_block_classifier(
        page_layouts.generate_labelled_pages(spark)
    )
    extracted = extraction.extract_main_text(
        read_table(spark, data_dir, "pages"), classifier
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.95, its group, and whether to keep it."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources, and report the number removed from each document."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return line_dedup.remove_boilerplate(documents).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
