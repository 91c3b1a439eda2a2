"""Report queries that apply each operator to a full corpus table and return one row per document or page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    transform,
    trim,
)

from linkloom.llm import recipe
from linkloom.llm.decontamination import mark_contamination
from linkloom.llm.passage_attention import fit_attention, score_quality
from linkloom.llm.quality_rules import apply_quality_rules, fit_ngram_model
from linkloom.llm.recipe import read
from linkloom.llm.rows import text_or_empty
from linkloom.llm.sharding import shard_documents
from linkloom.llm.simhash import find_near_duplicate_groups
from linkloom.llm.substring_dedup import remove_repeated_passages
from linkloom.llm.toxicity import score_toxicity
from linkloom.llm.url_filter import filter_urls, strip_html_tags, word_counts
from linkloom.storage.files import Folder
from linkloom.storage.scratch import create_scratch_folder


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of good quality according to the passage attention model."""
    documents = read(spark, folder, "documents")
    model = fit_attention(
        documents, recipe.load_training_labels(spark, folder, "quality")
    )
    return score_quality(documents, model).select(
        *_prediction_columns(recipe.QUALITY_THRESHOLD)
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed. Names in URLs are segmented using word counts from the page text."""
    pages = read(spark, folder, "pages")
    verdicts = filter_urls(
        pages,
        recipe.URL_RULES,
        word_counts(pages, strip_html_tags(text_or_empty("html"))),
    )
    words = array_join("words", " ").alias("words")
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", words, "block_log_odds"
    )


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    return recipe.plan_source_mix(read(spark, folder, "documents")).usage()


def shard_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, with shards balanced by byte size.

    ``grown_shard`` is always null because changing the shard count reassigns every document.
    """
    documents = read(spark, folder, "documents").withColumn(
        "text_crc32", crc32(text_or_empty())
    )
    sharded = shard_documents(documents, recipe.NUM_SHARDS)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read(spark, folder, "documents"), recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and the underlying per-word log-likelihoods."""
    scored = score_toxicity(
        read(spark, folder, "documents"), recipe.train_toxicity_model(spark, folder)
    )
    return scored.select(
        *_prediction_columns(recipe.TOXICITY_THRESHOLD),
        "toxic_log_likelihood",
        "ordinary_log_likelihood"
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document contains a benchmark passage, with token spans as ``item_id:start:end``."""
    marked = mark_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    spans = _format_spans(col("overlaps"), "item_id").alias("spans")
    return marked.select("doc_id", "contaminated", "overlap_tokens", spans)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words in repeated passages, and a SHA-256 of the rest joined by spaces."""
    deduplicated = remove_repeated_passages(
        read(spark, folder, "documents").select("doc_id", "text"), recipe.PASSAGE_WORDS
    )
    normalised_text = trim(regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, calibrated probability of good quality, and filter result."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    model = fit_ngram_model(
        documents, recipe.load_training_labels(spark, folder, "quality")
    )
    return apply_quality_rules(documents, model).drop("text")


def _prediction_columns(threshold: float) -> tuple[Column | str, ...]:
    predicted = (col("score") >= threshold).cast("int")
    return (
        "doc_id",
        recipe.held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    return array_join(
        transform(
            spans,
            lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
        ),
        ",",
    )
