"""Corpus statistics: size, class balance and vocabulary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    replace,
    row_number,
    struct,
    when,
)

from linkloom.edition import OUTSIDE_LABEL
from linkloom.operators.annotation import with_classes
from linkloom.storage.scratch import materialize


def rank_top_entities(
    links: DataFrame, entity_classes: DataFrame, per_class: int
) -> DataFrame:
    """Return ``(cls, rank_no, instance, n_links, n_articles, share)`` for the most linked entities of each class.

    Spark applies the rank limit within each task before the shuffle, so no task sorts a whole class.
    """
    counts = links.groupBy("instance").agg(
        count("*").alias("n_links"), count_distinct("iri").alias("n_articles")
    )
    entities = materialize(with_classes(counts, entity_classes))
    totals = entities.groupBy("cls").agg(F.sum("n_links").alias("total"))
    rank = row_number().over(
        Window.partitionBy("cls").orderBy(desc("n_links"), "instance")
    )
    top_entities = entities.withColumn("rank_no", rank).filter(
        col("rank_no") <= per_class
    )
    share = col("n_links") / col("total")
    return top_entities.join(totals, "cls").select(
        "cls", "rank_no", "instance", "n_links", "n_articles", share.alias("share")
    )


def compute_label_statistics(tokens: DataFrame) -> DataFrame:
    """Return token, entity, distinct token and article counts per label, with each label's share of all tokens."""
    label_counts = tokens.groupBy("label").agg(
        count("*").alias("n_tokens"),
        count_if("begins").alias("n_entities"),
        count_distinct("token").alias("n_distinct_tokens"),
        count_distinct("iri").alias("n_articles"),
    )
    all_labels = label_counts.agg(
        collect_list(struct("*")).alias("labels"), F.sum("n_tokens").alias("total")
    )
    return (
        all_labels.select(inline("labels"), "total")
        .withColumn("token_share", col("n_tokens") / col("total"))
        .drop("total")
    )


def count_token_labels(tokens: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return per-label counts and ``top_label`` for each distinct token. Ties go to O, then to the earlier label."""
    count_cols = {OUTSIDE_LABEL: "n_other"} | {
        label: f"n_{label.lower()}" for label in labels
    }
    counts = tokens.groupBy("token").agg(
        *(
            count_if(col("label") == label).alias(column)
            for label, column in count_cols.items()
        )
    )
    max_count = greatest(*count_cols.values())
    top_label = coalesce(
        *(when(col(column) == max_count, label) for label, column in count_cols.items())
    )
    return counts.withColumn("top_label", top_label)


def compute_sentence_length_percentiles(
    sentences: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``(tagged, pct, n_tokens, n_sentences)``: percentiles of sentence length in tokens.

    Percentiles are computed from a histogram with one row per distinct length, which is exact and smaller
    than a quantile sketch.
    """
    length = F.length("sentence") - F.length(replace("sentence", lit(" "))) + 1
    histogram = sentences.groupBy("tagged", length.alias("n_tokens")).count()
    window = Window.partitionBy("tagged")
    cumulative = histogram.withColumns(
        {
            "n_up_to": F.sum("count").over(window.orderBy("n_tokens")),
            "n_sentences": F.sum("count").over(window),
        }
    )
    return (
        cumulative.withColumn("pct", explode(lit(list(percentiles))))
        .filter(col("n_up_to") * 100 >= col("pct") * col("n_sentences"))
        .groupBy("tagged", "pct")
        .agg(
            F.min("n_tokens").alias("n_tokens"),
            F.max("n_sentences").alias("n_sentences"),
        )
    )
