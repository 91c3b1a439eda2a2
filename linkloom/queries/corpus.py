"""Queries that build the corpus from a snapshot and compute its statistics."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from linkloom.edition import get_class_labels
from linkloom.operators import sketches, statistics
from linkloom.operators.sentences import label_gold_documents, explode_tokens
from linkloom.plans import reports
from linkloom.plans.corpus_job import CorpusJob
from linkloom.plans.exports import export_columns
from linkloom.queries.snapshot import (
    get_input_files,
    get_output_folder,
    build_filtered_plan,
    build_full_plan,
)
from linkloom.sources.tables import read_table


def snapshot_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the main job's output directly from the tables: the last tagged sentence of each selected article."""
    return build_filtered_plan(spark, folder).last_sentences


def corpus_all_sentences(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the main job, keeping every tagged sentence and its position among all sentences of its article."""
    return (
        CorpusJob(
            get_input_files(spark, folder),
            get_output_folder(spark, output).path,
            sentences="all",
        )
        .run(spark)
        .rows
    )


def corpus_custom_classes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    classes: tuple[str, ...] = ("Event", "Place", "Species", "Work"),
) -> DataFrame:
    """Run the main job with a custom class list, which controls both page selection and link tagging."""
    return (
        CorpusJob(
            get_input_files(spark, folder),
            get_output_folder(spark, output).path,
            classes=classes,
        )
        .run(spark)
        .rows
    )


def corpus_with_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return all tagged sentences, also tagging unlinked repeat mentions because editors link a name only once."""
    return replace(
        build_filtered_plan(spark, folder), tag_repeats=True
    ).tagged_sentences


def corpus_column_format(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return one row per token of the tagged sentences and export them to ``corpus-columns`` for tagger training."""
    labelled_df = build_filtered_plan(spark, folder).labelled_sentences
    return export_columns(
        labelled_df, f"{get_output_folder(spark, output)}/corpus-columns"
    )


def gold_column_format(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return one row per token of the gold documents and export them to ``gold-columns`` in the corpus format."""
    labelled_df = label_gold_documents(read_table(spark, folder, "gold_docs"))
    return export_columns(
        labelled_df, f"{get_output_folder(spark, output)}/gold-columns"
    )


def corpus_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the articles remaining after each stage of the main job."""
    return reports.compute_stage_counts(build_filtered_plan(spark, folder))


def top_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequently linked entities of each class in the corpus."""
    plan = build_filtered_plan(spark, folder)
    return statistics.rank_top_entities(
        plan.links, plan.knowledge.winners, per_class=20
    )


def corpus_class_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute corpus size and class balance as entity, token and article counts."""
    return statistics.compute_label_statistics(
        explode_tokens(build_filtered_plan(spark, folder).labelled_sentences)
    )


def token_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the labels assigned to each distinct token, to help detect inconsistent tagging."""
    plan = build_filtered_plan(spark, folder)
    return statistics.count_token_labels(
        explode_tokens(plan.labelled_sentences),
        get_class_labels(plan.knowledge.classes),
    )


def approx_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct entities, names and articles per class."""
    return sketches.estimate_distinct_counts(build_full_plan(spark, folder).typed_links)


def approx_sentence_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate sentence length percentiles, to help detect flattened lists and run-on sentences."""
    return statistics.compute_sentence_length_percentiles(
        build_full_plan(spark, folder).sentences, (10, 25, 50, 75, 90, 99)
    )
