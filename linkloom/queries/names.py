"""Queries that map names to entities and match those names in text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.edition import get_class_labels
from linkloom.functions.links import class_label
from linkloom.learning.scores import entity_spans, span_scores
from linkloom.operators import matching, names
from linkloom.operators.articles import explode_article_links
from linkloom.operators.joins import skew_join
from linkloom.operators.sentences import label_gold_documents, explode_tokens
from linkloom.plans.corpus import CorpusPlan
from linkloom.plans.exports import export_linked_texts
from linkloom.queries.snapshot import (
    get_input_files,
    get_output_folder,
    build_filtered_plan,
    build_full_plan,
)
from linkloom.sources.tables import read_table
from linkloom.storage.scratch import materialize


def name_priors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute link counts and prior probabilities for each name's entities, resolving redirects to their targets."""
    plan = build_full_plan(spark, folder)
    return names.with_name_priors(
        materialize(names.count_names(plan.links, plan.knowledge.redirects))
    )


def entity_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each directly typed entity: its class, its redirect, name and link counts, and its most common name."""
    plan = build_full_plan(spark, folder)
    knowledge_base = plan.knowledge.with_stored_classes()
    entities_df = skew_join(
        knowledge_base.winners,
        knowledge_base.direct_classes.select("iri").distinct(),
        "iri",
        "left_semi",
    )
    name_counts_df = names.count_names(plan.links, knowledge_base.redirects)
    return names.build_entity_profiles(
        entities_df, name_counts_df, knowledge_base.redirects
    )


def ambiguous_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find names that link to entities of more than one class, a source of conflicting labels."""
    plan = build_full_plan(spark, folder)
    return names.find_ambiguous_names(
        plan.links, plan.knowledge.winners, ("Person", "Organisation", "Place")
    )


def name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster confusable gazetteer entities into connected components of shared names."""
    return names.cluster_by_shared_names(
        build_filtered_plan(spark, folder).entity_names
    )


def _build_selected_dictionary(plan: CorpusPlan) -> DataFrame:
    """Build a name dictionary from the selected articles' gazetteer, given a plan that converts all articles."""
    knowledge_base = plan.knowledge.with_stored_entities()
    selected_df = skew_join(
        plan.stored, knowledge_base.selected_pages, "iri", "left_semi"
    )
    return matching.build_name_dictionary(
        names.gazetteer(explode_article_links(selected_df), knowledge_base.winners),
        knowledge_base.classes,
    )


def gazetteer_match(spark: SparkSession, folder: str) -> DataFrame:
    """Find gazetteer names in the plain text of all articles, whether linked or not."""
    plan = build_full_plan(spark, folder)
    return matching.match_names_in_articles(
        plan.stored, _build_selected_dictionary(plan)
    )


def name_link_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of articles mentioning each gazetteer name that link it. Common words have low rates."""
    plan = build_full_plan(spark, folder)
    return matching.compute_link_rates(plan.stored, _build_selected_dictionary(plan))


def entity_linking_corpus(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each typed link's span in the plain text, with its entity and class, and export to ``linked-texts``."""
    return export_linked_texts(
        build_filtered_plan(spark, folder),
        f"{get_output_folder(spark, output)}/linked-texts",
    )


def gazetteer_gold_score(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate gazetteer-only matching against the gold entities, as a baseline for taggers."""
    plan = build_filtered_plan(spark, folder)
    dictionary_df = materialize(
        matching.build_name_dictionary(plan.entity_names, plan.knowledge.classes)
    )
    gold_df = materialize(label_gold_documents(read_table(spark, folder, "gold_docs")))
    matches_df = matching.match_names(
        gold_df.withColumn("tokens", col("tokens.token")), dictionary_df, "gold_id"
    )
    predicted_df = matches_df.select(
        "gold_id", "token_no", "n_tokens", class_label(col("cls")).alias("label")
    )
    return span_scores(
        entity_spans(explode_tokens(gold_df), "gold_id"),
        predicted_df,
        get_class_labels(plan.knowledge.classes),
    )


def gold_name_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure gazetteer coverage of gold names by genre and label, to show where the corpus can be useful."""
    gold_df = label_gold_documents(read_table(spark, folder, "gold_docs"), "genre")
    return matching.compute_name_coverage(
        gold_df, get_input_files(spark, folder).plan(spark, all_classes=True).gazetteer
    )


def repeat_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Count unlinked mentions of names linked elsewhere in the same article. The corpus leaves these untagged."""
    plan = build_full_plan(spark, folder)
    return matching.count_unlinked_mentions(
        plan.stored, plan.knowledge.winners, plan.knowledge.classes
    )
