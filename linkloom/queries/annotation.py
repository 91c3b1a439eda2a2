"""Queries for links, their entity classes, and the resulting tagged sentences."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.functions.tokens import form_tokens
from linkloom.functions.treebank import TreebankRules
from linkloom.operators import audits
from linkloom.operators.annotation import extract_mentions, with_classes
from linkloom.operators.articles import with_iri
from linkloom.operators.columns import explode_with_position
from linkloom.queries.snapshot import build_filtered_plan, build_full_plan


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return every link in the plain texts with its position, surface form and target."""
    return build_full_plan(spark, folder).links


def mention_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's distinct links with all classes of their targets, before precedence is applied."""
    plan = build_full_plan(spark, folder)
    typed_mentions = with_classes(
        extract_mentions(plan.cut), plan.knowledge.instance_classes
    )
    return typed_mentions.select("iri", "form", "instance", "cls")


def selected_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the articles that pass the page filter, before conversion from wiki markup."""
    return build_filtered_plan(spark, folder).content


def annotate_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return plain texts with entity links annotated with their class and other links replaced by their text."""
    return build_full_plan(spark, folder).typed


def tokenize_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Split each distinct surface form into the tokens used for class tagging."""
    forms = build_full_plan(spark, folder).links.select("form").distinct()
    return explode_with_position(
        forms, form_tokens(col("form")), "token_no", "token", "form"
    )


def simplify_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return plain texts with each linked entity formatted as class-suffixed tokens in braces."""
    return build_full_plan(spark, folder).tagged


def article_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tokenised sentences of the tagged articles, flagging those that contain an entity."""
    return build_full_plan(spark, folder).sentences


def treebank_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tagged articles' sentences with Treebank tokenisation, for training tools that expect it."""
    return replace(
        build_full_plan(spark, folder), sentence_rules=TreebankRules
    ).sentences


def untyped_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return link targets that have no class, with the reason, to show gaps in knowledge base coverage."""
    plan = build_full_plan(spark, folder)
    pages = with_iri(plan.articles, plan.edition)
    return audits.find_untyped_targets(
        plan.links, plan.knowledge.entities, plan.knowledge.types, pages
    )


def link_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the links in each page's text against the link file, which the page filter relies on."""
    plan = build_full_plan(spark, folder)
    return audits.compute_link_agreement(plan.links, plan.knowledge.page_links)
