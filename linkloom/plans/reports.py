"""Reports that span multiple stages of the corpus pipeline."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from linkloom.operators import changes
from linkloom.operators import classes as class_operators
from linkloom.operators.annotation import annotate
from linkloom.operators.articles import explode_article_links, is_content, with_iri
from linkloom.operators.joins import skew_join
from linkloom.operators.sentences import last_sentences, tag_articles
from linkloom.plans.corpus import CorpusPlan
from linkloom.storage.scratch import materialize


def compute_stage_counts(plan: CorpusPlan) -> DataFrame:
    """Return ``(stage, n_rows)``: the number of articles remaining after each stage of the corpus job."""
    plan = replace(
        plan, knowledge=plan.knowledge.with_stored_selection(), filter_pages=True
    )
    titles = with_iri(
        plan.articles.select("title", is_content(plan.edition).alias("is_content")),
        plan.edition,
    )
    flagged = skew_join(
        titles,
        plan.knowledge.selected_pages.withColumn("is_selected", lit(True)),
        "iri",
        "left",
    )
    row_count = count("*")
    content = col("is_content")
    selected = col("is_content") & col("is_selected")
    count_dfs = (
        flagged.agg(
            row_count.alias("read"),
            count_if(content).alias("content"),
            count_if(selected).alias("selected"),
        ),
        plan.stored.agg(row_count.alias("plain")),
        plan.last_sentences.agg(
            row_count.alias("typed"), count_if(col("sentence") != "").alias("sentence")
        ),
    )
    return reduce(
        DataFrame.union,
        (df.unpivot([], df.columns, "stage", "n_rows") for df in count_dfs),
    )


def diff_corpus_after_type_changes(plan: CorpusPlan, type_feed: DataFrame) -> DataFrame:
    """Return ``(iri, sentence, delta)``: the changes to the plan's corpus from applying the type feed.

    Only IRIs that link to an entity whose resolved class changes are annotated, with both the old and new classes.
    """
    knowledge = plan.knowledge
    classes = plan.knowledge.classes
    direct_classes = class_operators.direct_classes(
        changes.apply_type_changes(knowledge.types, type_feed), classes
    )
    entities = materialize(
        class_operators.build_class_bitmasks(
            direct_classes, knowledge.redirects, classes
        )
    )
    old_classes = knowledge.with_stored_entities().winners
    new_classes = class_operators.resolve_entity_classes(entities, classes)
    changed_entities = changes.diff_entity_classes(old_classes, new_classes).select(
        col("iri").alias("instance")
    )
    affected_iris = (
        skew_join(
            explode_article_links(plan.stored),
            changed_entities,
            "instance",
            "left_semi",
        )
        .select("iri")
        .distinct()
    )
    articles = materialize(skew_join(plan.stored, affected_iris, "iri", "left_semi"))

    def build_corpus(resolved_classes: DataFrame) -> DataFrame:
        annotated = annotate(articles, resolved_classes).drop("article_id")
        return last_sentences(tag_articles(annotated, plan.rules), plan.rules)

    return changes.diff_row_counts(build_corpus(old_classes), build_corpus(new_classes))
