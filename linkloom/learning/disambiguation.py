"""Entity disambiguation: predict which entity an ambiguous surface form refers to in an article.

Related entities are linked near each other, so a mention's context features (the ``cue`` column) are its article
and the entities linked around it. An entity ``e`` scores ``P(form | e) * (P(e) + weight * sum of P(e | feature))``
over the features that vote for it. Each feature votes only for its top-scoring candidate of a form, so the cost
scales with the number of mentions rather than with mentions times candidates.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from linkloom.learning.holdout import is_held_out
from linkloom.operators.joins import skew_join, approx_semi_join_filter
from linkloom.storage.scratch import materialize


@dataclass(frozen=True)
class VotingConfig:
    """Parameters for context feature voting.

    reach:          number of links on each side of a mention that form its context window
    cue_weight:     weight of the votes relative to an entity's usage count
    min_lift:       minimum lift for a context feature to count as evidence for an entity
    min_name_share: minimum share of an entity's links that must use a form for it to be a common name
    reliable_share: minimum share of a form's uses that one entity needs for the form to resolve to it
                    in the context of held-out mentions
    """

    reach: int = 6
    cue_weight: float = 0.03
    min_lift: float = 10
    min_name_share: float = 0.01
    reliable_share: float = 0.9


def disambiguate(
    links: DataFrame, entities: DataFrame, config: VotingConfig = VotingConfig()
) -> DataFrame:
    """Return ``(iri, form, entity, n_candidates, predicted)`` for held-out mentions of ambiguous surface forms.

    ``links`` has the columns ``(article_id, iri, link_no, form, entity)``; only links to the ``iri`` values of
    ``entities`` are examples. The targets of held-out links serve only as ground truth in the ``entity`` column.
    """
    example_entities = entities.select(
        col("iri").alias("entity"), lit(True).alias("is_example")
    ).distinct()
    links = materialize(skew_join(links, example_entities, "entity", "left"))
    held_out = is_held_out(col("iri"))
    train_links = links.filter(~held_out)
    usage_counts = materialize(
        train_links.groupBy("form", "entity", "is_example").agg(
            count_distinct("iri").alias("n")
        )
    )
    form_stats = materialize(_summarise_forms(usage_counts, config.reliable_share))
    test_links = materialize(
        skew_join(links.filter(held_out), form_stats, "form", "left")
    )
    ambiguous_mentions = test_links.filter(col("n_candidates") > 1)

    with_features = _with_context_features(
        test_links.withColumn("entity", col("reliable")), config.reach
    ).filter(col("n_candidates") > 1)
    test_features = materialize(
        with_features.select("iri", "form", explode("cues").alias("cue")).distinct()
    )
    votes = skew_join(
        test_features,
        _compute_feature_votes(
            train_links, usage_counts, form_stats, test_features, config
        ),
        ["form", "cue"],
    )
    baseline = ambiguous_mentions.select(
        "iri", "form", "favourite.entity", "favourite.n", lit(0.0).alias("vote")
    )
    predictions = (
        votes.drop("cue")
        .unionByName(baseline)
        .groupBy("iri", "form", "entity")
        .agg(
            (
                F.max("n")
                + config.cue_weight * F.sum(col("vote").cast("decimal(28, 6)"))
            ).alias("score")
        )
        .groupBy("iri", "form")
        .agg(F.min(struct(-col("score"), "entity"))["entity"].alias("predicted"))
    )
    examples = (
        ambiguous_mentions.filter("is_example")
        .select("iri", "form", "entity", "n_candidates")
        .distinct()
    )
    return skew_join(examples, predictions, ["iri", "form"])


def _summarise_forms(usage_counts: DataFrame, reliable_share: float) -> DataFrame:
    """Return each form's candidate count, most frequent candidate, and dominant (``reliable``) entity, if any."""
    rank_key = struct((-col("n")).alias("rank"), "entity", "n")
    return usage_counts.groupBy("form").agg(
        count("is_example").alias("n_candidates"),
        F.min(when(col("is_example"), rank_key)).alias("favourite"),
        when(
            F.max("n") >= reliable_share * F.sum("n"), F.min(rank_key)["entity"]
        ).alias("reliable"),
    )


def _with_context_features(links: DataFrame, window_radius: int) -> DataFrame:
    """Add each link's context features as ``cues``: the hashes of its article's IRI and of the entities linked nearby."""
    context_window = (
        Window.partitionBy("article_id")
        .orderBy("link_no")
        .rowsBetween(-window_radius, window_radius)
    )
    entity_hash = when(col("entity").isNotNull(), xxhash64("entity"))
    hashed = links.withColumns(
        {"entity_hash": entity_hash, "page_hash": xxhash64("iri")}
    )
    features = array_union(
        collect_list("entity_hash").over(context_window), array("page_hash")
    )
    return hashed.withColumn("cues", features)


def _compute_feature_votes(
    train_links: DataFrame,
    usage_counts: DataFrame,
    form_stats: DataFrame,
    test_features: DataFrame,
    config: VotingConfig,
) -> DataFrame:
    """Return ``(form, cue, entity, n, vote)``: each feature's top candidate, its usage count, and the vote weight.

    Marginal counts come from all training links. Entity-feature pairs far outnumber the links, so they are
    generated only where they can affect the vote for a form and feature in ``test_features``.
    """
    context_features = F.filter(
        "cues",
        lambda feature: (feature != col("entity_hash")) | (feature == col("page_hash")),
    )
    contexts = materialize(
        _with_context_features(train_links, config.reach).select(
            "entity_hash", context_features.alias("cues")
        )
    )
    feature = explode("cues").alias("cue")
    feature_counts = materialize(
        contexts.select(feature).groupBy("cue").agg(count("*").alias("n_cue"))
    )
    entity_counts = contexts.groupBy("entity_hash").agg(
        F.sum(size("cues")).alias("n_entity")
    )
    total = feature_counts.select(F.sum("n_cue")).scalar()

    candidates = skew_join(
        usage_counts.filter("is_example"),
        form_stats.filter(col("n_candidates") > 1),
        "form",
        "left_semi",
    )
    candidates = skew_join(
        candidates,
        usage_counts.groupBy("entity").agg(F.sum("n").alias("n_all")),
        "entity",
    )
    common_names = candidates.filter(col("n") >= config.min_name_share * col("n_all"))
    common_names = skew_join(
        common_names, test_features.select("form").distinct(), "form", "left_semi"
    )
    common_names = common_names.withColumn("entity_hash", xxhash64("entity"))
    common_names = materialize(skew_join(common_names, entity_counts, "entity_hash"))

    pairs = approx_semi_join_filter(common_names.select("entity_hash"))(
        contexts
    ).select("entity_hash", feature)
    pairs = approx_semi_join_filter(test_features.select("cue"))(pairs)
    cooccurrences = pairs.groupBy("entity_hash", "cue").agg(
        count("*").alias("n_together")
    )
    candidate_votes = skew_join(
        skew_join(cooccurrences, feature_counts, "cue"), common_names, "entity_hash"
    )
    lift = col("n_together") / col("n_entity") * total / col("n_cue")
    best_vote = F.max(struct((col("n") * col("lift")).alias("vote"), "entity", "n"))
    return (
        approx_semi_join_filter(test_features.select("form", "cue"))(candidate_votes)
        .withColumn("lift", lift)
        .filter(col("lift") >= config.min_lift)
        .groupBy("cue", "form")
        .agg(best_vote.alias("best"))
        .select("form", "cue", "best.*")
    )
