"""Resolve the entity classes that resources inherit through the subclass hierarchy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from linkloom.functions.triples import match_ontology_class
from linkloom.operators.joins import skew_join
from linkloom.storage.scratch import IterationCheckpoint

SUBCLASS_PREDICATE = "#subClassOf"


def compute_subclass_distances(
    hierarchy: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Return ``(subclass, cls, distance)``: the shortest path length from each subclass to its ancestors in ``classes``.

    Each iteration prepends the paths of exactly ``path_length`` edges to all known paths, doubling the depth
    covered. It stops when no new pairs are reached, so cycles and multiple inheritance are handled safely.
    """
    cls = match_ontology_class(col("ancestor"), classes)
    edges = hierarchy.filter(col("predicate").endswith(SUBCLASS_PREDICATE)).select(
        "subject", "object", lit(1)
    )
    paths = IterationCheckpoint(
        edges.toDF("subclass", "ancestor", "distance").distinct()
    )
    path_length, previous_count = 1, 0
    while (
        current_count := paths.rows.filter(cls.isNotNull()).count()
    ) > previous_count:
        prefixes = paths.rows.filter(col("distance") == path_length).select(
            "subclass", col("ancestor").alias("via")
        )
        extended_paths = skew_join(
            prefixes, paths.rows.withColumnRenamed("subclass", "via"), "via"
        )
        shortest_paths = (
            paths.rows.union(
                extended_paths.select(
                    "subclass", "ancestor", col("distance") + path_length
                )
            )
            .groupBy("subclass", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        path_length = 2 * path_length
        previous_count = current_count
        paths.advance(
            shortest_paths.filter(cls.isNotNull() | (col("distance") == path_length))
        )
    matched_paths = paths.rows.filter(cls.isNotNull())
    return matched_paths.groupBy("subclass", cls.alias("cls")).agg(
        F.min("distance").alias("distance")
    )


def resolve_inherited_classes(
    types: DataFrame, hierarchy: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Return ``(iri, cls, distance)`` for each of ``classes`` reachable from a resource's types (0 for a direct type)."""
    resource_types = types.select(
        col("subject").alias("iri"), col("object").alias("subclass")
    )
    direct_class = struct(
        match_ontology_class(col("subclass"), classes).alias("cls"),
        lit(0).alias("distance"),
    )
    return (
        skew_join(
            resource_types,
            compute_subclass_distances(hierarchy, classes),
            "subclass",
            "left",
        )
        .select("iri", inline(array(direct_class, struct("cls", "distance"))))
        .filter(col("cls").isNotNull())
        .groupBy("iri", "cls")
        .agg(F.min("distance").alias("distance"))
    )
