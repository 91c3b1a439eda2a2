"""Connected components by repeated contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    struct,
    xxhash64,
)

from linkloom.operators.joins import skew_join
from linkloom.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another by a ``(source, target)`` edge.

    ``component`` is a representative node of the component. Each iteration merges every node into its
    lowest-ranked neighbour in a pseudo-random order. This shrinks the graph by a constant factor, so
    even a long chain converges in few iterations and the total work is linear in the number of edges.
    """
    graph = materialize(_normalise_edges(edges))
    mappings = []
    while not mappings or not graph.isEmpty():
        mappings.append(_select_representatives(graph))
        graph = materialize(
            _normalise_edges(
                _relabel_nodes(
                    _relabel_nodes(graph, "source", mappings[-1]),
                    "target",
                    mappings[-1],
                )
            )
        )
    components = mappings.pop()
    while mappings:
        components = _relabel_nodes(mappings.pop(), "component", components)
    return components.select("node", "component")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("source", "target").alias("source"), greatest(
        "source", "target"
    ).alias("target")
    return edges.filter(col("source") != col("target")).select(*endpoints).distinct()


def _select_representatives(edges: DataFrame) -> DataFrame:
    ranked = (
        struct(xxhash64(endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in edges.columns
    )
    candidates = edges.select(
        explode(array(*edges.columns)).alias("node"), least(*ranked).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = skew_join(
        df, mapping.select("node", "component").toDF(column, "merged"), column, "left"
    )
    return joined.withColumn(column, coalesce("merged", column)).drop("merged")
