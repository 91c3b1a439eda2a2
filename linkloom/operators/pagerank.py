"""PageRank over the page link graph.

IRIs are mapped to numeric IDs, and each node's adjacency list is split into chunks that are partitioned once
and cached for all iterations. Only scores and partial sums are shuffled, and a page with a very high
out-degree is spread over as many tasks as it has chunks.

Dangling nodes distribute their score across all nodes. To avoid a global aggregation in every iteration, a
virtual sink node links to every node and receives a copy of each contribution to a dangling node.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
)

from linkloom.operators.joins import skew_join
from linkloom.storage.scratch import IterationCheckpoint, materialize

_DANGLING_SINK_ID = -1
_CHECKPOINT_INTERVAL = 5
_EDGES_PER_PARTITION = 4_000_000


def pagerank(
    links: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    chunk_size: int = 4096,
) -> DataFrame:
    """Return ``(iri, score)`` for every node in the ``(source, target)`` links. Scores have a mean of 1.

    Links are deduplicated and self-links are ignored.
    """
    edges = materialize(
        links.select("source", "target")
        .filter(col("source") != col("target"))
        .distinct()
    )
    nodes = materialize(_assign_node_ids(edges, chunk_size))
    n_nodes, n_edges = nodes.agg(count("*"), coalesce(F.sum("degree"), lit(0))).first()
    sink_node = _node_struct(
        lit(_DANGLING_SINK_ID), lit(math.ceil(n_nodes / chunk_size))
    )
    n_partitions = max(
        links.sparkSession.sparkContext.defaultParallelism,
        n_edges // _EDGES_PER_PARTITION,
    )
    chunks = (
        materialize(_build_adjacency_chunks(edges, nodes, sink_node, n_nodes))
        .repartition(n_partitions, "id", "chunk")
        .sortWithinPartitions("id", "chunk")
        .persist()
    )
    contribution = damping * col("score") / col("degree") + when(
        col("id") == _DANGLING_SINK_ID, 1 - damping
    ).otherwise(0)
    chunk_index = explode(sequence(lit(0), col("n_chunks") - 1))
    try:
        # Distribute the initial scores from the sink, which also gives it the dangling nodes' total score.
        checkpoint = IterationCheckpoint(
            _sum_contributions(chunks.filter(col("id") == _DANGLING_SINK_ID), lit(1.0))
        )
        scores = checkpoint.rows
        for iteration in range(1, iterations + 1):
            replicated_scores = scores.filter("n_chunks > 0").withColumn(
                "chunk", chunk_index
            )
            scores = _sum_contributions(
                chunks.join(replicated_scores, ["id", "chunk"]), contribution
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                checkpoint.advance(scores)
                scores = checkpoint.rows
    finally:
        chunks.unpersist()
    return nodes.select("iri", "node.id").join(scores, "id").select("iri", "score")


def _node_struct(node_id: Column, n_chunks: Column) -> Column:
    """Build a struct of a node's ID and the number of chunks that its score must be replicated to."""
    return struct(
        node_id.cast("long").alias("id"), n_chunks.cast("int").alias("n_chunks")
    )


def _assign_node_ids(edges: DataFrame, chunk_size: int) -> DataFrame:
    endpoints = (
        edges.select("source", lit(1))
        .union(edges.select("target", lit(0)))
        .toDF("iri", "degree")
    )
    node = _node_struct(monotonically_increasing_id(), ceil(col("degree") / chunk_size))
    return (
        endpoints.groupBy("iri")
        .agg(F.sum("degree").alias("degree"))
        .withColumn("node", node)
    )


def _build_adjacency_chunks(
    edges: DataFrame, nodes: DataFrame, sink_node: Column, n_nodes: int
) -> DataFrame:
    """Return ``(id, chunk, degree, receivers, n_dead_ends)``, with the sink appended to every chunk's ``receivers``."""
    target_nodes = nodes.select("iri", "node", col("degree") == 0).toDF(
        "target", "receiver", "is_dead_end"
    )
    indexed_edges = skew_join(
        skew_join(edges, target_nodes, "target"),
        nodes.withColumnRenamed("iri", "source"),
        "source",
    )
    sink_edges = target_nodes.withColumns({"node": sink_node, "degree": lit(n_nodes)})
    return (
        indexed_edges.drop("source")
        .unionByName(sink_edges)
        .withColumns(
            {
                "id": col("node.id"),
                "chunk": pmod(F.hash("receiver.id"), col("node.n_chunks")),
            }
        )
        .groupBy("id", "chunk", "degree")
        .agg(
            collect_list("receiver").alias("receivers"),
            count_if("is_dead_end").alias("n_dead_ends"),
        )
        .withColumn("receivers", concat("receivers", array(sink_node)))
    )


def _sum_contributions(chunks: DataFrame, contribution: Column) -> DataFrame:
    """Return ``(id, n_chunks, score)`` by summing the ``contribution`` that each chunk sends to its ``receivers``."""
    contributions = chunks.select(
        contribution.alias("share"), "n_dead_ends", inline("receivers")
    )
    weight = when(col("id") == _DANGLING_SINK_ID, col("n_dead_ends")).otherwise(1)
    return contributions.groupBy("id", "n_chunks").agg(
        F.sum(weight * col("share")).alias("score")
    )
