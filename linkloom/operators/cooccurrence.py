"""Find pairs of entities that co-occur as link targets on at least two pages.

Generating all link pairs for each page would be quadratic in the size of list pages, and nearly all of
those pairs occur only once. A qualifying pair needs a second page, so the search uses a prefix filter
(Chaudhuri, Ganti and Kaushik, ICDE 2006): every entity is excluded from the largest page that links to
it. The smaller of any two shared pages still generates the candidate pair, and a single lookup then checks
whether an excluded page is also shared. The result is exact. The largest page generates no candidates, and
the second largest generates only pairs that are in the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from linkloom.operators.joins import skew_join, get_shuffle_partitions
from linkloom.storage.scratch import materialize


def find_cooccurring_pairs(links: DataFrame, block_size: int = 512) -> DataFrame:
    """Return ``(iri_a, iri_b, n_pages, overlap)`` from ``(source, target)`` page-to-entity links.

    ``overlap`` is the Jaccard similarity of the sets of pages that link to each entity.
    """
    distinct_links = links.select("source", "target").distinct()
    # Use the minimum link ID as a surrogate key for each page and entity; it is cheaper to shuffle than an IRI.
    links = materialize(
        distinct_links.withColumn("link", monotonically_increasing_id())
    )
    page = struct(count("*").alias("size"), F.min("link").alias("id"))
    links = skew_join(links, links.groupBy("source").agg(page.alias("page")), "source")
    entities = links.groupBy("target").agg(
        F.min("link").alias("entity"),
        count("*").alias("degree"),
        F.max("page").alias("largest"),
    )
    entities = materialize(entities.filter(col("degree") > 1))
    page_entities = materialize(
        skew_join(links, entities, "target").select("page", "entity", "largest")
    )

    candidates = _generate_candidate_pairs(
        page_entities.filter(col("page") != col("largest")), block_size
    )
    link_lookup = page_entities.select("page.id", "entity", lit(1)).toDF(
        "withheld", "second", "also"
    )
    joined = skew_join(candidates, link_lookup, ["withheld", "second"], "left")
    pairs = joined.withColumn("n_pages", col("n_pages") + coalesce("also", lit(0)))
    return _format_pair_metrics(pairs.filter(col("n_pages") > 1), entities)


def _generate_candidate_pairs(page_entities: DataFrame, block_size: int) -> DataFrame:
    """Return ``(first, second, withheld, n_pages)``, counting the shared pages that exclude neither entity.

    ``first`` is the entity whose largest page is the smaller of the two. That page, ``withheld``, is the only
    other one they can share. Each page's entities are split into blocks, and a task pairs two blocks at a time.
    """
    n_blocks = ceil(col("page.size") / block_size)
    blocks = page_entities.groupBy(
        "page", pmod(xxhash64("entity"), n_blocks).alias("block")
    ).agg(
        collect_list(struct("largest.size", "largest.id", "entity")).alias("entities")
    )
    replicated = blocks.withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
    join_keys = ["page", "row", "column"]
    num_partitions = get_shuffle_partitions(page_entities.sparkSession)
    left_blocks = replicated.select("page.id", "block", "other", "entities").toDF(
        *join_keys, "firsts"
    )
    right_blocks = replicated.select("page.id", "other", "block", "entities").toDF(
        *join_keys, "seconds"
    )
    return (
        left_blocks.repartition(num_partitions, *join_keys)
        .join(right_blocks.repartition(num_partitions, *join_keys), join_keys)
        .select(explode("firsts").alias("a"), "seconds")
        .select("a", explode("seconds").alias("b"))
        .filter(col("a") < col("b"))
        .select("a.entity", "b.entity", "a.id")
        .toDF("first", "second", "withheld")
        .groupBy("first", "second", "withheld")
        .agg(count("*").alias("n_pages"))
    )


def _format_pair_metrics(pairs: DataFrame, entities: DataFrame) -> DataFrame:
    for side in ("first", "second"):
        entity_lookup = entities.select("entity", "target", "degree").toDF(
            side, f"{side}_iri", f"{side}_degree"
        )
        pairs = skew_join(pairs, entity_lookup, side)
    union_size = col("first_degree") + col("second_degree") - col("n_pages")
    return pairs.select(
        least("first_iri", "second_iri").alias("iri_a"),
        greatest("first_iri", "second_iri").alias("iri_b"),
        "n_pages",
        (col("n_pages") / union_size).alias("overlap"),
    )
