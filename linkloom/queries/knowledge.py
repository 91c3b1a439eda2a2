"""Knowledge base queries: classes, redirects, page URLs and the link graph."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import audits, classes, hierarchy, sketches
from linkloom.operators.cooccurrence import find_cooccurring_pairs
from linkloom.operators.pagerank import pagerank
from linkloom.operators.triples import parse_triples
from linkloom.plans.exports import export_redirects, validate_triples
from linkloom.queries.snapshot import (
    get_edition,
    load_knowledge_base,
    get_output_folder,
)
from linkloom.sources.tables import read_table


def triple_rejects(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Return the malformed lines of the triple files and write them to the ``quarantine`` table."""
    return validate_triples(
        load_knowledge_base(spark, folder),
        f"{get_output_folder(spark, output)}/quarantine",
        strict,
    )


def class_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List every class in the type file with its line and instance counts, to help choose a class list."""
    return classes.summarise_classes(load_knowledge_base(spark, folder).types)


def selected_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the resources directly typed as a person, organisation or place in the type file."""
    return load_knowledge_base(spark, folder).direct_classes


def instance_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return entity classes, propagated to each entity's redirects because links often target a redirect."""
    return load_knowledge_base(spark, folder).instance_classes


def class_precedence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity's highest-precedence class, used for tagging, and its number of candidate classes."""
    return load_knowledge_base(spark, folder).winners


def inherited_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve entity classes through the class hierarchy, including entities typed only with a subclass."""
    knowledge_base = load_knowledge_base(spark, folder)
    class_tree_df = parse_triples(knowledge_base.lines("class_tree"))
    return hierarchy.resolve_inherited_classes(
        knowledge_base.types, class_tree_df, knowledge_base.classes
    )


def primary_topic_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the URL of each resource's encyclopedia page."""
    return load_knowledge_base(spark, folder).addresses


def linked_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entity classes that each page links to, according to the link file."""
    return load_knowledge_base(spark, folder).linked_classes


def selected_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pages selected for conversion: those that link to an entity and have an encyclopedia URL."""
    return load_knowledge_base(spark, folder).selected_pages


def redirect_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find redirects that do not resolve to a single final page in one hop."""
    return audits.find_invalid_redirects(load_knowledge_base(spark, folder).redirects)


def redirect_closure(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Resolve each redirect chain to its final target and export a redirect file that the corpus job can read."""
    articles_df = read_table(spark, folder, "articles")
    return export_redirects(
        articles_df, get_edition(spark), get_output_folder(spark, output).path
    )


def entity_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Find entity pairs that co-occur as link targets on at least two pages."""
    knowledge_base = load_knowledge_base(spark, folder)
    return find_cooccurring_pairs(
        classes.filter_links_to_entities(
            knowledge_base.page_links, knowledge_base.entities
        )
    )


def entity_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each entity's PageRank over the full link graph, for ranking a name's candidate entities."""
    knowledge_base = load_knowledge_base(spark, folder)
    return knowledge_base.winners.join(
        pagerank(knowledge_base.page_links), "iri"
    ).select("iri", "cls", "score")


def approx_hot_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the link targets that account for at least 0.5% of all links, with approximate counts."""
    return sketches.find_frequent_targets(load_knowledge_base(spark, folder).page_links)
