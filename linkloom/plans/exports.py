"""Export jobs for downstream tools. Each returns the rows it wrote and fails if its output folder exists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from linkloom.edition import Edition
from linkloom.functions.labels import format_conll_block
from linkloom.operators import names, redirects
from linkloom.operators.sentences import explode_tokens
from linkloom.operators.triples import require_well_formed
from linkloom.plans.corpus import CorpusPlan
from linkloom.plans.knowledge import KnowledgeBase
from linkloom.sources import sequence_files, xml_export
from linkloom.sources.triple_files import REDIRECTS, triple_path
from linkloom.storage.files import Folder
from linkloom.storage.outputs import write_lines, write_table
from linkloom.storage.scratch import materialize


def _create_output_folder(spark: SparkSession, path: str) -> Folder:
    folder = Folder(spark, path)
    folder.require_absent()
    return folder


def convert_dump(
    spark: SparkSession,
    dump_path: str,
    output_path: str,
    quarantine_path: str,
    separator: str | None = None,
) -> DataFrame:
    """Convert an XML export to article sequence files, writing invalid pages to a table at ``quarantine_path``."""
    output_folder = _create_output_folder(spark, output_path)
    quarantine_folder = _create_output_folder(spark, quarantine_path)
    pages = xml_export.read_pages(spark, dump_path, separator)
    write_table(xml_export.filter_rejected_pages(pages), quarantine_folder)
    valid_pages = xml_export.filter_valid_pages(pages)
    sequence_files.write_articles(valid_pages, output_folder)
    return valid_pages


def validate_triples(
    knowledge: KnowledgeBase, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Write malformed lines from the four triple files to a table. In strict mode, fail if there are any."""
    rejects = knowledge.rejects()
    if strict:
        require_well_formed(rejects)
    return write_table(rejects, quarantine_path)


def export_alternative_names(
    plan: CorpusPlan, output_path: str, single_file: bool = False
) -> DataFrame:
    """Write ``alt_names_LANGUAGE.ttl`` with one label triple per linked name, globally sorted by resource."""
    folder = _create_output_folder(
        plan.articles.sparkSession,
        triple_path(output_path, "alt_names", plan.edition.language),
    )
    # Materialize first: a global sort samples its input, which would convert the articles a second time.
    labels = names.with_label_line(
        materialize(names.extract_alternative_names(plan.links))
    )
    sorted_labels = labels.orderBy("instance", "form")
    write_lines(
        sorted_labels.coalesce(1) if single_file else sorted_labels, "line", folder
    )
    return labels


def export_gazetteer(plan: CorpusPlan, output_path: str) -> DataFrame:
    """Write the table ``gazetteer_LANGUAGE`` with the columns ``(name, iri, cls)``."""
    return write_table(
        plan.gazetteer, f"{output_path}/gazetteer_{plan.edition.language}"
    )


def export_linked_texts(plan: CorpusPlan, output_path: str) -> DataFrame:
    """Write texts and their link spans as JSON Lines for training entity linkers. Return one row per span."""
    folder = _create_output_folder(plan.articles.sparkSession, output_path)
    texts = materialize(
        names.build_linked_texts(
            plan.stored, plan.knowledge.winners, plan.knowledge.redirects
        )
    )
    folder.publish(texts.write.json)
    return texts.select("iri", inline("spans"))


def export_columns(
    labelled_df: DataFrame, output_path: str, iob: bool = False
) -> DataFrame:
    """Write labelled ``tokens`` arrays in CoNLL format: one token per line and a blank line after each array.

    Each array is written as a single record, so its lines stay together and in order without a shuffle.
    """
    folder = _create_output_folder(labelled_df.sparkSession, output_path)
    materialized_df = materialize(labelled_df)
    write_lines(materialized_df, format_conll_block(col("tokens"), iob), folder)
    return explode_tokens(materialized_df)


def export_redirects(
    articles: DataFrame, edition: Edition, triples_path: str
) -> DataFrame:
    """Write the transitive redirect file under ``triples_path``. Cyclic chains are omitted from the file."""
    folder = _create_output_folder(
        articles.sparkSession, triple_path(triples_path, REDIRECTS, edition.language)
    )
    chains = redirects.resolve_redirect_chains(
        redirects.extract_redirect_hops(articles, edition)
    )
    write_lines(
        chains.filter(col("target").isNotNull()),
        redirects.format_redirect_line(edition),
        folder,
    )
    return chains
