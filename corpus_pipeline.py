"""Turn raw documents into training shards: toxicity filtering, deduplication, decontamination, mixing and sharding.

Each stage takes the session, the previous stage's output, and the corpus directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns, whatever their names.
Any column may contain nulls, text is never truncated, and empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from linkloom.llm import recipe
from linkloom.llm.decontamination import drop_contaminated
from linkloom.llm.sharding import shard_documents, write_shards
from linkloom.llm.simhash import drop_near_duplicates
from linkloom.llm.toxicity import drop_toxic
from linkloom.session import get_or_create_session
from linkloom.storage.files import Folder
from linkloom.storage.outputs import write_table
from linkloom.storage.scratch import create_scratch_folder, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on all training labels. Null, empty and duplicate texts are kept."""
    return drop_toxic(
        docs, recipe.train_toxicity_model(spark, sf_dir), recipe.TOXICITY_THRESHOLD
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage. Null or empty texts and uncontaminated duplicates are kept."""
    return drop_contaminated(docs, recipe.read(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the source mix. Texts without words are dropped."""
    return recipe.plan_source_mix(docs).documents(position=None)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``size``, ``shard`` and ``slot`` columns. Every row, even a duplicate, gets its own slot."""
    return shard_documents(docs, recipe.NUM_SHARDS)


STAGES = [
    ("toxicity", toxicity),
    ("simhash_near_dedup", near_dedup),
    ("benchmark_decontamination", decontamination),
    ("source_mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet for the next to read."""
    return _run_stages(spark, sf_dir, STAGES)


def write(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Run the pipeline and write the result to the new directory ``output``, with one subdirectory per shard."""
    Folder(spark, output).require_absent()
    with scratch_scope():
        write_shards(
            sharding(spark, _run_stages(spark, sf_dir, STAGES[:-1]), sf_dir), output
        )


def _run_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the stages in order. After each write, delete that stage's temporary tables and the previous output."""
    docs = recipe.read(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in stages:
        folder = create_scratch_folder(spark)
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), folder / name)
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, mix and shard a corpus for training."
    )
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="the new folder of shards")
    arguments = parser.parse_args()
    write(get_or_create_session("corpus pipeline"), arguments.corpus, arguments.output)
