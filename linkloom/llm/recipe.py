"""Corpus table readers and the processing settings shared by the queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from linkloom.learning.holdout import is_held_out
from linkloom.llm.mixing import MixPlan, cyclic_weights, mix_sources
from linkloom.llm.toxicity import ToxicityModel, fit_toxicity
from linkloom.llm.url_filter import UrlRule
from linkloom.sources.tables import read_with_min_parallelism, table_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
PASSAGE_WORDS = 35
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2
NUM_SHARDS = 40
URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table with its full schema."""
    path = table_path(folder, table_name)
    return read_with_min_parallelism(
        spark, path, spark.read.parquet(path).schema.toDDL()
    )


def held_out() -> Column:
    """Return a predicate for the 20% of ids held out from training. Null ids are never held out."""
    return coalesce(is_held_out(col("doc_id").cast("string")), lit(False))


def load_training_labels(
    spark: SparkSession, folder: str, label_column: str
) -> DataFrame:
    """Load ``(doc_id, label)`` from one column of the ``labels`` table, excluding held-out ids."""
    return (
        read(spark, folder, "labels")
        .filter(~held_out())
        .select("doc_id", col(label_column).alias("label"))
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    return fit_toxicity(
        read(spark, folder, "documents"), load_training_labels(spark, folder, "toxic")
    )


def plan_source_mix(documents: DataFrame) -> MixPlan:
    return mix_sources(
        documents,
        cyclic_weights(documents, SOURCE_WEIGHTS),
        BUDGET_RATIO,
        max_epochs=MAX_EPOCHS,
    )
