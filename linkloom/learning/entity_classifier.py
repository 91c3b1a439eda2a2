"""Predict an article's entity class from its title and text."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    inline,
    lit,
    pmod,
    regexp_replace,
    right,
    transform,
)

from linkloom.edition import Edition
from linkloom.functions.strings import let
from linkloom.functions.titles import iri_to_title
from linkloom.functions.tokens import tokenise_text
from linkloom.learning.holdout import is_held_out
from linkloom.operators.articles import article_plain_text
from linkloom.storage.scratch import materialize

# Label for resources that have types, but none of the entity classes.
OTHER_LABEL = "Other"

_NUM_HASH_FEATURES = 2**15


def build_article_labels(resolved_classes: DataFrame, types: DataFrame) -> DataFrame:
    """Return ``(iri, label)`` for every resource that has a resolved class or any type triple."""
    typed_resources = resolved_classes.select("iri", "cls").union(
        types.select("subject", lit(None))
    )
    return typed_resources.groupBy("iri").agg(
        coalesce(F.max("cls"), lit(OTHER_LABEL)).alias("label")
    )


def _hash_terms(namespace: str, terms: Column) -> Column:
    return transform(terms, lambda term: pmod(F.hash(lit(namespace), term), lit(2**20)))


def _title_features(title: Column) -> Column:
    words = tokenise_text(title)
    word_shape = regexp_replace(regexp_replace(title, r"\p{Ll}+", "a"), r"\p{Lu}+", "A")
    suffixes = transform(words, lambda word: right(word, lit(3)))
    return concat(
        _hash_terms("word", words),
        _hash_terms("ending", suffixes),
        _hash_terms("outline", array(word_shape)),
    )


def _extract_article_features(
    articles: DataFrame, edition: Edition, definition_words: int
) -> DataFrame:
    """Return one ``(iri, cues, words)`` row per IRI. 20-bit hashes bound the set sizes, however many texts share an IRI."""
    words = col("words")
    title_and_definition_features = concat(
        let(iri_to_title(col("iri"), edition), _title_features),
        _hash_terms("definition", F.slice(words, 1, definition_words)),
    )
    terms = arrays_zip(
        title_and_definition_features.alias("cue"),
        _hash_terms("text", array_distinct(words)).alias("word"),
    )
    return (
        articles.select("iri", tokenise_text(article_plain_text()).alias("words"))
        .select("iri", inline(terms))
        .groupBy("iri")
        .agg(collect_set("cue").alias("cues"), collect_set("word").alias("words"))
    )


def _build_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(
                inputCol="cues",
                outputCol="cue_vector",
                numFeatures=_NUM_HASH_FEATURES,
                binary=True,
            ),
            HashingTF(
                inputCol="words",
                outputCol="word_counts",
                numFeatures=_NUM_HASH_FEATURES,
                binary=True,
            ),
            Normalizer(inputCol="word_counts", outputCol="word_vector"),
            VectorAssembler(
                inputCols=["cue_vector", "word_vector"], outputCol="features"
            ),
            NaiveBayes(labelCol="label_no", smoothing=0.1),
        ]
    )


def predict_classes(
    articles: DataFrame, labels: DataFrame, edition: Edition, definition_words: int = 10
) -> DataFrame:
    """Return ``(iri, label, held_out, predicted)`` for each IRI, given articles that are split at their links.

    Trains a naive Bayes model on the labelled articles that are not held out. The model uses the full text, and
    also the first ``definition_words`` words as separate features, since they define the article's subject.
    """
    label = col("label")
    examples = _extract_article_features(articles, edition, definition_words).join(
        labels, "iri", "left"
    )
    examples = materialize(
        examples.withColumn("held_out", label.isNotNull() & is_held_out(col("iri")))
    )
    train_examples = examples.filter(label.isNotNull() & ~col("held_out"))
    class_names = sorted(train_examples.agg(collect_set(label)).first()[0])
    if not class_names:
        return examples.select(
            "iri", "label", "held_out", lit(OTHER_LABEL).alias("predicted")
        )
    class_names_col = lit(class_names)
    model = _build_pipeline().fit(
        train_examples.withColumn(
            "label_no", array_position(class_names_col, label) - 1
        )
    )
    predicted = get(class_names_col, col("prediction").cast("int"))
    return model.transform(examples).select(
        "iri", "label", "held_out", predicted.alias("predicted")
    )
