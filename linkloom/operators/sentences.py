"""Split typed articles into sentences and labelled tokens."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, size

from linkloom.functions.labels import gold_labels, sentence_labels
from linkloom.functions.sentences import (
    SentenceRules,
    is_tagged,
    last_tagged_sentence,
    may_be_tagged,
)
from linkloom.operators.columns import (
    cached_expression,
    explode_with_position,
    with_pushdown_barrier,
)


def _other_columns(df: DataFrame, excluded_col: str) -> list[str]:
    return [column for column in df.columns if column != excluded_col]


def _tag_text(text: Column, rules: SentenceRules) -> Column:
    return rules.tag(text)


def tag_articles(typed_articles: DataFrame, rules: SentenceRules) -> DataFrame:
    """Rewrite the typed links in ``text`` as brace-delimited groups of labelled tokens."""
    return typed_articles.withColumn(
        "text", cached_expression(typed_articles, _tag_text, "text", rules)
    )


def _split_text(tagged_articles: DataFrame, rules: SentenceRules) -> DataFrame:
    return explode_with_position(
        tagged_articles,
        rules.split(col("text")),
        "sentence_no",
        "sentence",
        *_other_columns(tagged_articles, "text")
    )


def _tokenise_sentences(raw_sentences: DataFrame, rules: SentenceRules) -> DataFrame:
    sentences = with_pushdown_barrier(
        raw_sentences, "sentence", rules.tokenise(col("sentence"))
    )
    return sentences.withColumn("tagged", is_tagged(col("sentence")))


def split_into_sentences(tagged_articles: DataFrame, rules: SentenceRules) -> DataFrame:
    """Replace ``text`` with ``(sentence_no, sentence, tagged)``, one row per sentence."""
    return _tokenise_sentences(_split_text(tagged_articles, rules), rules)


def tagged_sentences(tagged_articles: DataFrame, rules: SentenceRules) -> DataFrame:
    """Replace ``text`` with ``(sentence_no, sentence)``, one row per sentence that contains an entity."""
    candidates = _split_text(tagged_articles, rules).filter(
        may_be_tagged(col("sentence"))
    )
    return _tokenise_sentences(candidates, rules).filter("tagged").drop("tagged")


def last_sentences(tagged_articles: DataFrame, rules: SentenceRules) -> DataFrame:
    """Replace ``text`` with ``sentence``: the last sentence that contains an entity, or an empty string."""
    return with_pushdown_barrier(
        tagged_articles,
        "sentence",
        cached_expression(tagged_articles, last_tagged_sentence, "text", rules),
    ).drop("text")


def count_sentences_by_corpus(corpora: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per distinct ``sentence``, with an occurrence count column for each corpus."""
    corpus_dfs = (
        df.select("sentence", lit(name).alias("corpus")) for name, df in corpora.items()
    )
    count_cols = (count_if(col("corpus") == name).alias(name) for name in corpora)
    return reduce(DataFrame.union, corpus_dfs).groupBy("sentence").agg(*count_cols)


def label_sentences(sentences: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Replace ``sentence`` with ``tokens``, an array of labelled tokens."""
    tokens = cached_expression(sentences, sentence_labels, "sentence", tuple(classes))
    return sentences.withColumn("tokens", tokens).drop("sentence")


def label_gold_documents(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``(gold_id, *passthrough_cols, tokens)`` for each hand-annotated document with at least one token."""
    labelled = with_pushdown_barrier(
        documents, "tokens", cached_expression(documents, gold_labels, "markup")
    )
    return labelled.filter(size("tokens") > 0).select(
        "gold_id", *passthrough_cols, "tokens"
    )


def explode_tokens(labelled: DataFrame) -> DataFrame:
    """Replace ``tokens`` with ``(token_no, token, label, begins)``, one row per token."""
    passthrough_cols = _other_columns(labelled, "tokens")
    return explode_with_position(
        labelled, "tokens", "token_no", "item", *passthrough_cols
    ).select(*passthrough_cols, "token_no", "item.*")
