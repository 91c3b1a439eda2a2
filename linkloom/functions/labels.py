"""Column expressions for labelled tokens, the input format for training NER taggers.

A sentence or document is an array of ``(token, label, begins)`` structs. ``begins`` is true for the first
token of an entity, which distinguishes adjacent entities of the same class.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    concat,
    flatten,
    format_string,
    get,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from linkloom.edition import OUTSIDE_LABEL, get_class_labels
from linkloom.functions.strings import regexp_find_all, let, recode, squeeze_spaces
from linkloom.functions.tokens import PARENTHESIS_NAMES, tokenise_text

# Maps categories in the hand-annotated gold dataset to corpus labels.
GOLD_CATEGORIES = {"PESSOA": "PERSON", "ORGANIZACAO": "ORGANISATION", "LOCAL": "PLACE"}

_GOLD_ENTITY = r'<EM CATEG="([^"<>]*)">([^<]*)</EM>'
_GOLD_TAG = r'<EM CATEG="[^"<>]*">|</EM>'


def _labelled_token(token: Column, label: Column, begins: Column) -> Column:
    return struct(token.alias("token"), label.alias("label"), begins.alias("begins"))


def _unescape_token(token: Column, word: Column) -> Column:
    return when(
        word.startswith("-"), recode(token, PARENTHESIS_NAMES, token)
    ).otherwise(token)


def sentence_labels(sentence: Column, classes: Sequence[str]) -> Column:
    """Parse a tagged sentence into labelled tokens, dropping the braces around entities."""
    suffixes = [f"_{label}" for label in get_class_labels(classes)]

    def extract_label(word: Column) -> Column:
        candidates = (
            when(word.endswith(suffix) & (word != suffix), suffix[1:])
            for suffix in suffixes
        )
        return when(word.contains("_"), coalesce(*candidates))

    def parse_words(words: Column, labels: Column) -> Column:
        def parse_word(word: Column, index: Column) -> Column:
            label = labels[index]
            token = left(word, length(word) - length(label) - 1)
            opens_entity = (word == "{") & get(labels, index + 1).isNotNull()
            closes_entity = (word == "}") & get(labels, index - 1).isNotNull()
            entity_token = _labelled_token(
                _unescape_token(token, word),
                label,
                get(words, index - 1).eqNullSafe("{"),
            )
            outside_token = _labelled_token(
                _unescape_token(word, word), lit(OUTSIDE_LABEL), lit(False)
            )
            return when(label.isNotNull(), entity_token).when(
                ~(opens_entity | closes_entity), outside_token
            )

        return array_compact(transform(words, parse_word))

    return let(
        split(sentence, " "),
        lambda words: let(transform(words, extract_label), partial(parse_words, words)),
    )


def gold_labels(markup: Column) -> Column:
    """Parse a hand-annotated document into labelled tokens. Ambiguous entities use their first category."""

    def label_tokens(text: Column, label: Column) -> Column:
        return transform(
            tokenise_text(squeeze_spaces(text)),
            lambda token, index: _labelled_token(
                token, label, (index == 0) & label.isin(*GOLD_CATEGORIES.values())
            ),
        )

    def label_segment_and_entity(segment: Column, entity: Column) -> Column:
        outside_tokens = label_tokens(
            regexp_replace(segment, _GOLD_TAG, " "), lit(OUTSIDE_LABEL)
        )
        category = substring_index(regexp_extract(entity, _GOLD_ENTITY, 1), "|", 1)
        entity_tokens = let(
            recode(category, GOLD_CATEGORIES, lit(OUTSIDE_LABEL)),
            lambda label: label_tokens(regexp_extract(entity, _GOLD_ENTITY, 2), label),
        )
        return when(entity.isNull(), outside_tokens).otherwise(
            concat(outside_tokens, entity_tokens)
        )

    segments = split(markup, _GOLD_ENTITY)
    entities = regexp_find_all(markup, _GOLD_ENTITY)
    return flatten(zip_with(segments, entities, label_segment_and_entity))


def entity_names(tokens: Column) -> Column:
    """Extract entities from labelled tokens as an array of ``(label, name)``, joining name tokens with spaces."""

    def serialise(item: Column) -> Column:
        return concat(
            when(item["begins"], format_string("\n%s\t", item["label"])).otherwise(" "),
            item["token"],
        )

    def parse_entity(line: Column) -> Column:
        label = substring_index(line, "\t", 1)
        name = substring_index(line, "\t", -1)
        return struct(label.alias("label"), name.alias("name"))

    lines = array_join(
        transform(
            F.filter(tokens, lambda item: item["label"] != OUTSIDE_LABEL), serialise
        ),
        "",
    )
    return transform(regexp_find_all(lines, r"\n([^\n]*)", 1), parse_entity)


def format_conll_block(tokens: Column, iob: bool = False) -> Column:
    """Format tokens as ``token<TAB>label`` lines. With ``iob``, prefix entity labels with ``B-`` or ``I-``."""

    def format_line(item: Column) -> Column:
        label = item["label"]
        if iob:
            prefix = (
                when(label == OUTSIDE_LABEL, "")
                .when(item["begins"], "B-")
                .otherwise("I-")
            )
            label = concat(prefix, label)
        return concat(item["token"], lit("\t"), label, lit("\n"))

    return array_join(transform(tokens, format_line), "")
