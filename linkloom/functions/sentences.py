"""Sentence splitting and tokenisation for tagged text."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    lit,
    reverse,
    transform,
    trim,
    when,
)

from linkloom.edition import ENTITY_CLASSES, get_class_labels
from linkloom.functions.links import tag_names
from linkloom.functions.strings import any_of, regexp_find_all, let, recode
from linkloom.functions.tokens import BRACKET_NAMES, TOKEN


@dataclass(frozen=True)
class SentenceRules:
    """Default splitting and tokenisation rules: a sentence ends at any ``.``, ``!`` or ``?`` followed by a space.

    Subclass this to use a different splitter or tokeniser; see ``treebank.TreebankRules``.
    """

    classes: tuple[str, ...] = ENTITY_CLASSES

    @property
    def suffix(self) -> str:
        """Regex matching the label suffix of a tagged token."""
        return "_" + any_of(get_class_labels(self.classes))

    def tag(self, annotated_text: Column) -> Column:
        """Tokenise each typed link in the text and append its label to every token."""
        return tag_names(annotated_text, self.classes)

    def split(self, text: Column) -> Column:
        """Split tagged text into untokenised sentences, dropping blank ones."""
        return F.filter(
            F.split(text, " (?<=[.!?] )"), lambda raw_sentence: trim(raw_sentence) != ""
        )

    def tokenise(self, raw_sentence: Column) -> Column:
        """Tokenise a sentence and join the tokens with single spaces."""
        tokens = regexp_find_all(
            raw_sentence, f"(?:-[LR][RSC]B-|{TOKEN})(?:{self.suffix})?"
        )
        unescaped_tokens = transform(
            tokens, lambda token: recode(token, BRACKET_NAMES, token)
        )
        return array_join(
            when(raw_sentence.contains("B-"), unescaped_tokens).otherwise(tokens), " "
        )


def may_be_tagged(raw_sentence: Column) -> Column:
    """Cheap prefilter for ``is_tagged`` that runs before tokenisation and has no false negatives."""
    return raw_sentence.contains("_")


def is_tagged(sentence: Column) -> Column:
    """Check whether an opening brace is directly followed by a token containing an underscore."""
    return sentence.rlike(r"\{ [^ _]*_")


def last_tagged_sentence(text: Column, rules: SentenceRules) -> Column:
    """Return the last tagged sentence, or an empty string if there is none. Earlier sentences are not tokenised."""

    def keep_first_tagged(acc: Column, raw_sentence: Column) -> Column:
        tagged_sentence = let(
            rules.tokenise(raw_sentence),
            lambda sentence: when(is_tagged(sentence), sentence),
        )
        return coalesce(acc, when(may_be_tagged(raw_sentence), tagged_sentence))

    null_string = lit(None).cast("string")
    return coalesce(
        aggregate(reverse(rules.split(text)), null_string, keep_first_tagged), lit("")
    )
