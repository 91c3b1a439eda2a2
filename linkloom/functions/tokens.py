"""Regex-based tokenisation of words and punctuation.

A token is either a run of letters, marks, numbers and underscores, optionally joined by single hyphens or
apostrophes, or any other single non-space character.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, transform

from linkloom.functions.strings import regexp_find_all, recode

WORD_CHARACTER = r"[\p{L}\p{M}\p{N}_]"
TOKEN = rf"{WORD_CHARACTER}+(?:[-'’]{WORD_CHARACTER}+)*+|[^ ]"

# Penn Treebank escape sequences for brackets.
BRACKET_NAMES = {
    "-LRB-": "(",
    "-RRB-": ")",
    "-LSB-": "[",
    "-RSB-": "]",
    "-LCB-": "{",
    "-RCB-": "}",
}
PARENTHESIS_NAMES = {
    name: bracket for name, bracket in BRACKET_NAMES.items() if bracket in "()"
}


def tokenise_text(text: Column) -> Column:
    return regexp_find_all(text, TOKEN)


def first_token(text: Column) -> Column:
    """Return the first token of the text, or an empty string if there is none."""
    return regexp_extract(text, TOKEN, 0)


def form_tokens(form: Column) -> Column:
    """Tokenise a surface form for tagging, replacing parentheses with their Treebank escape sequences."""
    escapes = {bracket: name for name, bracket in PARENTHESIS_NAMES.items()}
    return transform(tokenise_text(form), lambda token: recode(token, escapes, token))
