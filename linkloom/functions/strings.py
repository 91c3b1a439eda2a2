"""Helpers for building string column expressions.

Many functions in this package reference their argument more than once. Pass a plain column or a
lambda variable, or bind an expensive expression with ``let`` first, so that it is evaluated only once.

Patterns that scan long runs of text use the atomic group ``(?>[^x]+)``, which is equivalent to ``[^x]++``
but faster in Java.
"""

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    create_map,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
    zip_with,
)

TextStep = Callable[[Column], Column]

# Matches a run of control or separator characters, except a single space, which is already normalised.
_IRREGULAR_SPACE = r"[\p{Cc}\p{Z}](?:[\p{Cc}\p{Z}]+|(?<! ))"


def let(value: Column, func: TextStep) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return get(transform(array(value), lambda x: func(x)), 0)


def any_of(literals: Iterable[str]) -> str:
    """Build a regex alternation of the given literals that prefers the longest match."""
    longest_first = sorted(literals, key=lambda literal: (-len(literal), literal))
    return f"(?:{'|'.join(map(re.escape, longest_first))})"


def regexp_find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract the given capture group from every match, from left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def replace_literals(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace each key with its value, applying the replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def recode(value: Column, mapping: Mapping[str, str], default: Column) -> Column:
    """Look up ``value`` by exact match in a small mapping, falling back to ``default``."""
    lookup_map = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return coalesce(lookup_map[value], default)


def interleave(segments: Column, inserts: Column) -> Column:
    """Concatenate ``n + 1`` text segments with ``n`` strings inserted between them."""
    return concat_ws(
        "",
        zip_with(
            segments, inserts, lambda segment, insert: concat_ws("", segment, insert)
        ),
    )


def rewrite_matches(text: Column, pattern: str, rewrite: TextStep) -> Column:
    """Replace each match with ``rewrite`` applied to its first capture group, which ``regexp_replace`` cannot do."""
    replacements = transform(
        regexp_find_all(text, pattern, 1), lambda match: rewrite(match)
    )
    return when(text.isNotNull(), interleave(split(text, pattern), replacements))


def rewrite_lines(text: Column, rewrite: TextStep) -> Column:
    """Apply ``rewrite`` to each line. This avoids a line-anchored regex, which would be tried at every character."""
    return array_join(transform(split(text, "\n"), lambda line: rewrite(line)), "\n")


def regex_replace_step(
    pattern: str, replacement: str, needs: str | None = None
) -> TextStep:
    """Return a step that replaces every match of ``pattern``.

    ``needs`` is a substring that every match must contain. Checking for it is about ten times cheaper than
    running the regex, so texts without it are returned unchanged.
    """

    def step(text: Column) -> Column:
        replaced = regexp_replace(text, pattern, replacement)
        return (
            replaced
            if needs is None
            else when(text.contains(needs), replaced).otherwise(text)
        )

    return step


def span_replace_step(
    opener: str, closer: str, replacement: str, rest_of_opener: str = ""
) -> TextStep:
    """Return a step that replaces each span from the regex ``opener`` through the next literal ``closer``.

    ``opener`` must start with ``<``. If one opening tag is unclosed, all later ones are too, so each match is
    anchored at the end of the previous one and tries only the next opening tag. This keeps matching linear.
    """
    prefix = rf"\G((?:(?>[^<]+)|(?!{opener})<)*+)"
    return regex_replace_step(
        f"(?s){prefix}{opener}{rest_of_opener}.*?{re.escape(closer)}",
        f"$1{replacement}",
        closer,
    )


def squeeze_spaces(text: Column) -> Column:
    """Collapse each run of control or separator characters into a single space and trim the result."""
    return trim(regexp_replace(text, _IRREGULAR_SPACE, " "))
