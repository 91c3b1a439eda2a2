"""Convert wiki markup to plain text, preserving internal links.

The conversion is a sequence of steps, each a single left-to-right pass over the text. Nested or unclosed
markup is left unchanged; see ``full_markup`` for the steps that handle it.
"""

import operator
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    regexp_replace,
    struct,
    substr,
    substring_index,
    when,
)

from linkloom.edition import Edition
from linkloom.functions.links import link_marker
from linkloom.functions.strings import (
    TextStep,
    any_of,
    let,
    replace_literals,
    rewrite_lines,
    rewrite_matches,
    span_replace_step,
    squeeze_spaces,
    regex_replace_step,
)
from linkloom.functions.titles import title_iri

# Placeholder text for code blocks and formulas.
SOURCE_PLACEHOLDER = "Source code."
MATH_PLACEHOLDER = "math expression"

# English and Portuguese namespaces for embedded images.
IMAGE_NAMESPACES = ("File", "Image", "Ficheiro", "Imagem", "Arquivo")

_TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))
_INTERNAL_LINK = r"\[\[([^\[\]\n]*)\]\]"
_IMAGE = (
    rf"\[\[(?i:{any_of(IMAGE_NAMESPACES)}):(?:(?>[^\[\]]+)|\[\[[^\[\]]*+\]\])*+\]\]"
)
_HEADING_OR_BULLETS = r"(?d)\A(?:=.*=[ \t\r]*\z|[*#:;]+)"
_CELL_ATTRIBUTE = r"(?:[^|!\[]++|!(?!!)|\[(?!\[))*+\|(?!\|)"
_CELL_START = rf"(?:\|\||!!)(?:{_CELL_ATTRIBUTE})?"
# Group 1 captures the text before the self-closing tag, consuming other ref tags whole to avoid rescanning them.
_EMPTY_FOOTNOTE = (
    r"\G((?:(?>[^<]+)|<ref\s[^>]*+(?!(?<=/)>)|<(?!ref(?:\s|/>)))*+)<ref[^>]*+>"
)


def _replace_element(tag_name: str, replacement: str) -> TextStep:
    return span_replace_step(
        rf"<{tag_name}(?=/?>|\s)",
        f"</{tag_name}>",
        replacement,
        rest_of_opener="[^>]*+>",
    )


def flatten_tables(text: Column) -> Column:
    """Blank out table delimiter lines and replace the other table lines with their space-separated cell contents."""

    def extract_cells(line: Column, start: int) -> Column:
        # Prepend a separator so the first cell's attribute is stripped like the others.
        row = concat(lit("||"), substr(line, lit(start)))
        return substr(regexp_replace(row, _CELL_START, " "), lit(2))

    def flatten_line(line: Column) -> Column:
        return (
            when(
                line.startswith("{|") | line.startswith("|}") | line.startswith("|-"),
                "",
            )
            .when(line.startswith("|+"), extract_cells(line, 3))
            .when(line.startswith("|") | line.startswith("!"), extract_cells(line, 2))
            .otherwise(line)
        )

    return rewrite_lines(text, flatten_line)


def _strip_headings_and_bullets(text: Column) -> Column:
    def strip_line(line: Column) -> Column:
        has_markup_prefix = reduce(operator.or_, map(line.startswith, "=*#:;"))
        return when(
            has_markup_prefix, regexp_replace(line, _HEADING_OR_BULLETS, "")
        ).otherwise(line)

    return rewrite_lines(text, strip_line)


def _replace_nbsp(text: Column) -> Column:
    return replace_literals(text, {"&nbsp;": " "})


def parse_link(content: Column) -> Column:
    """Parse the text inside a link's brackets into a trimmed ``target`` and ``label``; either may be empty."""
    target = substring_index(content, "|", 1)
    label = substr(content, length(target) + 2)
    trim_chars = lit(_TRIM_CHARS)
    return struct(
        btrim(target, trim_chars).alias("target"),
        btrim(label, trim_chars).alias("label"),
    )


def mark_links(edition: Edition) -> TextStep:
    """Return a step that rewrites ``[[target|label]]`` as a link marker with a space on each side."""

    def to_marker(link: Column) -> Column:
        target, label = link["target"], link["label"]
        surface_form = when(label == "", target).otherwise(label)
        iri = title_iri(when(target == "", label).otherwise(target), edition)
        return when(
            surface_form != "",
            concat(lit(" "), link_marker(surface_form, iri), lit(" ")),
        )

    return lambda text: rewrite_matches(
        text, _INTERNAL_LINK, lambda content: let(parse_link(content), to_marker)
    )


BLOCKS = (
    span_replace_step("<!--", "-->", ""),
    regex_replace_step(_EMPTY_FOOTNOTE, "$1 ", needs="/>"),
    _replace_element("ref", " "),
    _replace_element("source", SOURCE_PLACEHOLDER),
    _replace_element("math", MATH_PLACEHOLDER),
)
IMAGES = (regex_replace_step(_IMAGE, ""),)
TEMPLATES = (
    regex_replace_step(r"(?s)\{\{(?:(?>[^}]*).*?\}\}|(.*))", "$1", needs="{{"),
)
HEADINGS_AND_LISTS = (_strip_headings_and_bullets,)
TABLES = (flatten_tables,)
TAGS = regex_replace_step(r"</?[A-Za-z][^<>]*>", " ", needs="<")
EXTERNAL_LINKS = regex_replace_step(
    r"\[https?://[^\[\]\n ]*+(?: ([^\[\]\n]*+))?\]", "$1", needs="[http"
)
INLINE = (
    TAGS,
    regex_replace_step("''+", " ", needs="''"),
    _replace_nbsp,
    EXTERNAL_LINKS,
)


@cache
def basic_grammar(edition: Edition) -> tuple[TextStep, ...]:
    """Return all conversion steps in execution order."""
    cleanup_steps = (
        *BLOCKS,
        *IMAGES,
        *TEMPLATES,
        *HEADINGS_AND_LISTS,
        *TABLES,
        *INLINE,
    )
    return (*cleanup_steps, mark_links(edition), squeeze_spaces)
