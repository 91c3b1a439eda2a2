"""Column expressions for the three successive representations of a link.

``{[Vila Bo|IRI]}``         a link marker in plain text: the surface form (form) and the target IRI (instance)
``<[Vila Bo|Place]>``       a typed link
``{Vila_PLACE Bo_PLACE}``   a tagged name
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    concat,
    concat_ws,
    element_at,
    instr,
    left,
    length,
    lit,
    locate,
    split,
    struct,
    substr,
    substring_index,
    transform,
    upper,
    when,
    zip_with,
)

from linkloom.edition import ENTITY_CLASSES, get_class_labels
from linkloom.functions.strings import (
    TextStep,
    regexp_find_all,
    interleave,
    let,
    recode,
    rewrite_matches,
)
from linkloom.functions.tokens import form_tokens

_MARKER = r"(?s)\{\[((?>.[^|]*)\|(?>.[^\]]*).*?)\]\}"

# Sentinel appended to the text to close any unterminated marker, so the regex never fails a match and rescans.
_END_MARKER = "{[ | ]}"

# An unclosed opening delimiter consumes the rest of the text, which keeps matching linear.
_TYPED_SPAN = r"(?s)<\[(.*?\]>|.*)"


def link_marker(form: Column, instance: Column) -> Column:
    return concat(lit("{["), form, lit("|"), instance, lit("]}"))


def marker_contents(text: Column) -> Column:
    """Extract the content of each link marker. The last element is the match closed by ``_END_MARKER``."""
    return regexp_find_all(concat(text, lit(_END_MARKER)), _MARKER, 1)


def marked_links(contents: Column) -> Column:
    """Parse the output of ``marker_contents`` into an array of ``(form, instance)`` structs, in text order."""

    def parse_marker(content: Column) -> Column:
        pipe_pos = locate("|", content, 2)
        return struct(
            left(content, pipe_pos - 1).alias("form"),
            substr(content, pipe_pos + 1).alias("instance"),
        )

    return transform(F.slice(contents, 1, array_size(contents) - 1), parse_marker)


def split_on_link_markers(text: Column, contents: Column) -> Column:
    """Split text with ``n`` link markers into the ``n + 1`` segments before, between and after them."""
    last_marker = concat(lit("{["), element_at(contents, -1), lit("]}"))
    unclosed_tail = left(last_marker, length(last_marker) - len(_END_MARKER))
    n_segments = array_size(contents)

    def restore_tail(segments: Column) -> Column:
        return concat(
            F.slice(segments, 1, n_segments - 1),
            array(concat(element_at(segments, n_segments), unclosed_tail)),
        )

    return let(split(concat(text, lit(_END_MARKER)), _MARKER), restore_tail)


def build_annotated_text(segments: Column, forms: Column, classes: Column) -> Column:
    """Reassemble text, inserting a typed link where the class is not null and the plain surface form otherwise."""

    def format_link(form: Column, entity_class: Column) -> Column:
        return coalesce(
            concat(lit("<["), form, lit("|"), entity_class, lit("]>")), form
        )

    return interleave(segments, zip_with(forms, classes, format_link))


def class_label(
    entity_class: Column, classes: Sequence[str] = ENTITY_CLASSES
) -> Column:
    """Uppercase a class name. Known names use a lookup because Spark takes seconds to load its case mappings."""
    return recode(
        entity_class, dict(zip(classes, get_class_labels(classes))), upper(entity_class)
    )


def tag_names(
    text: Column,
    classes: Sequence[str] = ENTITY_CLASSES,
    tokeniser: TextStep = form_tokens,
) -> Column:
    """Convert typed links to tagged names. Spans with no pipe or closing delimiter only have their brackets removed."""

    def tag_span(span: Column) -> Column:
        pipe_pos = instr(span, "|")

        def tag_tokens(label: Column) -> Column:
            return transform(
                tokeniser(substring_index(span, "|", 1)),
                lambda token: concat_ws("_", token, label),
            )

        tokens = let(
            class_label(
                substr(span, pipe_pos + 1, length(span) - pipe_pos - 2), classes
            ),
            tag_tokens,
        )
        return (
            when(~span.endswith("]>"), span)
            .when(pipe_pos == 0, left(span, length(span) - 2))
            .otherwise(concat(lit("{"), array_join(tokens, " "), lit("}")))
        )

    return rewrite_matches(text, _TYPED_SPAN, tag_span)
