"""Column expressions for page titles, knowledge base IRIs and redirect pages."""

import operator
import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, substr, trim, when

from linkloom.edition import Edition
from linkloom.functions.strings import any_of, replace_literals

# Characters that the knowledge base percent-encodes in IRIs.
ENCODED_CHARACTERS = '"#%<>?[\\]^`{|}'

# English and Portuguese redirect keywords recognised by the wiki itself.
WIKI_REDIRECT_KEYWORDS = ("#REDIRECT", "#REDIRECIONAMENTO")


def title_iri(title: Column, edition: Edition) -> Column:
    """Build a page's IRI, replacing spaces with underscores and percent-encoding only ``ENCODED_CHARACTERS``."""
    # Escape the percent sign first to avoid double-encoding the other characters.
    escapes = {
        character: f"%{ord(character):02X}" for character in "%" + ENCODED_CHARACTERS
    }
    needs_escaping = title.rlike(f"[{re.escape(ENCODED_CHARACTERS)}]")
    escaped = when(needs_escaping, replace_literals(title, escapes)).otherwise(title)
    return concat(lit(edition.resource_prefix), replace_literals(escaped, {" ": "_"}))


def iri_to_title(iri: Column, edition: Edition) -> Column:
    """Extract the title from a page's IRI, replacing underscores with spaces."""
    return replace_literals(
        substr(iri, lit(len(edition.resource_prefix) + 1)), {"_": " "}
    )


def starts_with_redirect(text: Column, edition: Edition) -> Column:
    """Check whether the text starts with one of the edition's redirect keywords (case-sensitive)."""
    return reduce(
        operator.or_, map(text.startswith, edition.redirect_keywords), lit(False)
    )


def redirect_pattern(edition: Edition) -> str:
    """Build a regex for the wiki's and edition's redirect keywords, ignoring ASCII case. Group 1 is the target."""
    return rf"(?i)\A *{any_of({*WIKI_REDIRECT_KEYWORDS, *edition.redirect_keywords})} *\[\[([^\]|#]*)"


def extract_redirect_title(body: Column, edition: Edition) -> Column:
    """Return the target title of a redirect page, or an empty string for other pages."""
    return trim(regexp_extract(body, redirect_pattern(edition), 1))
