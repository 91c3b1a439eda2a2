"""Reader for MediaWiki XML page exports.

Spark's XML file reader searches for each page's end tag, so a truncated page would be merged with the next
one. This module splits the files into records first, then parses and validates each record independently.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    from_xml,
    get,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    rtrim,
    sort_array,
    struct,
    substring_index,
    try_element_at,
    when,
)

from linkloom.functions.strings import regexp_find_all, regex_replace_step
from linkloom.operators.columns import with_pushdown_barrier
from linkloom.storage.scratch import materialize

RECORD_SCHEMA = "page array<struct<title: string, id: string, revision: array<struct<text: string>>>>, unparsed string"

# Record separator for files with one page per record. These control characters are not allowed in XML.
PAGE_SEPARATOR = "\x1e\x1d\x1c\n"

_RECORD_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "unparsed",
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
}
_START_TAG = "<page>"
_WHITE_SPACE = " \t\r\n"
_WRAPPER_TAG = "linkloom.record"
_XML_DECLARATION = r"\A\uFEFF?<\?xml\s[^<>]*\?>"

# Tags inside comments and CDATA sections are literal text, not markup.
_COMMENT = r"<!--(?:[^-]++|-(?!-))*+"
_CDATA = r"<!\[CDATA\[(?:[^\]]++|\](?!\]>))*+"
_COMMENT_PI_OR_CDATA = rf"(?s){_COMMENT}-->|<\?.*?(?:\?>|\z)|({_CDATA})"
_CLOSED_SECTION = rf"(?s){_COMMENT}-->|{_CDATA}\]\]>|(<!\[CDATA\[.*)"
_XML_SEGMENT = rf"(?:<page(?=[\s>]))?+(?:[^<]++|{_COMMENT}-->|{_CDATA}|<(?!page[\s>]|/page\s*>))*+(?:</page\s*>)?"

# Matches the export's header and footer, and the whitespace and comments allowed between pages.
_ENVELOPE = rf"(?s)\A(?:\s++|{_COMMENT}-->|<\?xml[^>]*>|</?mediawiki[^>]*>|<siteinfo>.*</siteinfo>)*+\z"


def read_pages(
    spark: SparkSession,
    path: str,
    separator: str | None = None,
    persist: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Read a file or folder with ``parse_pages``, passing the result to ``persist`` so it is parsed only once.

    With a ``separator``, each delimited record must be exactly one page. Otherwise the files are treated as full
    exports and split on page start tags. Unexpected content between two pages becomes a separate record.
    """
    if separator:
        return persist(
            parse_pages(spark.read.text(path, lineSep=separator).toDF("page_xml"))
        )
    pos = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    records = spark.read.text(path, lineSep=_START_TAG).select(
        "value", pos.alias("place")
    )
    records = records.filter(~col("value").rlike(_ENVELOPE)).withColumn(
        "xml", concat(lit(_START_TAG), "value")
    )
    records = records.withColumn(
        "place", when(_may_be_fragment(col("xml")), col("place"))
    )

    is_complete = col("place").isNull()
    segments = explode(
        when(is_complete, _split_xml_segments(col("xml"))).otherwise(array("xml"))
    )
    pages = records.select("place", segments.alias("page_xml")).withColumn(
        "xml", when(~is_complete, col("page_xml"))
    )
    parsed = persist(parse_pages(pages, "place", "xml"))
    merged_fragments = _merge_fragments(parsed.filter(col("xml").isNotNull()))
    reassembled_pages = merged_fragments.select(
        explode(_split_xml_segments(col("xml"))).alias("page_xml")
    )
    return (
        parsed.filter(col("xml").isNull())
        .drop("place", "xml")
        .union(parse_pages(reassembled_pages))
    )


def parse_pages(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse XML records into ``(page_id, title, body, problem, page_xml, *passthrough_cols)``.

    ``body`` is the text of the page's last revision. ``problem`` is null if the record is a single well-formed
    page with a title. Otherwise it is ``ill_formed`` or ``untitled``, and ``page_xml`` holds the raw text.
    """
    # The parser stops at the end of the root element, so add a wrapper to make it read trailing content too.
    cleaned = records.withColumn(
        "content",
        regex_replace_step(_XML_DECLARATION, "", needs="<?xml")(col("page_xml")),
    )
    wrapped = concat(lit(f"<{_WRAPPER_TAG}>"), "content", lit(f"</{_WRAPPER_TAG}>"))
    parsed = with_pushdown_barrier(
        cleaned, "record", from_xml(wrapped, RECORD_SCHEMA, _RECORD_OPTIONS)
    )
    needs_strip = col("content").contains("<!") | col("content").contains("<?")
    stripped = when(
        needs_strip, regexp_replace("content", _COMMENT_PI_OR_CDATA, "$1")
    ).otherwise(col("content"))
    parsed = parsed.withColumns(
        {"page": get("record.page", 0), "outline": btrim(stripped, lit(_WHITE_SPACE))}
    )

    last_tag = substring_index("outline", "<", -1)
    is_enclosed = col("outline").rlike(r"\A<page[\s/>]") & last_tag.rlike(
        r"\A(?:/page\s*|page(?:\s[^>]*)?/)>\z"
    )
    is_well_formed = (
        col("record.unparsed").isNull()
        & array_size("record.page").eqNullSafe(1)
        & is_enclosed
    )
    reject_reason = when(~is_well_formed, "ill_formed").when(
        coalesce("page.title", lit("")) == "", "untitled"
    )
    return parsed.withColumn("problem", reject_reason).select(
        col("page.id").try_cast("bigint").alias("page_id"),
        "page.title",
        coalesce(try_element_at("page.revision.text", lit(-1)), lit("")).alias("body"),
        "problem",
        when(col("problem").isNotNull(), col("page_xml")).alias("page_xml"),
        *passthrough_cols,
    )


def filter_valid_pages(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("problem").isNull()).select("page_id", "title", "body")


def filter_rejected_pages(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("problem").isNotNull()).select("problem", "page_xml")


def _split_xml_segments(xml: Column) -> Column:
    """Split a chunk of an export into pages and any unexpected content between them."""
    return F.filter(
        regexp_find_all(xml, _XML_SEGMENT), lambda segment: ~segment.rlike(_ENVELOPE)
    )


def _ends_inside_section(xml: Column) -> Column:
    """Return true for an unclosed comment or CDATA section, false for an unmatched closing delimiter, else null."""
    rest = regex_replace_step(_CLOSED_SECTION, "$1", needs="<!")(xml)
    opens = rest.contains("<!--") | rest.contains("<![CDATA[")
    closes = rest.contains("-->") | rest.contains("]]>")
    return when(opens, True).when(closes, False)


def _may_be_fragment(xml: Column) -> Column:
    return _ends_inside_section(xml).isNotNull() | ~rtrim(
        xml, lit(_WHITE_SPACE)
    ).endswith("</page>")


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Reassemble records that were split on a start tag inside a comment or CDATA section."""
    window = Window.partitionBy("place.file_path").orderBy("place")
    pos = col("place")
    prev_pos = lag("place").over(window)
    is_adjacent = (pos["row"] == prev_pos["row"] + 1) | (
        pos["file_block_start"] != prev_pos["file_block_start"]
    )
    in_section = last(_ends_inside_section(col("xml")), True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = fragments.withColumn(
        "begins", when(in_section & is_adjacent, 0).otherwise(1)
    )
    grouped = flagged.withColumn("stretch", F.sum("begins").over(window)).groupBy(
        "place.file_path", "stretch"
    )
    return grouped.agg(
        array_join(sort_array(collect_list(struct("place", "xml")))["xml"], "").alias(
            "xml"
        )
    )
