"""Tests for SequenceFile, XML export and triple file sources. The malformed pages and lines are synthetic."""

from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from linkloom.functions.triples import class_name
from linkloom.operators.triples import (
    MalformedTripleError,
    find_malformed_lines,
    parse_triples,
)
from linkloom.plans.exports import convert_dump, validate_triples
from linkloom.sources.sequence_files import read_articles, write_articles
from linkloom.sources.triple_files import read_lines
from linkloom.sources.xml_export import PAGE_SEPARATOR
from tests.helpers import to_multiset, evaluate_on_text, make_df, make_knowledge_base


def make_page_xml(
    title="<title>T</title>", page_id="<id>1</id>", text="<text>a</text>"
):
    return f"<page>\n {title}{page_id}<revision><id>9</id>{text}</revision>\n</page>"


EDGE_CASE_PAGES = [
    make_page_xml(
        text='<text xml:space="preserve">  &lt;page&gt; &amp;amp; &#233;🌲\n</text>'
    ),
    make_page_xml()[:-20],
    make_page_xml(text="<text> </text>"),
    make_page_xml(text='<text deleted="deleted"/>'),
    make_page_xml(text="<text>old</text></revision><revision><text>new</text>"),
    make_page_xml(text="<text>old</text></revision><revision>"),
    make_page_xml(text="<text>a & b</text>"),
    make_page_xml(title=""),
    make_page_xml(title="<title/>"),
    make_page_xml(page_id=""),
    make_page_xml(page_id="<id>99999999999999999999</id>"),
    make_page_xml(page_id="<id>1.5</id>"),
    make_page_xml().replace("<page>", '<page kind="x">'),
    make_page_xml(
        text="<text><![CDATA[<page> a </page> <page kind='x'> <page> <!-- ]]></text>"
    ),
    make_page_xml(text="<text><![CDATA[<page><title>Quoted</title></page>]]></text>"),
    make_page_xml(text="<!-- </page> <page> --><text>a --> b</text>"),
    "<pa",
    make_page_xml()[:-7],
]
# Without a record separator, these are indistinguishable from adjacent well-formed pages.
EDGE_CASE_RECORDS = [
    make_page_xml() + make_page_xml(),
    "junk" + make_page_xml(),
    make_page_xml() + "junk",
    make_page_xml() + "<other/>",
    make_page_xml()[:-19],
    "</revision></page>",
    make_page_xml(text="<text><![CDATA[open"),
    f'<?xml version="1.0"?><!-- a -->\n{make_page_xml()} <!-- </page> --> ',
    make_page_xml().replace("page", "other"),
    "<page/>",
    "",
]


def reference_parse_pages(pages):
    for xml in pages:
        try:
            root = ElementTree.fromstring(xml)
        except ElementTree.ParseError:
            continue
        if root.tag == "page" and (title := root.findtext("title")):
            raw_id = root.findtext("id", "")
            page_id = int(raw_id) if raw_id.isdigit() and int(raw_id) < 2**63 else None
            yield page_id, title, root.findall("revision")[-1].findtext("text", "")


@pytest.mark.parametrize(
    "envelope",
    [
        "{}",
        '<?xml version="1.0"?>\n<mediawiki xml:lang="pt">\n<siteinfo><a>b</a></siteinfo>\n{}\n</mediawiki>\n',
    ],
    ids=["bare pages", "whole export"],
)
def test_dump_conversion_matches_per_page_reference_parser(
    spark, data_folder, tmp_path, envelope
):
    pages = (
        EDGE_CASE_PAGES
        + pq.read_table(data_folder / "sf0.01" / "dump_pages.parquet")[
            "page_xml"
        ].to_pylist()
    )
    (tmp_path / "dump.xml").write_text(
        envelope.format("\n".join(pages)), encoding="utf-8"
    )
    expected = list(reference_parse_pages(pages))

    converted_df = convert_dump(
        spark, f"{tmp_path}/dump.xml", f"{tmp_path}/articles", f"{tmp_path}/bad"
    )

    assert to_multiset(converted_df) == to_multiset(expected)
    assert to_multiset(read_articles(spark, f"{tmp_path}/articles")) == to_multiset(
        row[1:] for row in expected
    )
    rejected = [
        (xml.strip(),) for xml in pages if not list(reference_parse_pages([xml]))
    ]
    assert to_multiset(
        (row.page_xml.strip(),)
        for row in spark.read.parquet(f"{tmp_path}/bad").collect()
    ) == to_multiset(rejected)


def test_delimited_records_are_validated_as_whole_documents(spark, tmp_path):
    records = EDGE_CASE_PAGES + EDGE_CASE_RECORDS
    (tmp_path / "pages.xml").write_text(
        "".join(record + PAGE_SEPARATOR for record in records), encoding="utf-8"
    )
    converted_df = convert_dump(
        spark,
        f"{tmp_path}/pages.xml",
        f"{tmp_path}/articles",
        f"{tmp_path}/bad",
        PAGE_SEPARATOR,
    )
    assert to_multiset(converted_df) == to_multiset(reference_parse_pages(records))
    rejected = [(xml,) for xml in records if not list(reference_parse_pages([xml]))]
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/bad").select("page_xml")
    ) == to_multiset(rejected)


def test_sequence_files_are_read_without_python_rdd(spark, folder):
    write_articles(
        make_df(spark, "title string, body string", [("A", "a")]), folder / "articles"
    )
    lineage = (
        read_articles(spark, folder / "articles")
        ._jdf.queryExecution()
        .toRdd()
        .toDebugString()
    )
    assert "HadoopRDD" in lineage and "PythonRDD" not in lineage


@pytest.mark.parametrize(
    "rows", [[("É𝒳", "a\r\nb"), ("A", ""), ("A", ""), ("B", None)], []]
)
def test_sequence_file_round_trip_drops_only_null_rows(spark, folder, rows):
    write_articles(
        make_df(spark, "title string, body string", rows), folder / "articles"
    )
    assert to_multiset(read_articles(spark, folder / "articles")) == to_multiset(
        row for row in rows if row[1] is not None
    )


def test_parses_valid_triples_and_reports_malformed_lines(spark, tmp_path):
    lines = [
        "<a> <b> <c> .",
        '<a<>a>\t<b>  "c"@pt ; \r',
        "# a b c",
        " <a> <b> <c> .",
        '<a> <b> "c d" .',
        "",
    ]
    (tmp_path / "file.ttl").write_bytes("".join(f"{line}\n" for line in lines).encode())
    lines_df = read_lines(spark, f"{tmp_path}/file.ttl")
    assert to_multiset(parse_triples(lines_df)) == to_multiset(
        [("a", "b", "c"), ("aa", "b", '"c"@pt')]
    )
    assert to_multiset(find_malformed_lines(lines_df)) == to_multiset(
        zip(lines[3:], (4, 5, 0))
    )


def test_strict_validation_error_reports_file_and_line(spark, tmp_path):
    knowledge_base = make_knowledge_base(
        spark, wikipedia_links=["not parsed"], page_links=["cut off"]
    )
    with pytest.raises(MalformedTripleError, match="page_links: 'cut off'"):
        validate_triples(knowledge_base, f"{tmp_path}/bad", strict=True)
    assert not (tmp_path / "bad").exists()


@pytest.mark.parametrize(
    ("iri", "name"),
    [("http://a/b/Place", "Place"), ("http://a/b/", "b/"), ("/x", None)],
)
def test_class_name(spark, iri, name):
    assert evaluate_on_text(spark, class_name, iri) == name
