"""Fuzz tests that compare each parsing rule with a simple reference implementation on synthetic delimiter strings."""

import random
import re
from itertools import accumulate

from pyspark.sql.functions import col, lit

from linkloom.functions import markup
from linkloom.functions.arrays import array_scan
from linkloom.operators.articles import split_at_links
from linkloom.sources.xml_export import parse_pages, filter_valid_pages
from tests.helpers import to_multiset, apply_steps, make_df
from tests.test_sources import make_page_xml, reference_parse_pages


def random_texts(fragments, count=4000, fragment_limit=14):
    rng = random.Random(len(fragments))
    return sorted(
        {
            "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
            for _ in range(count)
        }
    )


def test_array_scan_matches_accumulate_across_block_boundaries(spark):
    df = make_df(
        spark,
        "items array<int>",
        [(list(range(size)),) for size in (0, 1, 127, 128, 129, 1000)],
    )
    for items, sums in df.select(
        "items", array_scan(col("items"), lit(5), lambda acc, x: acc + x)
    ).collect():
        assert sums == list(accumulate(items, initial=5))


def test_block_replacement_matches_quadratic_reference_regexes(spark):
    def reference_replace_blocks(text):
        text = re.sub(r"<ref(\s[^>]*)?/>", " ", re.sub("(?s)<!--.*?-->", "", text))
        for tag, replacement in (
            ("ref", " "),
            ("source", markup.SOURCE_PLACEHOLDER),
            ("math", markup.MATH_PLACEHOLDER),
        ):
            text = re.sub(rf"(?s)<{tag}(/?>|\s[^>]*>).*?</{tag}>", replacement, text)
        return text

    texts = random_texts(
        [
            "<ref",
            "<ref ",
            "</ref>",
            "<math",
            "</math>",
            "<!--",
            "-->",
            *"<>/ \n-$é",
            "/>",
        ]
    )
    assert apply_steps(spark, markup.BLOCKS, texts) == {
        text: reference_replace_blocks(text) for text in texts
    }


def test_split_at_links_matches_quadratic_reference_regex(spark):
    texts = random_texts(["{[", "{[", "]}", "]}", *"||{[]} a😀"])
    df = make_df(spark, "source string, text string", zip(texts, texts))
    for text, gaps, links in split_at_links(df).collect():
        parts = re.split(r"\{\[(.+?)\|(.+?)\]\}", text)
        assert (gaps, links) == (parts[::3], list(zip(parts[1::3], parts[2::3]))), text


def test_malformed_page_validation_matches_reference_xml_parser(spark):
    rng, records = random.Random(0), []
    noise_fragments = [
        "<!--",
        "-->",
        "<!-- </page> -->",
        "<![CDATA[",
        "]]>",
        "<?a b?>",
        "</page>",
        "<b/>",
        " ",
        "x",
        "&",
    ]
    for page_id in range(3000):
        parts = [
            "",
            make_page_xml(page_id=f"<id>{page_id}</id>", text="<text>a</text>{}"),
            "",
            "",
        ]
        for index in rng.choices([0, 2, 3], k=rng.randrange(4)):
            parts[index] += rng.choice(noise_fragments)
        records.append("".join(parts[:3]).format(parts[3]))
    pages = filter_valid_pages(
        parse_pages(make_df(spark, "page_xml string", zip(records)))
    )
    assert to_multiset(pages) == to_multiset(reference_parse_pages(records))
