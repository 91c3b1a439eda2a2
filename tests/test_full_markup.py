"""Tests for the full markup grammar. All malformed markup is synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import regexp_replace
from linkloom.operators.audits import find_residual_markup
from linkloom.queries.markup import full_markup_text
from tests.odd_rows import iri


def link_marker(form, title):
    return f"{{[{form}|{iri(title)}]}}"


CASES = {
    "prose": ("Só prosa, com a < b e a|b.", "Só prosa, com a < b e a|b."),
    "null": (None, None),
    "redirect in any spelling": (" #redirecionamento [[Ka]]", ""),
    "nested templates": ("a {{b|{{c|{{{1}}}}}|{d}x}} e", "a e"),
    "unclosed template": ("a {{b {{c}} d", "a b d"),
    "deep templates": ("a " + "{{x|k=v " * 40 + "}}" * 40 + " b", "a b"),
    "very deep templates": ("a " + "{{x" * 50_000 + "}}" * 50_000 + " b", "a b"),
    "template inside a parameter": ("{{a|{{{b|{{c}}}}}}} d {{e|{{{f|{{{g}}}}}}}}", "d"),
    "extension elements": (
        "<templatestyles src=x />a<mapframe>{}</mapframe><style>p{}</style> b",
        "a b",
    ),
    "bracket in an attribute": ('<span title="a>b">c</span>', "c"),
    "stray closer": ("a }} b {{c}} d {{ e", "a b d e"),
    "deep images": ("a " + "[[Imagem:x|y " * 40 + "]]" * 40 + " b", "a b"),
    "image after an unclosed link": ("[[a [[Imagem:x|[[b]]]] c", "a c"),
    "deep tables": ("{| x\n| a\n" * 40 + "|}\n" * 40 + "| b", "a " * 40 + "| b"),
    "verbatim": (
        "<nowiki>[[a]] {{b}} ''c'' <!-- d --> &amp;</nowiki>",
        "[[a]] {{b}} ''c'' <!-- d --> &",
    ),
    "verbatim lines": ("<pre>\n== a ==\n* b</pre>", "== a == * b"),
    "verbatim in a comment": ("a<!-- <nowiki> -->b", "ab"),
    "footnotes in any case": (
        "a<REF name=x>b</REF><ref name=y /> c<references/>",
        "a c",
    ),
    "unclosed footnote": ("a<ref>b\nc<ref>d</ref> e", "a c e"),
    "code and formulas": (
        "a<syntaxhighlight>{{</syntaxhighlight><math>}}</math>",
        "a Source code. math expression",
    ),
    "nested tables": (
        "{|\n| a\n {| x\n | w=1 | b || c\n |}\n| d\n|}\n| e",
        "a b c d | e",
    ),
    "unclosed table": ("{|\n! a\n|-\n| b", "a b"),
    "image with nested links": (
        "a[[Imagem:x|[[b|[[c]]]] [http://d.example e]]] f",
        "a f",
    ),
    "categories and languages": ("a[[Categoria:B]][[en:C]]", "a"),
    "link to a category": (
        "[[:Categoria:B]]",
        link_marker("Categoria:B", "Categoria:B"),
    ),
    "link suffix": (
        "[[vila]]s e [[Ka|kã]]es.",
        f"{link_marker('vilas', 'Vila')} e {link_marker('kães', 'Ka')} .",
    ),
    "link section": (
        "[[vila_ Bo#Rio|rio]] [[#Notas|aqui]]",
        f"{link_marker('rio', 'Vila Bo')} aqui",
    ),
    "empty label": ("[[Bo (vila)|]]", link_marker("Bo", "Bo (vila)")),
    "bar and emphasis in a label": ("[[Ka|'''a'''|b]]", link_marker("a b", "Ka")),
    "unclosed link": ("[[a b", "a b"),
    "inline and block tags": ("km<sup>2</sup> a<br/>b <div>c", "km2 a b c"),
    "entities": (
        "&eacute;&#233;&#x1F332;&nbsp;&amp;lt; &nada; &#55296;",
        "éé🌲 &lt; &nada; &#55296;",
    ),
    "entity in a target": ("[[A &amp; B]]", link_marker("A & B", "A & B")),
    "rules and switches": ("a\n----\n__NOTOC__b", "a b"),
    "marker look-alikes": (
        "{[0]} <[a]> [[Ka]]",
        "{ [0] } < [a] > " + link_marker("Ka", "Ka"),
    ),
    "empty link between brackets": ("{[[]][a", "{ [a"),
    "brackets in a label": (
        "[[Ka|a [b] c]] [[Ka|d [e]]]",
        f"{link_marker('a [b] c', 'Ka')} {link_marker('d [e]', 'Ka')}",
    ),
    "line feed in a label": ("[[Ka|a\nb]]", link_marker("a b", "Ka")),
    "short word before a colon": ("[[rio:Bo|Bo]]", link_marker("Bo", "Rio:Bo")),
    "long language codes": ("a[[simple:Foo]][[zh-min-nan:Foo]][[EN:Foo]]", "a"),
    "comparisons are no tags": ("se x<y e z>w", "se x<y e z>w"),
    "address schemes": (
        "[ftp://a.example b] [//c.example d] [mailto:e@f.example g] [h:i j]",
        "b d g [h:i j]",
    ),
    "heading elements": (
        "<h2>Titulo</h2>Uma frase.\n<H3 id=x>Aberto\nOutra.",
        "Uma frase. Outra.",
    ),
    "paragraph with emphasis, links and footnotes": (
        "A '''[[Serra Bo|serra]]''' tem [[lago]]s<ref name=a>{{citar|t={{en}} [[Ka]]}}</ref> frios.<ref name=a/>",
        f"A {link_marker('serra', 'Serra Bo')} tem {link_marker('lagos', 'Lago')} frios.",
    ),
    "long table": (
        "{|\n" + "| a || b\n|-\n" * 20_000 + "|}",
        " ".join(["a b"] * 20_000),
    ),
}


def test_link_markers_are_well_formed_for_malformed_markup(spark, snapshot):
    text_without_markers = regexp_replace(
        "text", r"\{\[[^|]+\|http://[^ |\]]+\]\}", " "
    )
    assert (
        full_markup_text(spark, snapshot)
        .filter(text_without_markers.rlike(r"[{<]\[|\][}>]"))
        .collect()
        == []
    )
