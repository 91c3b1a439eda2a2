"""Tests for link notations, tokenization, sentence splitting and labels."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_count

from linkloom.edition import ENTITY_CLASSES, sort_by_precedence
from linkloom.functions.labels import format_conll_block, gold_labels, sentence_labels
from linkloom.functions.links import tag_names
from linkloom.functions.sentences import SentenceRules, last_tagged_sentence
from linkloom.functions.tokens import form_tokens
from linkloom.functions.treebank import TreebankRules
from linkloom.operators.annotation import annotate
from linkloom.operators.articles import split_at_links
from linkloom.operators.sentences import split_into_sentences, tag_articles
from linkloom.queries.annotation import article_sentences, treebank_sentences
from tests.helpers import to_multiset, evaluate_on_text, make_df


def sentences(spark, rules, annotated_text):
    tagged_df = tag_articles(make_df(spark, "text string", [(annotated_text,)]), rules)
    return [row.sentence for row in split_into_sentences(tagged_df, rules).collect()]


@pytest.mark.parametrize(
    ("text", "links", "gaps"),
    [
        ("{[A|I1]} x {[B|I2]}", [("A", "I1"), ("B", "I2")], ["", " x ", ""]),
        ("{[x|y|z]}", [("x", "y|z")], ["", ""]),
        ("{[|x]} a {[A|B]} {[c", [("|x]} a {[A", "B")], ["", " {[c"]),
        ("a {[b|c", [], ["a {[b|c"]),
        ("{[A|B]} {[0]} {[c|]} {[", [("A", "B")], ["", " {[0]} {[c|]} {["]),
        ("{[ | ]}", [(" ", " ")], ["", ""]),
        ("", [], [""]),
        (None, None, None),
    ],
)
def test_split_at_links_parses_link_markers(spark, text, links, gaps):
    assert split_at_links(make_df(spark, "text string", [(text,)])).first() == (
        gaps,
        links,
    )


def test_annotation_keeps_all_rows_of_an_iri_with_a_typed_link(spark):
    rows = [
        (1, "a", "{[$1\\|P]} e {[x|none]}"),
        (2, "a", "no links"),
        (3, "b", "{[x|none]}"),
    ]
    articles = split_at_links(
        make_df(spark, "article_id long, iri string, text string", rows)
    )
    resolved_classes = make_df(spark, "iri string, cls string", [("P", "Place")])
    annotated_row = (1, "a", "<[$1\\|Place]> e x")
    assert to_multiset(annotate(articles, resolved_classes)) == to_multiset(
        [annotated_row, (2, "a", "no links")]
    )
    assert to_multiset(
        annotate(articles, resolved_classes, pool_by_iri=False)
    ) == to_multiset([annotated_row])


def test_longer_class_names_take_precedence_regardless_of_input_order():
    assert sort_by_precedence(["Work", "Place", "Species", "Event", "Work"]) == (
        "Species",
        "Event",
        "Place",
        "Work",
    )
    assert sort_by_precedence(reversed(ENTITY_CLASSES)) == ENTITY_CLASSES


def test_form_tokens(spark):
    assert (
        evaluate_on_text(spark, form_tokens, "d'Alvu-Breta S.A. (sul)")
        == "d'Alvu-Breta S . A . -LRB- sul -RRB-".split()
    )


@pytest.mark.parametrize(
    ("typed", "tagged"),
    [
        ("x <[Vila Bo|Place]> y", "x {Vila_PLACE Bo_PLACE} y"),
        ("a <[b]> c", "a b c"),
        ("a <[b <[c|d", "a b <[c|d"),
    ],
)
def test_tag_names(spark, typed, tagged):
    assert evaluate_on_text(spark, tag_names, typed) == tagged


def test_punctuation_inside_names_keeps_class_suffix(spark):
    assert sentences(
        spark, SentenceRules(), "Em <[S. (Bo)|Place]> -LRB- a. Sim!  "
    ) == [
        "Em { S_PLACE ._PLACE -LRB-_PLACE Bo_PLACE -RRB-_PLACE } ( a .",
        "Sim !",
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("{A_PLACE} a. {B_PLACE} b. { c d_e. Fim.", "{ B_PLACE } b ."),
        ("Nada. a_b", ""),
        ("", ""),
    ],
)
def test_last_tagged_sentence(spark, text, expected):
    assert (
        evaluate_on_text(
            spark, lambda column: last_tagged_sentence(column, SentenceRules()), text
        )
        == expected
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("O Dr. Ka e J. Bo saíram. Sim.", ["O Dr. Ka e J. Bo saíram .", "Sim ."]),
        ("Tem 1.234,5 km... e 3%! Ou não?", ["Tem 1.234,5 km ... e 3 % !", "Ou não ?"]),
        ("Tornou-se guarda-mor d'Alvu.", ["Tornou -se guarda-mor d'Alvu ."]),
        ("Ka's boat didn’t sink.", ["Ka 's boat did n't sink ."]),
        (
            'Disse "sim." «Não» (e [x]) — fim',
            ["Disse `` sim . ''", "`` Não '' -LRB- e -LSB- x -RSB- -RRB- -- fim"],
        ),
        (
            "A 'vila' fica em http://a.example/b.",
            ["A ` vila ' fica em http://a.example/b ."],
        ),
        (
            "A <[Bo S.A.|Organisation]> faliu.",
            ["A { Bo_ORGANISATION S.A._ORGANISATION } faliu ."],
        ),
        (
            'Em <["Bo" (sul)|Place]>',
            ["Em { ``_PLACE Bo_PLACE ''_PLACE -LRB-_PLACE sul_PLACE -RRB-_PLACE }"],
        ),
        ("Ver p. 12 e art. 5 da lei.", ["Ver p. 12 e art. 5 da lei ."]),
        (
            "No séc. XIX. He liked art. Then he left.",
            ["No séc. XIX .", "He liked art .", "Then he left ."],
        ),
        ("O n.º 3 da 2.ª rua.", ["O n.º 3 da 2.ª rua ."]),
        ("Viu rios etc. Depois saiu.", ["Viu rios etc. .", "Depois saiu ."]),
        ("Rios etc. e lagos.", ["Rios etc. e lagos ."]),
        ("Veio D. Pedro I. Depois morreu.", ["Veio D. Pedro I .", "Depois morreu ."]),
        ("Surgiu em 300 a.C. Depois caiu.", ["Surgiu em 300 a.C. .", "Depois caiu ."]),
        (
            "Leu J.R. Bo nos E.U.A. Depois saiu.",
            ["Leu J.R. Bo nos E.U.A. .", "Depois saiu ."],
        ),
        ("I cannot, DON'T, gonna.", ["I can not , DO N'T , gon na ."]),
        (
            "Dar-lhe-ia o dia-a-dia; deu-se-lhe.",
            ["Dar -lhe -ia o dia-a-dia ; deu -se -lhe ."],
        ),
        ("O sr. Ka, Ph.D. em Jan. 5, saiu.", ["O sr. Ka , Ph.D. em Jan. 5 , saiu ."]),
        ("It was out. I'd've gone.", ["It was out .", "I 'd 've gone ."]),
        ("Ka said no. I left.", ["Ka said no .", "I left ."]),
        ("Por R$ 5 a -3 °C em www.a.example.", ["Por R$ 5 a -3 °C em www.a.example ."]),
        ("Para a.b@c.example.", ["Para a.b@c.example ."]),
        ("Com <[Bo Ltda. Sul|Place]>.", ["Com { Bo_PLACE Ltda._PLACE Sul_PLACE } ."]),
    ],
)
def test_treebank_conventions(spark, text, expected):
    assert sentences(spark, TreebankRules(), text) == expected


def test_treebank_sentences_do_not_split_entity_names(spark, data_folder):
    folder = str(data_folder / "sf0.001")
    entity_pattern = lit(r"\{( [^ ]+_(PERSON|PLACE|ORGANISATION))+ \}")
    simple_counts, treebank_counts = (
        query(spark, folder)
        .groupBy("iri")
        .agg(F.sum(regexp_count("sentence", entity_pattern)))
        for query in (article_sentences, treebank_sentences)
    )
    assert to_multiset(treebank_counts) == to_multiset(simple_counts)


def test_adjacent_entities_get_separate_iob_spans(spark):
    def to_conll(sentence):
        return format_conll_block(sentence_labels(sentence, ENTITY_CLASSES), iob=True)

    sentence = "{ A_PLACE -LRB-_PLACE } { B_PLACE } _PLACE { x_1 }"
    expected = [
        "A\tB-PLACE",
        "(\tI-PLACE",
        "B\tB-PLACE",
        "_PLACE\tO",
        "{\tO",
        "x_1\tO",
        "}\tO",
    ]
    assert evaluate_on_text(spark, to_conll, sentence).splitlines() == expected


def test_gold_labels(spark):
    markup = 'a<EM CATEG="LOCAL|OBRA">Vila (Bo)</EM><EM CATEG="OBRA">X</EM>\n<EM CATEG="PESSOA">open'
    place_labels = [
        (token, "PLACE", token == "Vila") for token in ("Vila", "(", "Bo", ")")
    ]
    assert evaluate_on_text(spark, gold_labels, markup) == [
        ("a", "O", False),
        *place_labels,
        ("X", "O", False),
        ("open", "O", False),
    ]
