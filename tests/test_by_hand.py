"""Tests that check queries against hand-computed results on a tiny synthetic encyclopedia."""

import pyarrow.parquet as pq
import pytest

from linkloom.operators.audits import with_nesting
from linkloom.operators.revisions import with_previous_revision
from linkloom.queries import annotation, corpus, knowledge, markup, names, updates
from linkloom.sources.tables import SCHEMAS
from tests.feeds import timestamp_at, make_edit, make_type_change
from tests.helpers import (
    address_line,
    make_arrow_table,
    to_multiset,
    edge_line,
    make_df,
    type_line,
)
from tests.odd_rows import ONTOLOGY, iri

A, B, C, KA, BO, VILA, ODE, RUI, LOOP, FAR = map(
    iri, "A B C Ka Bo Vila Ode Rui Loop Far".split()
)

TABLES = {
    "articles": [
        ("A", "[[Ka]] viu [[Vila|Ka]]. Ka leu [[Ode]] em [[Bo]]."),
        ("B", "De [[Bo]] e [[Bo|Vila Bo]] {{x{{y}}}} a Ka."),
        ("C", "<!-- vazio -->"),
        ("Vila", "#REDIRECT [[Bo]]"),
    ],
    "instance_types": [
        type_line(*pair)
        for pair in [
            ("Ka", "Person"),
            ("Ka", "Place"),
            ("Bo", "Place"),
            ("Ode", "Work"),
            ("Rui", "Poet"),
        ]
    ],
    "redirects_transitive": [
        edge_line("Vila", "Bo"),
        edge_line("Far", "Vila"),
        edge_line("Loop", "Loop"),
        "cut off",
    ],
    "wikipedia_links": [address_line("A"), address_line("C")],
    "page_links": [
        edge_line("A", "Ka"),
        edge_line("A", "Rui"),
        edge_line("B", "Bo"),
        edge_line("C", "Vila"),
    ],
    "class_tree": [
        f"<{ONTOLOGY}{child}> <http://rdf.example/schema#subClassOf> <{ONTOLOGY}{parent}> ."
        for child, parent in [("Poet", "Writer"), ("Writer", "Person")]
    ],
    "gold_docs": [
        (
            1,
            "news",
            '<EM CATEG="PESSOA">Ka</EM>, <EM CATEG="LOCAL">Ka</EM> e <EM CATEG="PESSOA">Bo</EM>',
        )
    ]
    + [(2, "news", '<EM CATEG="LOCAL">Rio Lu</EM>')],
    "article_edits": [
        make_edit(9, 1, "B", "[[Bo]] [[Ka]]"),
        make_edit(7, 2, "B", None, "delete"),
        make_edit(8, 2, "B", "[[Ode]]"),
    ],
    "type_changes": [make_type_change(1, 1, "remove", "Bo", "Place")],
}

EXPECTED = {
    knowledge.triple_rejects: [("redirects_transitive", "cut off", 2)],
    knowledge.selected_classes: [(KA, "Person"), (KA, "Place"), (BO, "Place")],
    knowledge.class_inventory: [
        (ONTOLOGY + name, name, True, count, count)
        for name, count in {"Person": 1, "Place": 2, "Work": 1, "Poet": 1}.items()
    ],
    knowledge.instance_classes: [
        (KA, "Person", "direct"),
        (KA, "Place", "direct"),
        (BO, "Place", "direct"),
        (VILA, "Place", "redirect"),
    ],
    knowledge.primary_topic_links: [
        (page, "http://pt.wiki.example/page") for page in (A, C)
    ],
    knowledge.class_precedence: [
        (KA, "Person", 2),
        (BO, "Place", 1),
        (VILA, "Place", 1),
    ],
    knowledge.inherited_classes: [
        (KA, "Person", 0),
        (KA, "Place", 0),
        (BO, "Place", 0),
        (RUI, "Person", 2),
    ],
    knowledge.linked_classes: [(A, "Person"), (A, "Place"), (B, "Place"), (C, "Place")],
    knowledge.selected_pages: [(A,), (C,)],
    knowledge.redirect_file_audit: [(FAR, 1, False, True), (LOOP, 1, True, False)],
    annotation.link_file_audit: [(A, 1, 3, 1), (B, 1, 0, 0), (C, 0, 0, 1)],
    annotation.untyped_link_targets: [(ODE, "other_class", 1, 1)],
    annotation.selected_articles: [
        (A, *TABLES["articles"][0]),
        (C, *TABLES["articles"][2]),
    ],
    annotation.mention_types: [
        (A, "Ka", KA, "Person"),
        (A, "Ka", KA, "Place"),
        (A, "Ka", VILA, "Place"),
        (A, "Bo", BO, "Place"),
        (B, "Bo", BO, "Place"),
        (B, "Vila Bo", BO, "Place"),
    ],
    annotation.annotate_articles: [
        (A, "<[Ka|Person]> viu <[Ka|Place]> . Ka leu Ode em <[Bo|Place]> ."),
        (B, "De <[Bo|Place]> e <[Vila Bo|Place]> }} a Ka."),
    ],
    annotation.tokenize_forms: [(form, 1, form) for form in ("Ka", "Ode", "Bo")]
    + [("Vila Bo", 1, "Vila"), ("Vila Bo", 2, "Bo")],
    markup.unlinked_text: [
        (A, "Ka viu Ka . Ka leu Ode em Bo ."),
        (B, "De Bo e Vila Bo }} a Ka."),
    ],
    markup.markup_residue: [(B, "}}", 1)],
    markup.markup_depth: [
        (A, 1, 0, 0, False),
        (B, 2, 0, 0, False),
        (C, 0, 0, 0, False),
    ],
    names.name_priors: [
        ("Ka", KA, 1, 0.5),
        ("Ka", BO, 1, 0.5),
        ("Ode", ODE, 1, 1),
        ("Bo", BO, 2, 1),
        ("Vila Bo", BO, 1, 1),
    ],
    names.entity_profiles: [
        (KA, "Person", 0, 1, 1, "Ka"),
        (BO, "Place", 1, 3, 4, "Bo"),
    ],
    names.ambiguous_names: [("Ka", 1, 0, 1, 2)],
    names.name_clusters: [(KA, KA, 2), (VILA, KA, 2), (BO, BO, 1)],
    names.gold_name_coverage: [("news", "PERSON", 1, 1, 0), ("news", "PLACE", 1, 0, 1)],
    names.gazetteer_gold_score: [
        ("PERSON", 2, 2, 1, 0.5, 0.5, 0.5),
        ("PLACE", 2, 1, 0, 0, 0, 0),
        ("ORGANISATION", 0, 0, 0, None, None, None),
    ],
    names.gazetteer_match: [(A, position, "Ka", "Person") for position in (1, 3, 5)]
    + [
        (A, 9, "Bo", "Place"),
        (B, 2, "Bo", "Place"),
        (B, 5, "Bo", "Place"),
        (B, 9, "Ka", "Person"),
    ],
    names.repeat_mentions: [(A, "Ka", "Person", 1)],
    names.name_link_rates: [("Ka", 1, 2, 0.5), ("Bo", 2, 2, 1)],
    names.entity_linking_corpus: [
        (A, 1, 0, 2, "Ka", KA, "Person"),
        (A, 2, 7, 9, "Ka", BO, "Place"),
        (A, 4, 26, 28, "Bo", BO, "Place"),
    ],
    corpus.corpus_funnel: [
        ("read", 4),
        ("content", 3),
        ("selected", 2),
        ("plain", 1),
        ("typed", 1),
        ("sentence", 1),
    ],
    corpus.top_entities: [
        ("Person", 1, KA, 1, 1, 1),
        ("Place", 1, BO, 1, 1, 0.5),
        ("Place", 2, VILA, 1, 1, 0.5),
    ],
    corpus.corpus_class_stats: [
        ("O", 7, 0, 6, 1, 0.7),
        ("PERSON", 1, 1, 1, 1, 0.1),
        ("PLACE", 2, 2, 2, 1, 0.2),
    ],
    corpus.token_label_counts: [
        (word, 1, 0, 0, 0, "O") for word in ("viu", "leu", "Ode", "em")
    ]
    + [("Ka", 1, 0, 1, 1, "O"), ("Bo", 0, 0, 0, 1, "PLACE"), (".", 2, 0, 0, 0, "O")],
    corpus.corpus_with_repeats: [
        (A, 1, "{ Ka_PERSON } viu { Ka_PLACE } ."),
        (A, 2, "{ Ka_PERSON } leu Ode em { Bo_PLACE } ."),
    ],
    updates.corpus_retag: [
        (A, "Ka leu Ode em { Bo_PLACE } .", -1),
        (A, "{ Ka_PERSON } viu Ka .", 1),
        (B, "De { Bo_PLACE } e { Vila_PLACE Bo_PLACE } } } a Ka .", -1),
    ],
    updates.page_link_changes: [
        (9, KA, B, "add", timestamp_at(1)),
        (7, BO, B, "remove", timestamp_at(2)),
        (7, KA, B, "remove", timestamp_at(2)),
        (8, ODE, B, "add", timestamp_at(2)),
    ],
}


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    snapshot_dir = tmp_path_factory.mktemp("tiny")
    for name, rows in TABLES.items():
        rows = [(row,) if isinstance(row, str) else row for row in rows]
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), snapshot_dir / f"{name}.parquet"
        )
    return str(snapshot_dir)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, tiny, query):
    assert to_multiset(query(spark, tiny)) == to_multiset(EXPECTED[query])


def test_full_grammar_converts_and_flags_articles_exceeding_depth_limit(spark, tiny):
    rows = markup.full_markup_text(spark, tiny, depth_limit=1).collect()
    assert to_multiset(
        (row.iri, row.too_deep, "}}" in row.text) for row in rows
    ) == to_multiset([(A, False, False), (B, True, False)])


def test_with_nesting_counts_each_delimiter_type_separately(spark):
    cases = [
        ("", 0, 0, 0, False),
        ("{{{a}}} ]] [[", 1, 1, 1, False),
        ("{|\n|{{a\n|}}\n|}\n|}", 2, 0, 1, False),
        ("a {| |} <!-- {{[[ }} -->\n{|\n{|", 3, 3, 0, True),
        ("[[" * 5000, 5000, 5000, 0, True),
    ]
    assert to_multiset(
        with_nesting(make_df(spark, "body string", cases), depth_limit=2)
    ) == to_multiset(cases)


def test_previous_revision_is_resolved_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        ("AB"[rev_id // 400], timestamp_at(rev_id // 50), rev_id)
        for rev_id in range(401)
    ]
    result_df = with_previous_revision(
        make_df(spark, "title string, edited_at timestamp_ntz, rev_id long", rows)
    )
    assert dict(result_df.select("rev_id", "previous").collect()) == {
        n: n - 1 if n % 400 else None for n in range(401)
    }
