"""DuckDB SQL equivalents of the ``corpus`` queries."""

from linkloom.queries.annotation_sql import (
    ANNOTATE_ARTICLES,
    ARTICLE_SENTENCES,
    EXTRACT_LINKS,
    SELECTED_ARTICLES,
    annotate_links_sql,
    split_sentences_sql,
    simplify_links_sql,
    tokenise_sql,
    with_row_id,
)
from linkloom.queries.knowledge_sql import (
    CLASS_PRECEDENCE,
    direct_classes,
    filter_by_pages_sql,
    pages_linking_to_sql,
    winning_classes_sql,
)
from linkloom.queries.markup_sql import (
    ARTICLES,
    PLAIN_ARTICLES,
    SQUEEZED,
    content_articles_sql,
)
from linkloom.queries.sql_text import with_ctes


def last_sentences(
    annotated_sql: str, labels: str = "PERSON|ORGANISATION|PLACE"
) -> str:
    # Append a full stop so that every text has at least one sentence and therefore produces a row.
    terminated_sql = f"SELECT iri, text || chr(10) || '.' AS text FROM ({simplify_links_sql(annotated_sql)})"
    return f"""
    SELECT iri, coalesce(arg_max(sentence, sentence_no) FILTER (tagged), '') AS sentence
    FROM ({split_sentences_sql(terminated_sql, labels)}) GROUP BY row_id, iri
    """


UNFILTERED_CORPUS = last_sentences(ANNOTATE_ARTICLES)
SNAPSHOT_CORPUS = filter_by_pages_sql(UNFILTERED_CORPUS)
CORPUS_ALL_SENTENCES = f"SELECT iri, sentence_no, sentence FROM ({filter_by_pages_sql(ARTICLE_SENTENCES)}) WHERE tagged"

_CUSTOM_WINNERS = winning_classes_sql(
    direct_classes(classes="Event|Place|Species|Work")
)
CORPUS_CUSTOM_CLASSES = filter_by_pages_sql(
    last_sentences(
        annotate_links_sql(PLAIN_ARTICLES, _CUSTOM_WINNERS), "EVENT|PLACE|SPECIES|WORK"
    ),
    pages_linking_to_sql(_CUSTOM_WINNERS),
)

CORPUS_COLUMN_FORMAT = with_ctes(
    """
    SELECT iri, sentence_no, (row_number() OVER (PARTITION BY row_id ORDER BY position))::INT AS token_no,
           CASE stem WHEN '-LRB-' THEN '(' WHEN '-RRB-' THEN ')' ELSE stem END AS token,
           label, label <> 'O' AND previous_word = '{' AS begins
    FROM neighbours WHERE NOT (word = '{' AND next_label <> 'O') AND NOT (word = '}' AND previous_label <> 'O')
    """,
    sentences=with_row_id(
        f"SELECT *, string_split(sentence, ' ') AS words FROM ({CORPUS_ALL_SENTENCES})"
    ),
    words="""
    SELECT *, regexp_replace(word, '^(.+)_(PERSON|ORGANISATION|PLACE)$', '\\1') AS stem,
           coalesce(nullif(regexp_extract(word, '._(PERSON|ORGANISATION|PLACE)$', 1), ''), 'O') AS label
    FROM (SELECT row_id, iri, sentence_no, generate_subscripts(words, 1) AS position, unnest(words) AS word
          FROM sentences)
    """,
    neighbours="""
    SELECT *, lag(word, 1, '') OVER sentence AS previous_word, lag(label, 1, 'O') OVER sentence AS previous_label,
           lead(label, 1, 'O') OVER sentence AS next_label
    FROM words WINDOW sentence AS (PARTITION BY row_id ORDER BY position)
    """,
)

GOLD_COLUMN_FORMAT = with_ctes(
    """
    SELECT gold_id, (row_number() OVER (PARTITION BY gold_id ORDER BY part_no, position))::INT AS token_no,
           token, label, label <> 'O' AND position = 1 AS begins
    FROM (SELECT *, generate_subscripts(tokens, 1) AS position, unnest(tokens) AS token FROM labelled)
    """,
    stretches="""
    SELECT gold_id, generate_subscripts(gaps, 1) AS gap_no, unnest(gaps) AS gap,
           unnest(regexp_extract_all(markup, '<EM CATEG="([^"<>]*)">([^<]*)</EM>', 1)) AS category,
           unnest(regexp_extract_all(markup, '<EM CATEG="([^"<>]*)">([^<]*)</EM>', 2)) AS entity
    FROM (SELECT *, regexp_split_to_array(markup, '<EM CATEG="[^"<>]*">[^<]*</EM>') AS gaps FROM gold_docs)
    """,
    parts="""
    SELECT gold_id, 2 * gap_no AS part_no, '' AS category,
           regexp_replace(gap, '<EM CATEG="[^"<>]*">|</EM>', ' ', 'g') AS text FROM stretches
    UNION ALL SELECT gold_id, 2 * gap_no + 1, split_part(category, '|', 1), entity FROM stretches
    """,
    labelled=f"""
    SELECT gold_id, part_no, {tokenise_sql(SQUEEZED)} AS tokens,
           CASE category WHEN 'PESSOA' THEN 'PERSON' WHEN 'ORGANIZACAO' THEN 'ORGANISATION'
                         WHEN 'LOCAL' THEN 'PLACE' ELSE 'O' END AS label
    FROM parts
    """,
)

CORPUS_FUNNEL = with_ctes(
    f"""
    SELECT 'read' AS stage, count(*) AS n_rows FROM articles
    UNION ALL SELECT 'content', count(*) FROM ({content_articles_sql(ARTICLES)})
    UNION ALL SELECT 'selected', count(*) FROM ({SELECTED_ARTICLES})
    UNION ALL SELECT 'plain', count(*) FROM ({filter_by_pages_sql(PLAIN_ARTICLES)})
    UNION ALL SELECT 'typed', count(*) FROM corpus
    UNION ALL SELECT 'sentence', count(*) FROM corpus WHERE sentence <> ''
    """,
    corpus=SNAPSHOT_CORPUS,
)

TOP_ENTITIES = with_ctes(
    """
    SELECT cls, (row_number() OVER (PARTITION BY cls ORDER BY n_links DESC, instance))::INT AS rank_no,
           instance, n_links, n_articles, n_links / sum(n_links) OVER (PARTITION BY cls) AS share
    FROM counts JOIN winners ON instance = iri QUALIFY rank_no <= 20
    """,
    counts=f"""
    SELECT instance, count(*) AS n_links, count(DISTINCT iri) AS n_articles
    FROM ({filter_by_pages_sql(EXTRACT_LINKS)}) GROUP BY instance
    """,
    winners=CLASS_PRECEDENCE,
)

CORPUS_CLASS_STATS = f"""
SELECT label, count(*) AS n_tokens, count(*) FILTER (begins) AS n_entities,
       count(DISTINCT token) AS n_distinct_tokens, count(DISTINCT iri) AS n_articles,
       count(*) / sum(count(*)) OVER () AS token_share
FROM ({CORPUS_COLUMN_FORMAT}) GROUP BY label
"""

TOKEN_LABEL_COUNTS = f"""
SELECT token, count(*) FILTER (label = 'O') AS n_other, count(*) FILTER (label = 'ORGANISATION') AS n_organisation,
       count(*) FILTER (label = 'PERSON') AS n_person, count(*) FILTER (label = 'PLACE') AS n_place,
       CASE greatest(n_other, n_organisation, n_person, n_place)
            WHEN n_other THEN 'O' WHEN n_organisation THEN 'ORGANISATION' WHEN n_person THEN 'PERSON' ELSE 'PLACE'
       END AS top_label
FROM ({CORPUS_COLUMN_FORMAT}) GROUP BY token
"""
