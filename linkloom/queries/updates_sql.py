"""DuckDB SQL equivalents of the ``updates`` queries."""

from linkloom.queries.annotation_sql import annotate_links_sql, extract_links_sql
from linkloom.queries.corpus_sql import UNFILTERED_CORPUS, last_sentences
from linkloom.queries.knowledge_sql import (
    IS_TRIPLE,
    TERMS,
    TYPES,
    direct_classes,
    winning_classes_sql,
)
from linkloom.queries.markup_sql import (
    PLAIN_ARTICLES,
    title_to_iri_sql,
    plain_articles_sql,
)
from linkloom.queries.sql_text import with_ctes

MERGE_ARTICLE_EDITS = """
SELECT title, body, NULL::BIGINT AS rev_id FROM articles WHERE title NOT IN (SELECT title FROM article_edits)
UNION ALL
SELECT title, body, rev_id FROM article_edits
QUALIFY row_number() OVER (PARTITION BY title ORDER BY edited_at DESC, rev_id DESC) = 1 AND op <> 'delete'
"""

MERGE_TYPE_CHANGES = with_ctes(
    """
    SELECT subject, predicate, object, change_id FROM latest WHERE op = 'add'
    UNION SELECT *, NULL FROM types ANTI JOIN latest USING (subject, predicate, object)
    """,
    types=TYPES,
    changes=f"SELECT {TERMS}, * FROM type_changes WHERE {IS_TRIPLE} AND op IN ('add', 'remove')",
    latest="""
    FROM changes
    QUALIFY row_number() OVER (PARTITION BY subject, predicate, object ORDER BY changed_at DESC, change_id DESC) = 1
    """,
)

CHANGED_CLASS_PRECEDENCE = winning_classes_sql(direct_classes(MERGE_TYPE_CHANGES))

CORPUS_REFRESH = last_sentences(
    annotate_links_sql(
        plain_articles_sql(f"SELECT title, body FROM ({MERGE_ARTICLE_EDITS})")
    )
)

CORPUS_RETAG = with_ctes(
    """
    SELECT iri, sentence, sum(sign)::BIGINT AS delta
    FROM (SELECT *, -1 AS sign FROM old_corpus UNION ALL SELECT *, 1 FROM new_corpus)
    GROUP BY iri, sentence HAVING delta <> 0
    """,
    old_corpus=UNFILTERED_CORPUS,
    new_corpus=last_sentences(
        annotate_links_sql(PLAIN_ARTICLES, CHANGED_CLASS_PRECEDENCE)
    ),
)

PAGE_LINK_CHANGES = with_ctes(
    f"""
    SELECT rev_id, target, {title_to_iri_sql("title")} AS iri, change, edited_at
    FROM (SELECT *, 'add' AS change FROM (FROM later EXCEPT FROM earlier)
          UNION ALL SELECT *, 'remove' FROM (FROM earlier EXCEPT FROM later)) JOIN history USING (rev_id)
    """,
    history="""
    SELECT *, lag(rev_id) OVER (PARTITION BY title ORDER BY edited_at, rev_id) AS previous
    FROM (SELECT DISTINCT title, edited_at, rev_id FROM article_edits)
    """,
    saved="SELECT rev_id, title, body FROM article_edits WHERE op <> 'delete'",
    starting="SELECT rev_id, title, body FROM articles JOIN history USING (title) WHERE previous IS NULL",
    later=f"SELECT rev_id, instance AS target FROM ({extract_links_sql(plain_articles_sql('FROM saved'))})",
    earlier=f"""
    SELECT history.rev_id, target FROM history JOIN later ON previous = later.rev_id
    UNION SELECT rev_id, instance FROM ({extract_links_sql(plain_articles_sql("FROM starting"))})
    """,
)
