"""DuckDB SQL reference implementations of the ``annotation`` queries."""

from linkloom.queries.knowledge_sql import (
    CLASS_PRECEDENCE,
    INSTANCE_CLASSES,
    PAGE_LINKS,
    TYPES,
    filter_by_pages_sql,
)
from linkloom.queries.markup_sql import (
    ARTICLES,
    MARKER,
    PLAIN_ARTICLES,
    content_articles_sql,
    title_to_iri_sql,
)
from linkloom.queries.sql_text import with_ctes

TOKEN = r"[\pL\pM\pN_]+(?:[-''’][\pL\pM\pN_]+)*|[^ ]"


def tokenise_sql(text: str) -> str:
    return f"regexp_extract_all({text}, '{TOKEN}')"


def _form_tokens_sql(form: str) -> str:
    return f"list_transform({tokenise_sql(form)}, lambda t: CASE t WHEN '(' THEN '-LRB-' WHEN ')' THEN '-RRB-' ELSE t END)"


def with_row_id(rows: str) -> str:
    return f"SELECT row_number() OVER () AS row_id, * FROM ({rows})"


def extract_links_sql(plain: str) -> str:
    return f"""
    SELECT * EXCLUDE (text, forms, instances), generate_subscripts(forms, 1)::INT AS link_no,
           unnest(forms) AS form, unnest(instances) AS instance
    FROM (SELECT *, regexp_extract_all(text, '{MARKER}', 1) AS forms,
                 regexp_extract_all(text, '{MARKER}', 2) AS instances FROM ({plain}))
    """


def annotate_links_sql(
    plain: str, winners: str = CLASS_PRECEDENCE, key: str = "iri"
) -> str:
    """Build a query that annotates links with their class, keeping rows whose ``key`` has at least one typed link."""
    segments_sql = f"""
    SELECT row_id, generate_subscripts(gaps, 1) AS position, unnest(gaps) AS gap,
           unnest(regexp_extract_all(text, '{MARKER}', 1)) AS form,
           unnest(regexp_extract_all(text, '{MARKER}', 2)) AS instance
    FROM (SELECT *, regexp_split_to_array(text, '{MARKER}') AS gaps FROM plain)
    """
    rewritten_sql = """
    SELECT row_id, count(cls) AS n_typed,
           string_agg(gap || coalesce('<[' || form || '|' || cls || ']>', form, ''), '' ORDER BY position) AS typed
    FROM pieces LEFT JOIN winners ON instance = iri GROUP BY row_id
    """
    statement = f"""
    SELECT plain.* EXCLUDE (row_id, text), typed AS text FROM plain JOIN rewritten USING (row_id)
    QUALIFY sum(n_typed) OVER (PARTITION BY {key}) > 0
    """
    return with_ctes(
        statement,
        plain=with_row_id(plain),
        winners=winners,
        pieces=segments_sql,
        rewritten=rewritten_sql,
    )


def simplify_links_sql(annotated_sql: str) -> str:
    span_pattern = r"<\[(?:(.*?)\]>|(.*))"
    tagged_tokens_expr = f"""list_transform({_form_tokens_sql("split_part(p[2], '|', 1)")},
                                  lambda token: token || '_' || upper(p[2][strpos(p[2], '|') + 1:]))"""
    return f"""
    SELECT * REPLACE (array_to_string(list_transform(
        list_zip(regexp_split_to_array(text, '{span_pattern}'), regexp_extract_all(text, '{span_pattern}', 1),
                 regexp_extract_all(text, '{span_pattern}', 2)),
        lambda p: concat(p[1], p[3], CASE WHEN contains(p[2], '|')
                                          THEN concat('{{', array_to_string({tagged_tokens_expr}, ' '), '}}') ELSE p[2] END)
    ), '') AS text) FROM ({annotated_sql})
    """


def split_sentences_sql(
    tagged_sql: str, labels: str = "PERSON|ORGANISATION|PLACE"
) -> str:
    """Build a query that returns one row per sentence, with the ``row_id`` of its source text."""
    raw_sentences_expr = r"""list_filter(string_split(regexp_replace(text, '([.!?]) ', '\1' || chr(10), 'g'), chr(10)),
                             lambda piece: trim(piece, ' ') <> '')"""
    sentence_expr = f"""array_to_string(list_transform(
        regexp_extract_all(piece, '(?:-[LR][RSC]B-|{TOKEN})(?:_(?:{labels}))?'),
        lambda t: CASE t WHEN '-LRB-' THEN '(' WHEN '-RRB-' THEN ')' WHEN '-LSB-' THEN '[' WHEN '-RSB-' THEN ']'
                         WHEN '-LCB-' THEN '{{' WHEN '-RCB-' THEN '}}' ELSE t END), ' ')"""
    return rf"""
    SELECT * EXCLUDE (piece), {sentence_expr} AS sentence, regexp_matches(sentence, '(^| )\{{ [^ ]*_') AS tagged
    FROM (SELECT * EXCLUDE (text, pieces), generate_subscripts(pieces, 1)::INT AS sentence_no, unnest(pieces) AS piece
          FROM (SELECT *, {raw_sentences_expr} AS pieces FROM ({with_row_id(tagged_sql)})))
    """


EXTRACT_LINKS = extract_links_sql(PLAIN_ARTICLES)

MENTION_TYPES = with_ctes(
    "SELECT mentions.iri, form, instance, cls FROM mentions JOIN classes ON instance = classes.iri",
    mentions=f"SELECT DISTINCT row_id, iri, form, instance FROM ({extract_links_sql(with_row_id(PLAIN_ARTICLES))})",
    classes=INSTANCE_CLASSES,
)

SELECTED_ARTICLES = filter_by_pages_sql(content_articles_sql(ARTICLES))
ANNOTATE_ARTICLES = annotate_links_sql(PLAIN_ARTICLES)

TOKENIZE_FORMS = f"""
SELECT form, generate_subscripts(tokens, 1)::INT AS token_no, unnest(tokens) AS token
FROM (SELECT DISTINCT form, {_form_tokens_sql("form")} AS tokens FROM ({EXTRACT_LINKS}))
"""

SIMPLIFY_LINKS = simplify_links_sql(ANNOTATE_ARTICLES)
ARTICLE_SENTENCES = (
    f"SELECT * EXCLUDE (row_id) FROM ({split_sentences_sql(SIMPLIFY_LINKS)})"
)

UNTYPED_LINK_TARGETS = f"""
SELECT instance,
       CASE WHEN instance IN (SELECT subject FROM ({TYPES})) THEN 'other_class'
            WHEN instance IN (SELECT {title_to_iri_sql("title")} FROM articles) THEN 'no_type' ELSE 'no_page' END AS reason,
       count(*) AS n_links, count(DISTINCT iri) AS n_articles
FROM ({EXTRACT_LINKS}) WHERE instance NOT IN (SELECT iri FROM ({CLASS_PRECEDENCE})) GROUP BY instance
"""

LINK_FILE_AUDIT = with_ctes(
    """
    SELECT coalesce(iri, subject) AS iri, count(iri || subject) AS n_both,
           count(*) - count(subject) AS n_text_only, count(*) - count(instance) AS n_file_only
    FROM in_text FULL JOIN in_file ON iri = subject AND instance = object GROUP BY 1
    """,
    in_text=f"SELECT DISTINCT iri, instance FROM ({EXTRACT_LINKS})",
    in_file=f"SELECT DISTINCT subject, object FROM ({PAGE_LINKS})",
)
