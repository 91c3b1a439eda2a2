"""DuckDB SQL equivalents of the ``names`` queries."""

from linkloom.queries.annotation_sql import (
    EXTRACT_LINKS,
    extract_links_sql,
    tokenise_sql,
    with_row_id,
)
from linkloom.queries.corpus_sql import GOLD_COLUMN_FORMAT
from linkloom.queries.knowledge_sql import (
    CLASS_PRECEDENCE,
    INSTANCE_CLASSES,
    REDIRECTS,
    SELECTED_CLASSES,
    filter_by_pages_sql,
)
from linkloom.queries.markup_sql import MARKER, PLAIN_ARTICLES, UNLINKED_TEXT
from linkloom.queries.sql_text import with_ctes

ALTERNATIVE_NAMES = (
    f"SELECT DISTINCT instance, form FROM ({filter_by_pages_sql(EXTRACT_LINKS)})"
)
GAZETTEER = f"SELECT form AS name, iri, cls FROM ({ALTERNATIVE_NAMES}) JOIN ({INSTANCE_CLASSES}) ON instance = iri"

NAME_PRIORS = with_ctes(
    """
    SELECT form, coalesce(target, instance) AS entity, count(*) AS n_links,
           count(*) / sum(count(*)) OVER (PARTITION BY form) AS prior
    FROM links LEFT JOIN targets ON instance = subject GROUP BY form, entity
    """,
    links=EXTRACT_LINKS,
    targets=f"SELECT subject, min(object) AS target FROM ({REDIRECTS}) GROUP BY subject",
)

ENTITY_PROFILES = with_ctes(
    f"""
    SELECT iri, cls, (SELECT count(DISTINCT subject) FROM redirects WHERE object = iri) AS n_redirects,
           count(form) AS n_names, coalesce(sum(n_links), 0)::BIGINT AS n_links,
           first(form ORDER BY priors.n_links DESC, form) AS usual_name
    FROM winners LEFT JOIN priors ON entity = iri
    WHERE iri IN (SELECT iri FROM ({SELECTED_CLASSES})) GROUP BY iri, cls
    """,
    winners=CLASS_PRECEDENCE,
    redirects=REDIRECTS,
    priors=NAME_PRIORS,
)

AMBIGUOUS_NAMES = f"""
SELECT form, count(*) FILTER (cls = 'Person') AS n_person, count(*) FILTER (cls = 'Organisation') AS n_organisation,
       count(*) FILTER (cls = 'Place') AS n_place, count(DISTINCT instance) AS n_instances
FROM ({EXTRACT_LINKS}) JOIN ({CLASS_PRECEDENCE}) winners ON instance = winners.iri
GROUP BY form HAVING count(DISTINCT cls) > 1
"""

NAME_CLUSTERS = with_ctes(
    """
    WITH RECURSIVE reach(iri, other) AS (
        SELECT a, b FROM neighbours UNION SELECT iri, b FROM reach JOIN neighbours ON other = a
    )
    SELECT iri, min(other) AS cluster_iri, count(*) AS cluster_size FROM reach GROUP BY iri
    """,
    entries=GAZETTEER,
    neighbours="SELECT DISTINCT x.iri AS a, y.iri AS b FROM entries x JOIN entries y USING (name)",
)


def _longest_matches_sql(documents: str, entries: str) -> str:
    """Build SQL for greedy longest matching of ``(scope, name, cls)`` entries in ``(document, scope, tokens)`` rows."""
    return with_ctes(
        """
        WITH RECURSIVE scan(document, token_no) AS (
            SELECT document, min(token_no) FROM longest GROUP BY document
            UNION ALL
            SELECT document, following FROM scan JOIN chained USING (document, token_no)
        )
        SELECT * FROM longest SEMI JOIN scan USING (document, token_no)
        """,
        words=f"""
        SELECT document, scope, generate_subscripts(tokens, 1) AS position, unnest(tokens) AS word FROM ({documents})
        """,
        dictionary=f"SELECT scope, {tokenise_sql('name')} AS parts, min(cls) AS cls FROM ({entries}) GROUP BY ALL",
        attempts="""
        SELECT document, scope, position AS token_no, array_to_string(parts, ' ') AS name, len(parts) AS n_tokens,
               cls, position + generate_subscripts(parts, 1) - 1 AS position, unnest(parts) AS word
        FROM words JOIN dictionary USING (scope) WHERE words.word = parts[1]
        """,
        longest="""
        SELECT document, scope, token_no, n_tokens, name, cls
        FROM attempts JOIN words USING (document, scope, position, word)
        GROUP BY document, scope, token_no, n_tokens, name, cls HAVING count(*) = n_tokens
        QUALIFY n_tokens = max(n_tokens) OVER (PARTITION BY document, token_no)
        """,
        chained="""
        SELECT a.document, a.token_no, b.token_no AS following
        FROM (SELECT *, token_no + n_tokens AS resume FROM longest) a
        ASOF JOIN longest b ON a.document = b.document AND a.resume <= b.token_no
        """,
    )


_SHARED_ENTRIES = f"SELECT 0 AS scope, name, cls FROM ({GAZETTEER})"
_ENTITY_TOKENS = f"""
SELECT *, count(*) FILTER (begins) OVER (PARTITION BY gold_id ORDER BY token_no) AS entity_no
FROM ({GOLD_COLUMN_FORMAT}) WHERE label <> 'O'
"""

GAZETTEER_MATCH = with_ctes(
    "SELECT iri, token_no::INT AS token_no, name, cls FROM matches JOIN texts ON document = row_id",
    texts=with_row_id(UNLINKED_TEXT),
    matches=_longest_matches_sql(
        f"SELECT row_id AS document, 0 AS scope, {tokenise_sql('text')} AS tokens FROM texts",
        _SHARED_ENTRIES,
    ),
)

GAZETTEER_GOLD_SCORE = with_ctes(
    """
    SELECT *, n_correct / nullif(n_found, 0) AS precision, n_correct / nullif(n_gold, 0) AS recall,
           2 * n_correct / nullif(n_gold + n_found, 0) AS f1
    FROM (SELECT wanted AS label,
                 (SELECT count(*) FROM entities WHERE label = wanted) AS n_gold,
                 (SELECT count(*) FROM found WHERE label = wanted) AS n_found,
                 (SELECT count(*) FROM (FROM entities INTERSECT FROM found) WHERE label = wanted) AS n_correct
          FROM (SELECT unnest(['PERSON', 'ORGANISATION', 'PLACE']) AS wanted))
    """,
    gold=GOLD_COLUMN_FORMAT,
    entities=f"SELECT gold_id, min(token_no), count(*), label FROM ({_ENTITY_TOKENS}) GROUP BY 1, 4, entity_no",
    matches=_longest_matches_sql(
        "SELECT gold_id AS document, 0 AS scope, list(token ORDER BY token_no) AS tokens FROM gold GROUP BY gold_id",
        _SHARED_ENTRIES,
    ),
    found="SELECT document, token_no, n_tokens, upper(cls) AS label FROM matches",
)

GOLD_NAME_COVERAGE = with_ctes(
    """
    SELECT genre, label, count(*) FILTER (list_contains(known, label)) AS n_same_class,
           count(*) FILTER (NOT list_contains(known, label)) AS n_other_class, count(*) - count(known) AS n_unknown
    FROM entities JOIN gold_docs USING (gold_id) LEFT JOIN dictionary USING (parts) GROUP BY genre, label
    """,
    entities=f"""
    SELECT gold_id, label, list(token ORDER BY token_no) AS parts
    FROM ({_ENTITY_TOKENS}) GROUP BY gold_id, entity_no, label
    """,
    dictionary=f"SELECT {tokenise_sql('name')} AS parts, list(upper(cls)) AS known FROM ({GAZETTEER}) GROUP BY parts",
)

REPEAT_MENTIONS = with_ctes(
    "SELECT iri, name, cls, count(*) AS n_repeats FROM matches JOIN texts ON scope = row_id GROUP BY ALL",
    texts=with_row_id(PLAIN_ARTICLES),
    gaps=with_row_id(
        f"SELECT row_id AS scope, unnest(regexp_split_to_array(text, '{MARKER}')) AS gap FROM texts"
    ),
    matches=_longest_matches_sql(
        f"SELECT row_id AS document, scope, {tokenise_sql('gap')} AS tokens FROM gaps",
        f"""
        SELECT row_id AS scope, form AS name, cls
        FROM ({extract_links_sql("FROM texts")}) JOIN ({CLASS_PRECEDENCE}) winners ON instance = winners.iri
        """,
    ),
)

NAME_LINK_RATES = with_ctes(
    """
    SELECT name, count(DISTINCT iri) FILTER (linked) AS n_linked, count(DISTINCT iri) AS n_articles,
           n_linked / n_articles AS link_rate
    FROM (SELECT name, iri, true AS linked FROM forms JOIN spelled USING (name)
          UNION ALL SELECT name, iri, false FROM texts JOIN spelled ON contains(text, ' ' || name || ' '))
    WHERE name <> '' GROUP BY name
    """,
    spelled=f"SELECT DISTINCT array_to_string({tokenise_sql('name')}, ' ') AS name FROM ({GAZETTEER})",
    forms=f"SELECT iri, array_to_string({tokenise_sql('form')}, ' ') AS name FROM ({EXTRACT_LINKS})",
    texts=f"SELECT iri, ' ' || array_to_string({tokenise_sql('text')}, ' ') || ' ' AS text FROM ({UNLINKED_TEXT})",
)

ENTITY_LINKING_CORPUS = with_ctes(
    """
    SELECT placed.iri, link_no, (span_end - length(form))::INT AS span_start, span_end, form,
           coalesce(target, instance) AS entity, cls
    FROM placed JOIN winners ON instance = winners.iri LEFT JOIN targets ON instance = subject
    """,
    texts=with_row_id(
        f"SELECT *, regexp_split_to_array(text, '{MARKER}') AS gaps FROM ({PLAIN_ARTICLES})"
    ),
    placed=f"""
    SELECT iri, link_no, form, instance,
           (sum(length(gaps[link_no] || form)) OVER (PARTITION BY row_id ORDER BY link_no))::INT AS span_end
    FROM ({filter_by_pages_sql(extract_links_sql("FROM texts"))})
    """,
    winners=CLASS_PRECEDENCE,
    targets=f"SELECT subject, min(object) AS target FROM ({REDIRECTS}) GROUP BY subject",
)
