"""DuckDB SQL equivalents of the ``knowledge`` queries."""

from linkloom.queries.markup_sql import title_to_iri_sql
from linkloom.queries.sql_text import with_ctes

FIELDS = r"regexp_extract_all(line, '[^ \x09-\x0D]+')"
IS_TRIPLE = rf"(len({FIELDS}) = 4 AND NOT regexp_matches(line, '^[# \x09-\x0D]'))"
TERMS = ", ".join(
    f"regexp_replace({FIELDS}[{index}], '[<>]', '', 'g') AS {term}"
    for index, term in enumerate(("subject", "predicate", "object"), 1)
)


def parse_triples_sql(table: str) -> str:
    return f"SELECT {TERMS} FROM {table} WHERE {IS_TRIPLE}"


TYPES = parse_triples_sql("instance_types")
REDIRECTS = parse_triples_sql("redirects_transitive")
PAGE_LINKS = parse_triples_sql("page_links")

ALL_LINES = """
SELECT 'instance_types' AS file, line FROM instance_types
UNION ALL SELECT 'redirects_transitive', line FROM redirects_transitive
UNION ALL SELECT 'wikipedia_links', line FROM wikipedia_links
UNION ALL SELECT 'page_links', line FROM page_links
"""

TRIPLE_REJECTS = f"""
SELECT file, line, len({FIELDS})::INT AS n_fields FROM ({ALL_LINES})
WHERE NOT starts_with(line, '#') AND NOT {IS_TRIPLE}
  AND (file <> 'wikipedia_links' OR contains(line, 'isPrimaryTopicOf'))
"""

CLASS_INVENTORY = f"""
SELECT object AS class_iri, nullif(regexp_extract(object, '^.+/(.+)$', 1), '') AS class_name,
       contains(object, 'dbpedia') AS in_namespace, count(*) AS n_lines, count(DISTINCT subject) AS n_instances
FROM ({TYPES}) GROUP BY object
"""


def direct_classes(
    types: str = TYPES, classes: str = "Person|Organisation|Place"
) -> str:
    return f"""
    SELECT subject AS iri, regexp_extract(object, '/({classes})$', 1) AS cls
    FROM ({types}) WHERE contains(object, 'dbpedia') AND regexp_matches(object, '/({classes})$')
    """


def with_redirects_sql(direct: str) -> str:
    statement = """
    SELECT iri, cls, 'direct' AS via FROM direct
    UNION ALL SELECT subject, cls, 'redirect' FROM redirects JOIN direct ON object = iri
    """
    return with_ctes(statement, direct=direct, redirects=REDIRECTS)


def winning_classes_sql(direct: str) -> str:
    return f"""
    SELECT iri, first(cls ORDER BY length(cls) DESC, cls) AS cls, count(DISTINCT cls)::INT AS n_classes
    FROM ({with_redirects_sql(direct)}) GROUP BY iri
    """


SELECTED_CLASSES = direct_classes()
INSTANCE_CLASSES = with_redirects_sql(SELECTED_CLASSES)
CLASS_PRECEDENCE = winning_classes_sql(SELECTED_CLASSES)

PRIMARY_TOPIC_LINKS = f"""
SELECT subject AS iri, object AS url
FROM ({parse_triples_sql("wikipedia_links")} AND contains(line, 'isPrimaryTopicOf'))
"""

LINKED_CLASSES = f"""
SELECT DISTINCT subject AS iri, cls FROM ({PAGE_LINKS}) JOIN ({INSTANCE_CLASSES}) classes ON object = classes.iri
"""


def pages_linking_to_sql(entities: str) -> str:
    return f"""
    SELECT subject AS iri FROM ({PAGE_LINKS}) WHERE object IN (SELECT iri FROM ({entities}))
    INTERSECT SELECT iri FROM ({PRIMARY_TOPIC_LINKS})
    """


SELECTED_PAGES = pages_linking_to_sql(INSTANCE_CLASSES)


def filter_by_pages_sql(rows: str, pages_sql: str = SELECTED_PAGES) -> str:
    return f"SELECT * FROM ({rows}) WHERE iri IN ({pages_sql})"


INHERITED_CLASSES = with_ctes(
    """
    WITH RECURSIVE climb(subject, object, distance) AS (
        SELECT DISTINCT object, object, 0 FROM types
        UNION
        SELECT climb.subject, tree.object, distance + 1 FROM climb JOIN tree ON tree.subject = climb.object
        WHERE ends_with(predicate, '#subClassOf') AND distance < (SELECT count(*) FROM tree)
    )
    SELECT types.subject AS iri, regexp_extract(climb.object, '[^/]*$') AS cls, min(distance) AS distance
    FROM types JOIN climb ON types.object = climb.subject
    WHERE contains(climb.object, 'dbpedia') AND regexp_matches(climb.object, '/(Person|Organisation|Place)$')
    GROUP BY ALL
    """,
    types=TYPES,
    tree=parse_triples_sql("class_tree"),
)

REDIRECT_FILE_AUDIT = with_ctes(
    """
    SELECT subject AS source, count(DISTINCT object) AS n_targets, bool_or(subject = object) AS self_loop,
           bool_or(subject <> object AND object IN (SELECT subject FROM redirects)) AS unresolved
    FROM redirects GROUP BY subject HAVING n_targets > 1 OR self_loop OR unresolved
    """,
    redirects=REDIRECTS,
)

REDIRECT_CLOSURE = with_ctes(
    """
    WITH RECURSIVE walk(source, target, seen) AS (
        SELECT source, target, [source] FROM steps
        UNION ALL
        SELECT walk.source, steps.target, list_append(seen, steps.source)
        FROM walk JOIN steps ON steps.source = walk.target WHERE NOT list_contains(seen, steps.source)
    )
    SELECT source, ends.target, len(seen)::INT AS hops
    FROM steps LEFT JOIN (FROM walk WHERE target NOT IN (SELECT source FROM steps)) ends USING (source)
    """,
    hops=r"""
    SELECT title, trim(regexp_extract(body, '(?i)^ *#(?:REDIRECT|REDIRECIONAMENTO) *\[\[([^\]|#]*)', 1), ' ') AS hop
    FROM articles
    """,
    steps=f"SELECT {title_to_iri_sql('title')} AS source, min({title_to_iri_sql('hop')}) AS target FROM hops WHERE hop <> '' GROUP BY 1",
)

ENTITY_COOCCURRENCE = with_ctes(
    """
    SELECT a.object AS iri_a, b.object AS iri_b, count(*) AS n_pages,
           count(*) / (a.degree + b.degree - count(*)) AS overlap
    FROM links a JOIN links b ON a.subject = b.subject AND a.object < b.object
    GROUP BY a.object, b.object, a.degree, b.degree HAVING count(*) >= 2
    """,
    pairs=f"SELECT DISTINCT subject, object FROM ({PAGE_LINKS}) JOIN ({CLASS_PRECEDENCE}) ON object = iri",
    links="SELECT *, count(*) OVER (PARTITION BY object) AS degree FROM pairs",
)

ENTITY_PAGERANK = with_ctes(
    """
    WITH RECURSIVE scores(step, iri, score) AS (
        SELECT 0, iri, 1.0::DOUBLE FROM nodes
        UNION ALL
        SELECT step + 1, iri, 0.15 + 0.85 * (coalesce(received, 0) + (
            SELECT avg(CASE WHEN iri IN (SELECT subject FROM edges) THEN 0 ELSE score END) FROM scores))
        FROM scores LEFT JOIN (
            SELECT object, sum(score / degree) AS received FROM edges JOIN scores ON subject = iri GROUP BY object
        ) ON object = iri
        WHERE step < 20
    )
    SELECT iri, cls, score FROM scores JOIN winners USING (iri) WHERE step = 20
    """,
    pairs=f"SELECT DISTINCT subject, object FROM ({PAGE_LINKS}) WHERE subject <> object",
    edges="SELECT *, count(*) OVER (PARTITION BY subject) AS degree FROM pairs",
    nodes="SELECT subject AS iri FROM pairs UNION SELECT object FROM pairs",
    winners=CLASS_PRECEDENCE,
)
