"""DuckDB SQL equivalents of the ``markup`` queries. Each pass is an expression over the ``text`` column."""

from linkloom.queries.sql_text import with_ctes

MARKER = r"\{\[(.+?)\|(.+?)\]\}"


def title_to_iri_sql(title: str, subdomain: str = "pt.") -> str:
    for character in '%"#<>?[\\]^`{|}':
        title = f"replace({title}, '{character}', '%{ord(character):02X}')"
    return (
        f"'http://{subdomain}dbpedia.example/resource/' || replace({title}, ' ', '_')"
    )


def _replace_sql(pattern: str, replacement: str) -> str:
    return f"regexp_replace(text, '{pattern}', '{replacement}', 'g')"


def _map_lines_sql(expression: str) -> str:
    return f"array_to_string(list_transform(string_split(text, chr(10)), lambda line: {expression}), chr(10))"


def _apply_passes(rows: str, *passes: str) -> str:
    for expression in passes:
        rows = with_ctes(
            f"SELECT * REPLACE ({expression} AS text) FROM previous", previous=rows
        )
    return rows


_TAG_END = r"(/?>|[ \x09-\x0D][^>]*>)"
_BLOCKS = (
    _replace_sql("(?s)<!--.*?-->", ""),
    _replace_sql(r"<ref([ \x09-\x0D][^>]*)?/>", " "),
    _replace_sql(f"(?s)<ref{_TAG_END}.*?</ref>", " "),
    _replace_sql(f"(?s)<source{_TAG_END}.*?</source>", "Source code."),
    _replace_sql(f"(?s)<math{_TAG_END}.*?</math>", "math expression"),
)
_IMAGES = _replace_sql(
    r"(?i)\[\[(File|Image|Ficheiro|Imagem|Arquivo):([^\[\]]|\[\[[^\[\]]*\]\])*\]\]", ""
)
_TEMPLATES = _replace_sql(r"(?s)\{\{(?:.*?\}\}|(.*))", r"\1")
_HEADINGS_AND_LISTS = _map_lines_sql(
    r"CASE WHEN regexp_full_match(line, '=.*=[ \t\r]*') THEN '' ELSE ltrim(line, '*#:;') END"
)
_TABLES = _map_lines_sql(r"""
    CASE WHEN line[:2] IN ('{|', '|}', '|-') THEN ''
         WHEN line[:1] IN ('|', '!') THEN array_to_string(list_transform(
             regexp_split_to_array(regexp_replace(line, '^(\|\+|.)', ''), '\|\||!!'),
             lambda cell: CASE WHEN contains(split_part(cell, '|', 1), '[[') THEN cell
                               ELSE cell[strpos(cell, '|') + 1:] END), ' ')
         ELSE line END
    """)
_INLINE = (
    _replace_sql("</?[A-Za-z][^<>]*>", " "),
    _replace_sql("''{2,}", " "),
    _replace_sql("&nbsp;", " "),
    _replace_sql(r"\[https?://[^\[\]\n ]*(?: ([^\[\]\n]*))?\]", r"\1"),
)
_LINK = r"\[\[([^\[\]\n|]*)\|?([^\[\]\n]*)\]\]"
_TRIMMED = r"lambda part: nullif(regexp_replace(part, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')"
_LINKS = f"""
CASE WHEN text IS NOT NULL THEN array_to_string(list_transform(
    list_zip(regexp_split_to_array(text, '{_LINK}'),
             list_transform(regexp_extract_all(text, '{_LINK}', 1), {_TRIMMED}),
             list_transform(regexp_extract_all(text, '{_LINK}', 2), {_TRIMMED})),
    lambda p: concat(p[1], ' {{[' || coalesce(p[3], p[2]) || '|' || {title_to_iri_sql("coalesce(p[2], p[3])")} || ']}} ')
), '') END
"""
SQUEEZED = "trim(" + _replace_sql(r"[\p{Cc}\p{Z}]+", " ") + ", ' ')"


def content_articles_sql(articles: str) -> str:
    return f"""
    SELECT {title_to_iri_sql("title")} AS iri, * FROM ({articles}) WHERE NOT regexp_matches(body, '^#(REDIRECT|Redirect)')
    """


def plain_articles_sql(articles: str) -> str:
    bodies_sql = f"SELECT * EXCLUDE (title, body), body AS text FROM ({content_articles_sql(articles)})"
    texts_sql = _apply_passes(
        bodies_sql,
        *_BLOCKS,
        _IMAGES,
        _TEMPLATES,
        _HEADINGS_AND_LISTS,
        _TABLES,
        *_INLINE,
        _LINKS,
        SQUEEZED,
    )
    return f"SELECT * FROM ({texts_sql}) WHERE text <> '' AND NOT regexp_matches(text, '^#(REDIRECT|Redirect)')"


ARTICLES = "SELECT title, body FROM articles"
_BODIES = "SELECT title, body AS text FROM articles"

TITLE_TO_IRI = f"""
SELECT title, 'pt' AS language, {title_to_iri_sql("title")} AS iri FROM articles
UNION SELECT title, unnest(['en', '']), {title_to_iri_sql("title", "")} FROM articles
"""
MARKUP_BLOCKS = _apply_passes(_BODIES, *_BLOCKS)
MARKUP_IMAGES = _apply_passes(_BODIES, _IMAGES)
REMOVE_TEMPLATES = _apply_passes(_BODIES, _TEMPLATES)
MARKUP_HEADINGS_LISTS = _apply_passes(_BODIES, _HEADINGS_AND_LISTS)
MARKUP_TABLES = _apply_passes(_BODIES, _TABLES)
MARKUP_INLINE = _apply_passes(_BODIES, *_INLINE)
MARKUP_LINKS = _apply_passes(_BODIES, _LINKS)
PLAIN_ARTICLES = plain_articles_sql(ARTICLES)
UNLINKED_TEXT = _apply_passes(PLAIN_ARTICLES, _replace_sql(MARKER, r"\1"))

MARKUP_RESIDUE = with_ctes(
    """
    SELECT iri, mark, sum(len(string_split(text, mark)) - 1)::BIGINT AS n_found
    FROM (SELECT *, unnest(['{{', '}}', '[[', ']]', '{[', '<[', '<!--']) AS mark FROM unlinked)
    GROUP BY iri, mark HAVING n_found > 0
    """,
    unlinked=UNLINKED_TEXT,
)

ARTICLE_TRANSFORM = f"""
SELECT {title_to_iri_sql("title", "")} AS title, {_replace_sql("[0-9]", "0")} AS body FROM ({REMOVE_TEMPLATES})
"""
