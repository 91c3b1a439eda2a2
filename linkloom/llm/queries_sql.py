"""DuckDB SQL equivalents of the results that need no model. The queries read from a ``documents`` view."""

_WORDS_CTE = r"""
    split AS (
        SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS text,
               regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    placed AS (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
"""

# Flag each word covered by a ``size``-word window that occurs more than once, partitioning by ``scope``.
_COVERED_WORDS_CTE = """
    windows AS (
        SELECT *, CASE WHEN count(*) OVER ahead = {size} THEN md5(string_agg(word, ' ') OVER ahead) END AS sequence
        FROM placed
        WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {size} - 1 FOLLOWING)
    ),
    judged AS (SELECT *, sequence IS NOT NULL AND count(*) OVER (PARTITION BY {scope}) > 1 AS repeated FROM windows),
    covered AS (
        SELECT row_id, word, place,
               bool_or(repeated) OVER (PARTITION BY row_id ORDER BY place ROWS {size} - 1 PRECEDING) AS covered
        FROM judged
    )
"""

REPEATED_PASSAGES = f"""
    WITH {_WORDS_CTE}, {_COVERED_WORDS_CTE.format(size=35, scope="sequence")}
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (covered) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT covered), '')) AS kept_sha256
    FROM split LEFT JOIN covered USING (row_id)
    GROUP BY row_id, doc_id
"""

TEXT_STATISTICS = rf"""
    WITH {_WORDS_CTE}, {_COVERED_WORDS_CTE.format(size=3, scope="row_id, sequence")},
    repeats AS (SELECT row_id, count(*) FILTER (covered) AS repeat_words FROM covered GROUP BY row_id),
    lined AS (
        SELECT *, list_filter(string_split(text, chr(10)), lambda line: line ~ '.*[^\x20\x09-\x0D].*') AS lines
        FROM split
    )
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeat_words, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM lined LEFT JOIN repeats USING (row_id)
"""
