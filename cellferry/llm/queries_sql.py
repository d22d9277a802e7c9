"""DuckDB SQL equivalents of selected queries, over the same tables."""

_WORDS_CTE = r"""
    docs AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
               regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    words AS MATERIALIZED (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
"""


def _marked_words_cte(window_size: int, partition_by: str) -> str:
    """Build CTEs that flag words in any n-gram of ``window_size`` words repeated within a ``partition_by`` group."""
    return f"""
    windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = {window_size} AS is_whole
        FROM words
        WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND {window_size - 1} FOLLOWING)
    ),
    counted AS (SELECT *, is_whole AND count(*) OVER (PARTITION BY {partition_by}) > 1 AS recurs FROM windows),
    marked AS (
        SELECT row_no, place, word,
               bool_or(recurs) OVER (PARTITION BY row_no ORDER BY place ROWS {window_size - 1} PRECEDING) AS is_marked
        FROM counted
    )
    """


WORDS_OUTSIDE_RECURRING_PASSAGES = f"""
WITH {_WORDS_CTE}, {_marked_words_cte(35, "phrase")}
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_marked) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_marked), '')) AS kept_sha256
FROM docs LEFT JOIN marked USING (row_no)
GROUP BY row_no, doc_id
"""

BASE_QUALITY_COUNTS = rf"""
WITH {_WORDS_CTE}, {_marked_words_cte(3, "row_no, phrase")},
    counts AS (
        SELECT row_no, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
               count(*) FILTER (is_marked) AS n_repeat_words
        FROM docs LEFT JOIN marked USING (row_no)
        GROUP BY row_no
    ),
    lined AS (
        SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM docs
    )
SELECT doc_id, n_words, word_chars, len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined JOIN counts USING (row_no)
"""
