"""DuckDB SQL implementations of the reports that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_NORMALIZED_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def _word_positions_cte(words_sql: str) -> str:
    return f"""
    split AS (SELECT doc_id, coalesce(text, '') AS text, {words_sql} AS w FROM documents),
    placed AS (SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS place FROM split)"""


def _phrases_cte(size: int) -> str:
    """Build a CTE of the phrase starting at each word position, truncated at the end of the text."""
    return f"""
    phrases AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase,
               count(*) OVER ahead AS size
        FROM placed
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place
            ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING))"""


CONTAMINATION_REPORT = f"""
WITH {_word_positions_cte(_NORMALIZED_WORDS_SQL)}, {_phrases_cte(10)},
items AS (SELECT item_id::VARCHAR AS item_id, {_NORMALIZED_WORDS_SQL} AS w FROM benchmark),
item_starts AS (
    SELECT *, unnest(range(1, greatest(len(w) - 8, 2))) AS first FROM items WHERE len(w) > 0),
windows AS (
    SELECT item_id, least(len(w), 10) AS size, array_to_string(w[first:first + 9], ' ') AS phrase
    FROM item_starts),
passages AS (
    SELECT doc_id, place, array_to_string(string_split(phrase, ' ')[1:sizes.size], ' ') AS phrase
    FROM phrases JOIN (SELECT DISTINCT size FROM windows) sizes ON sizes.size <= phrases.size),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
    FROM passages JOIN windows USING (phrase))
SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT hit) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

REPEATED_WORDS_REPORT = f"""
WITH {_word_positions_cte(_WORDS_SQL)}, {_phrases_cte(13)},
later AS (
    SELECT doc_id, place FROM phrases WHERE size = 13
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
removed AS (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""
