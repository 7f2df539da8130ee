"""DuckDB reference queries for the corpus jobs that have exact results."""

_NORMALIZED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""
_PLAIN_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _word_windows_sql(table: str, key: str, words: str) -> str:
    """Build a subquery of each word, its position (`place`) and its 13-word window (`ahead`)."""
    return f"""(
    SELECT *, list(word) OVER (PARTITION BY {key} ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM (SELECT {key}, {words} AS words FROM {table})))"""


BENCHMARK_CONTAMINATION = f"""
WITH places AS {_word_windows_sql("documents", "doc_id", _NORMALIZED_WORDS)}, windows AS (
    SELECT DISTINCT item_id::VARCHAR AS item, ahead AS wanted
    FROM {_word_windows_sql("benchmark", "item_id", _NORMALIZED_WORDS)} WHERE place = 1 OR len(ahead) = 13
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item, unnest(range(place, place + len(wanted))) AS hit
          FROM (SELECT doc_id, place, unnest([ahead[:n] FOR n IN range(1, 14)]) AS wanted
                FROM places) JOIN windows USING (wanted))
    GROUP BY doc_id
)
SELECT doc_id, len({_NORMALIZED_WORDS}) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= n_words, false) AS contaminated
FROM documents LEFT JOIN hits USING (doc_id)
"""

REPEATED_PASSAGES = f"""
WITH starts AS (
    SELECT doc_id, place, word,
           len(ahead) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS is_repeat
    FROM {_word_windows_sql("documents", "doc_id", _PLAIN_WORDS)}
), words AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) GROUP BY doc_id
"""
