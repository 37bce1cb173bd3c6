"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORDS = r"SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents"

REPEATED_PASSAGES = f"""
WITH split AS ({_WORDS}),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM places WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated FROM windows),
marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

# Covers only the license label columns that do not depend on the signature rules.
BASE_LICENSE_PLACES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[0-9A-Za-z\x{80}-\x{10FFFF}]+') AS words FROM documents),
places AS (SELECT doc_id, lower(unnest(words)) AS word, generate_subscripts(words, 1) - 1 AS place FROM split),
phrases AS (
    SELECT *, CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
                   WHEN word = 'general' AND lead(word) OVER onward = 'public' AND lead(word, 2) OVER onward = 'license'
                   THEN 'gpl' END AS label
    FROM places WINDOW onward AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(word) AS n_words, count(label) AS n_base,
       min(place) FILTER (label IS NOT NULL) AS first_word, max(place) FILTER (label IS NOT NULL) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents LEFT JOIN phrases USING (doc_id) GROUP BY doc_id"""
