"""Brute-force DuckDB SQL reference implementations of the exact corpus queries, used by tests to verify results."""

import string

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS_SPLIT_ON_PUNCTUATION = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WORDS_SPLIT_ON_WHITESPACE = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
)
_CONNECTED_COMPONENTS = """
reached(id, other) AS (
    SELECT id, id FROM links UNION SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other),
components AS (SELECT id, min(other) AS root FROM reached GROUP BY id)"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
ranked AS (
    SELECT *, payload_bytes >= 100 AND row_number() OVER alike > 1 AS is_revisit, min(page_id) OVER alike AS original
    FROM payloads WINDOW alike AS (PARTITION BY payload_digest ORDER BY page_id))
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, original, NULL) AS refers_to
FROM ranked"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SPLIT_ON_PUNCTUATION} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SPLIT_ON_PUNCTUATION} AS words, least(len(words), 10) AS size FROM benchmark WHERE size > 0),
item_windows AS (
    SELECT item_id, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS passage FROM items),
doc_windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS place,
           unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM docs JOIN (SELECT DISTINCT size FROM items) ON size <= len(words)),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
    FROM doc_windows JOIN item_windows USING (passage))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hit_words USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE docs AS (SELECT doc_id AS id, {_WORDS_SPLIT_ON_WHITESPACE} AS words FROM documents),
shingles AS (
    SELECT DISTINCT id, unnest([words[i : i + 3] FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM docs WHERE len(words) > 0),
sizes AS (SELECT id, count(*) AS size FROM shingles GROUP BY id),
pairs AS (SELECT a.id, b.id AS other, count(*) AS common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT p.id, other FROM pairs p JOIN sizes a ON a.id = p.id JOIN sizes b ON b.id = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)),{_CONNECTED_COMPONENTS}
SELECT id AS doc_id, coalesce(size, 0) AS n_shingles, coalesce(root, id) AS component_id, component_id = id AS kept
FROM docs LEFT JOIN sizes USING (id) LEFT JOIN components USING (id)"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x != 0 FOR x IN embedding])),
links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b
    ON a.id != b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.9),
degrees AS (SELECT id, count(*) AS degree FROM links GROUP BY id),{_CONNECTED_COMPONENTS}
SELECT id AS vec_id, coalesce(degree, 0) AS n_links, coalesce(root, id) AS component_id, component_id = id AS kept
FROM (SELECT vec_id AS id FROM embeddings) LEFT JOIN degrees USING (id) LEFT JOIN components USING (id)"""
