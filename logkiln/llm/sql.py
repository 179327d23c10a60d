"""DuckDB reference implementations of the queries that need no trained model or tokenizer.

The queries read views named after the tables. They favour clarity over speed, comparing words instead of hashes, and
are only suitable for small corpora.
"""

from string import ascii_lowercase, ascii_uppercase

_LOWER_TEXT = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM numbered
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5 OR place = 1
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))
),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON source = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH
texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::text, text FROM benchmark
),
split AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id, item_id,
        coalesce(regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS words
    FROM texts
),
numbered AS (SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
phrases AS (
    SELECT doc_id, item_id, place,
        list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM numbered
),
windows AS (SELECT item_id, ahead AS phrase FROM phrases WHERE doc_id IS NULL AND (len(ahead) = 13 OR place = 1)),
runs AS (
    SELECT doc_id, place, ahead[:size] AS phrase
    FROM phrases JOIN (SELECT DISTINCT len(phrase) AS size FROM windows) ON size <= len(ahead)
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS hit FROM runs JOIN windows USING (phrase)
),
sizes AS (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM sizes LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
