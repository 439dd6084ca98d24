"""DuckDB reference queries that define the expected output of some of the corpus jobs.

The queries read from views with the same names as the input tables.
"""

from string import ascii_lowercase, ascii_uppercase

from riskloom.llm.jobs import NEAR_DUPLICATE_PERCENT, URL_RULES_SQL

_TRANSLATE_LOWER_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"

PAGE_VERDICTS_SQL = f"""
WITH located AS (
    SELECT row_number() OVER () AS row_no, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_TRANSLATE_LOWER_ARGS}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, page.host, page.path, listed.host || listed.path AS rule,
    coalesce(listed.verdict, 'allow') AS verdict
FROM located AS page LEFT JOIN ({URL_RULES_SQL}) AS listed
    ON ends_with('.' || page.host, '.' || listed.host) AND starts_with(page.path, listed.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1"""

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(normal) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), {_TRANSLATE_LOWER_ARGS}) AS normal FROM documents)
WINDOW copies AS (PARTITION BY normal)"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id,
        regexp_extract_all(translate(coalesce(text, ''), {_TRANSLATE_LOWER_ARGS}), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n_words - 4, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= {NEAR_DUPLICATE_PERCENT} * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(target) AS component_id,
    doc_id = min(target) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id"""
