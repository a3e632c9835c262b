"""Brute-force DuckDB reference queries that the tests use to validate job output."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_WORD_PATTERN}) AS w FROM documents),
items AS (SELECT DISTINCT item_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_WORD_PATTERN}) AS w FROM benchmark),
windows AS (
    SELECT item_id, hash(w) AS variant, least(13, len(w)) AS width, unnest(range(len(w) - width + 1)) AS item_start,
        unnest([array_to_string(w[i + 1:i + width], ' ') FOR i IN range(len(w) - width + 1)]) AS words
    FROM items WHERE len(w) > 0),
grams AS (
    SELECT doc_id, unnest(range(len(w) - width + 1)) AS start,
        unnest([array_to_string(w[i + 1:i + width], ' ') FOR i IN range(len(w) - width + 1)]) AS words
    FROM docs, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT *,
        start - row_number() OVER (PARTITION BY doc_id, item_id, variant, start - item_start ORDER BY start) AS run
    FROM grams JOIN windows USING (words)),
matches AS (
    SELECT doc_id, item_id, range(min(start), max(start + width)) AS places
    FROM hits GROUP BY doc_id, item_id, variant, start - item_start, run),
found AS (
    SELECT doc_id, len(list_distinct(flatten(list(places)))) AS hit, max(len(places)) AS longest,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM matches GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated, coalesce(longest, 0) AS longest_match
FROM docs LEFT JOIN found USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
firsts AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END
        AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
    NULL::VARCHAR AS problem
FROM firsts
"""

DOCUMENT_QUALITY = rf"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, {_WORD_PATTERN}) AS w,
        [line FOR line IN string_split(t, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(len(w) - 2)) AS start, unnest([w[i + 1:i + 3] FOR i IN range(len(w) - 2)]) AS words
    FROM docs),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1),
covered AS (SELECT doc_id, len(list_distinct(flatten(list(range(start, start + 3))))) AS n FROM repeated GROUP BY 1)
SELECT doc_id, len(w) AS n_words, length(coalesce(array_to_string(w, ''), '')) AS word_chars,
    len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND n_symbols <= 0.02 * length(t)
        AND len(regexp_extract_all(t, '\p{{Lu}}')) <= 0.4 * length(t)
        AND len(regexp_extract_all(t, '[^\pL\pM\x20\x09-\x0D]')) <= 0.4 * length(t)
        AND 2 * length(array_to_string(list_distinct(lines), '')) >= length(array_to_string(lines, ''))
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM docs LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS w FROM documents),
sets AS (
    SELECT doc_id,
        list_distinct([array_to_string(w[i + 1:i + 5], ' ') FOR i IN range(greatest(len(w) - 4, sign(len(w))))]) AS s
    FROM docs),
postings AS (SELECT doc_id, len(s) AS size, unnest(s) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS src, b.doc_id AS dst FROM postings a JOIN postings b USING (shingle)
    WHERE a.doc_id <> b.doc_id
    GROUP BY src, dst, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT dst, origin FROM reached JOIN links ON src = doc_id WHERE origin < dst)
SELECT doc_id, len(s) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
