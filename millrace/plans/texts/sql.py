"""DuckDB SQL equivalents of the text reports."""

from collections.abc import Sequence

from millrace.plans.texts.word_pairs import STOP_WORDS


def _pair_counts_sql(positions: str, stop_words: Sequence[str]) -> str:
    return rf"""
    WITH runs AS (SELECT unnest(regexp_extract_all(text, '[^.!?]+')) AS run FROM documents),
    sentences AS MATERIALIZED (
        SELECT row_number() OVER () AS sentence, regexp_split_to_array(run, '[ \t\n\x0B\f\r]+') AS pieces FROM runs
    ),
    cleaned AS (
        SELECT sentence, generate_subscripts(pieces, 1) AS place,
               regexp_replace(lower(unnest(pieces)), '[^a-zа-я0-9]', '', 'g') AS word
        FROM sentences
    ),
    words AS MATERIALIZED (SELECT * FROM cleaned WHERE NOT list_contains({["", *stop_words]}, word))
    SELECT a.word AS word_a, b.word AS word_b, count(*) AS pair_count
    FROM words a JOIN words b ON a.sentence = b.sentence AND {positions}
    GROUP BY ALL
    """


def _weights(terms_expr: str, size: int) -> str:
    return rf"""
    WITH tokenised AS (
        SELECT doc_id, lang, regexp_extract_all(lower(text), '[\p{{L}}\p{{N}}_]{{2,}}') AS tokens FROM documents
    ),
    counts AS (SELECT *, count(*) AS n FROM (SELECT doc_id, lang, unnest({terms_expr}) AS term FROM tokenised) GROUP BY ALL),
    vocabulary AS (
        SELECT term, ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*))) + 1 AS idf
        FROM counts GROUP BY term ORDER BY sum(n) DESC, term LIMIT {size}
    )
    SELECT doc_id, lang, term, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY doc_id)) AS weight
    FROM counts JOIN vocabulary USING (term)
    """


SENTENCE_FILE_PREPARE = r"""
WITH split AS (
    SELECT doc_id, list_filter(
        list_transform(
            regexp_extract_all(text, '[^.!?]+'),
            lambda run: trim(regexp_replace(lower(run), '[\n\r]', ' ', 'g'), ' ')
        ),
        lambda sentence: sentence <> ''
    ) AS sentences
    FROM documents
)
SELECT doc_id, generate_subscripts(sentences, 1)::INTEGER AS sentence_no, unnest(sentences) AS sentence FROM split
"""

WORD_PAIRS_FORWARD = _pair_counts_sql("a.place < b.place", STOP_WORDS)
WORD_PAIRS_SYMMETRIC = _pair_counts_sql("a.place <> b.place", [])

WORD_PAIR_REPORT = f"""
SELECT pair_count, min(word_a || ' ' || word_b, 25) AS pairs FROM ({WORD_PAIRS_FORWARD}) GROUP BY ALL
"""

DOCUMENT_TOP_TERMS = f"""
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 9) DESC, term)::INTEGER AS place,
       term, weight
FROM ({_weights("tokens", 10_000)}) QUALIFY place <= 25
"""

CLASS_TOP_TERMS = f"""
WITH members AS (
    SELECT 'class' AS grouping_kind, lang, doc_id, count(*) OVER (PARTITION BY lang) AS size
    FROM documents WHERE lang IS NOT NULL
    UNION ALL SELECT 'corpus', '', doc_id, count(*) OVER () FROM documents
),
means AS (
    SELECT grouping_kind, members.lang, term, sum(weight) / max(size) AS mean_weight
    FROM members JOIN ({_weights("tokens", 1000)}) USING (doc_id) WHERE weight >= 0.1 GROUP BY ALL
)
SELECT grouping_kind, lang,
       row_number() OVER (PARTITION BY grouping_kind, lang ORDER BY round(mean_weight, 9) DESC, term)::INTEGER AS place,
       term, mean_weight
FROM means QUALIFY place <= 25
"""

_BIGRAMS = "list_transform(list_zip(tokens, tokens[2:], true), lambda pair: pair[1] || ' ' || pair[2])"
BIGRAM_WEIGHTS = (
    f"SELECT doc_id, term AS bigram, weight FROM ({_weights(_BIGRAMS, 5000)})"
)

PROFILE_LINK_HANDLES = r"""
SELECT page_id,
       coalesce(regexp_matches(url, '^https?://(www\.)?(m\.)?[a-z0-9-]+\.example\.(com|net)/'), false) AS accepted,
       CASE WHEN accepted THEN ltrim(regexp_extract(url, '://[^/]*([^?#]*)', 1), '/') END AS handle
FROM pages
"""
