"""Brute-force DuckDB SQL equivalents of some ``queries``, used as reference results in tests."""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps
        FROM embeddings
        WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
    ), scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.steps, c.steps)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
    )
    SELECT query_id,
        (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
        vec_id, score
    FROM scores
    QUALIFY rank <= 5
"""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload,
            max(page_id) OVER (PARTITION BY html) AS latest,
            strlen(payload) >= 1000 AND page_id < latest AS revisits
        FROM pages
    )
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        if(revisits, 'revisit', 'response') AS record_type, if(revisits, latest, NULL) AS refers_to
    FROM payloads
"""

# DuckDB has no CRC-32 function, so compute it bitwise from its initial value and polynomial.
_ID_CRC32 = """xor(4294967295, list_reduce(
    flatten([[(ascii(digit) >> n) & 1 FOR n IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
    lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384),
    4294967295
))"""

UNIGRAM_SCORES = rf"""
    WITH lowered AS (
        SELECT doc_id, translate(
            coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS text
        FROM documents
    ), tokens AS (
        SELECT doc_id, {_ID_CRC32} % 7 = 2 AS held_out,
            unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || [' end']) AS token
        FROM lowered
    ), counts AS (
        SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
    ), totals AS (
        SELECT sum(c)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
    )
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
        sum(log10((coalesce(c, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY ALL
"""

NEAR_DUPLICATE_CLASSES = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents
    ), ngrams AS (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
        FROM (
            SELECT DISTINCT doc_id, unnest([
                array_to_string(words[n + 1 : n + 5], ' ')
                FOR n IN range(greatest(len(words) - 4, 1))
            ]) AS ngram
            FROM split
            WHERE len(words) > 0
        )
    ), links AS (
        SELECT a.doc_id, b.doc_id AS other
        FROM ngrams a JOIN ngrams b ON a.ngram = b.ngram AND a.doc_id <> b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
    ), reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION
        SELECT r.doc_id, l.other FROM reached r JOIN links l ON r.other = l.doc_id
    )
    SELECT doc_id, min(other) AS class_id,
        (SELECT count(*) FROM links l WHERE l.doc_id = reached.doc_id) AS n_links
    FROM reached
    GROUP BY doc_id
"""

_WORD_13GRAMS_SQL = r"""
    SELECT *, unnest([array_to_string(words[n + 1 : n + 13], ' ') FOR n IN range(len(words) - 12)])
        AS run
    FROM (SELECT {0}, regexp_extract_all(lower(text), '[\pL\pN]+') AS words FROM {1})
"""

VERBATIM_LEAKS = f"""
    SELECT DISTINCT doc_id, item_id
    FROM ({_WORD_13GRAMS_SQL.format("doc_id", "documents")})
    JOIN ({_WORD_13GRAMS_SQL.format("item_id", "benchmark")}) USING (run)
"""
