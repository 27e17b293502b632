"""DuckDB SQL equivalents of the ``terms`` queries that return exact results."""

from topicloom.queries.shared_sql import (
    term_occurrences_sql,
    cleaned_texts_sql,
    training_rows_sql,
)

_VOCABULARY_CTE = f"""
    WITH training AS MATERIALIZED (
        SELECT id, text, tag, row_number() OVER () AS doc FROM ({training_rows_sql("posts")})
    ),
    occurrences AS ({term_occurrences_sql("training")}),
    vocabulary AS (
        SELECT term, count(*) AS term_count, count(DISTINCT doc) AS doc_freq,
            if(doc_freq < 5, 0, ln(((SELECT count(*) FROM training) + 1) / (doc_freq + 1))) AS idf,
            (row_number() OVER (ORDER BY term_count DESC, term) - 1)::INT AS term_index
        FROM occurrences
        GROUP BY term
        QUALIFY term_index < 65536
    )
"""

_DELIVERED_TEXTS = f"({cleaned_texts_sql('daily_posts')})"

POST_TOKENS = f"""
    WITH tokenized AS (
        SELECT DISTINCT id, string_split(text, ' ') AS tokens,
            (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS ignored
        FROM ({cleaned_texts_sql("posts")})
    )
    SELECT id, tokens, [t FOR t IN tokens IF NOT list_contains(ignored, t)] AS filtered
    FROM tokenized
"""

TERM_VOCABULARY = (
    f"{_VOCABULARY_CTE} SELECT term, term_count, term_index FROM vocabulary"
)

TERM_IDF = f"{_VOCABULARY_CTE} SELECT term, doc_freq, idf FROM vocabulary"

QUESTION_TF_IDF = f"""
    {_VOCABULARY_CTE}
    SELECT id, term, count(*)::INT AS tf, tf * idf AS tf_idf
    FROM ({term_occurrences_sql("(SELECT DISTINCT id, text FROM training)")})
    JOIN vocabulary USING (term)
    GROUP BY id, term, idf
"""

DAILY_TF_IDF = f"""
    {_VOCABULARY_CTE}
    SELECT row_id, term, count(*)::INT AS tf, tf * idf AS tf_idf
    FROM ({term_occurrences_sql(_DELIVERED_TEXTS)}) JOIN vocabulary USING (term)
    GROUP BY row_id, term, idf
"""

VOCABULARY_COVERAGE = f"""
    {_VOCABULARY_CTE}
    SELECT d.delivered_at::DATE AS delivery_date,
        count(DISTINCT row_id) AS post_rows,
        count(term) AS term_count,
        count(term) FILTER (idf IS NULL) AS unknown_terms,
        post_rows - count(DISTINCT row_id) FILTER (idf > 0) AS featureless_rows
    FROM {_DELIVERED_TEXTS} d
    LEFT JOIN ({term_occurrences_sql(_DELIVERED_TEXTS)}) USING (row_id)
    LEFT JOIN vocabulary USING (term)
    GROUP BY delivery_date
"""

TOP_TERMS_PER_TAG = f"""
    {_VOCABULARY_CTE},
    weights AS (
        SELECT tag, term, count(*) AS term_count, count(*) * idf AS weight
        FROM occurrences JOIN vocabulary USING (term)
        WHERE idf > 0
        GROUP BY tag, term, idf
    )
    SELECT tag,
        row_number() OVER (PARTITION BY tag ORDER BY round(weight, 6) DESC, term)::INT AS place,
        term, term_count, weight
    FROM weights
    QUALIFY place <= 10
"""

APPROX_FREQUENT_TERMS = f"""
    SELECT term, count(*) AS est_count
    FROM ({term_occurrences_sql(f"({cleaned_texts_sql('posts')})")})
    GROUP BY term
    QUALIFY 1000 * est_count >= sum(est_count) OVER ()
"""
