"""DuckDB SQL for the final results of the ``streams`` queries that need no model."""

from topicloom.queries.shared_sql import (
    LATEST_POST_STATES,
    term_occurrences_sql,
    question_tags_sql,
    training_rows_sql,
)

STREAM_TRAINING_ROWS = f"""
    SELECT row_id, tag_no, id, text, tag FROM ({training_rows_sql("daily_posts")})
"""

STREAM_CURRENT_TAG_COUNTS = f"""
    WITH newest AS ({LATEST_POST_STATES})
    SELECT tag, count(DISTINCT id) AS questions FROM ({question_tags_sql("newest")}) GROUP BY tag
"""

STREAM_DAILY_TAG_COUNTS = f"""
    SELECT creationdate, tag, count(DISTINCT id) AS questions
    FROM ({question_tags_sql("daily_posts")})
    WHERE creationdate IS NOT NULL
    GROUP BY creationdate, tag
"""

STREAM_TERM_IDF = f"""
    WITH prepared AS MATERIALIZED (
        SELECT text, row_number() OVER () AS doc
        FROM (
            SELECT text FROM ({training_rows_sql("posts")})
            UNION ALL
            SELECT text FROM ({training_rows_sql("daily_posts")})
        )
    )
    SELECT term, count(DISTINCT doc) AS doc_freq,
        ln(((SELECT count(*) FROM prepared) + 1) / (doc_freq + 1)) AS idf
    FROM ({term_occurrences_sql("prepared")})
    GROUP BY term
    HAVING doc_freq >= 5
"""
