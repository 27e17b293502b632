"""DuckDB SQL equivalents of the ``preparation`` queries."""

from topicloom.queries.shared_sql import (
    CLEAN_TEXT,
    PLAIN_TEXT,
    STRICT_TEXT,
    TAG_LIST,
    question_tags_sql,
    training_rows_sql,
)

POST_CLEAN_TEXT = f"""
    SELECT DISTINCT id,
        {PLAIN_TEXT} AS plain_text, {CLEAN_TEXT} AS clean_text, {STRICT_TEXT} AS strict_text
    FROM posts
"""

POST_TAG_LISTS = f"""
    SELECT DISTINCT id, {TAG_LIST} AS tag_list, coalesce(len(tag_list), 0)::INT AS tag_count
    FROM posts
"""

QUESTION_TAG_CHECKPOINT = (
    f"SELECT id, {PLAIN_TEXT} AS text, tag FROM ({question_tags_sql('posts')})"
)

TRAINING_TABLE = f"SELECT id, text, tag FROM ({training_rows_sql('posts')})"

TRAINING_ROW_FUNNEL = f"""
    WITH outcomes AS (
        SELECT p.id, tags, CASE
            WHEN posttypeid IS NULL THEN 'null_type'
            WHEN t.id IS NULL THEN 'unknown_type'
            WHEN type IS DISTINCT FROM 'Question' THEN 'not_question'
            WHEN body IS NULL THEN 'null_body'
            WHEN tags IS NULL THEN 'null_tags'
            ELSE 'used'
        END AS outcome
        FROM posts p LEFT JOIN posttypes t ON p.posttypeid = t.id
    )
    SELECT outcome, count(*) AS post_rows, count(DISTINCT id) AS post_count,
        sum(if(outcome = 'used', len({TAG_LIST}), 0))::BIGINT AS training_rows
    FROM outcomes
    GROUP BY outcome
"""

LABEL_INDEX = f"""
    SELECT tag, count(*) AS tag_rows,
        (row_number() OVER (ORDER BY count(*) DESC, tag) - 1)::INT AS label
    FROM ({TRAINING_TABLE})
    GROUP BY tag
"""

TOP_TAGS_TRAINING_TABLE = f"""
    SELECT id, text, tag, label
    FROM ({TRAINING_TABLE}) JOIN ({LABEL_INDEX}) USING (tag)
    WHERE label < 20
"""

DAILY_LABEL_ROUND_TRIP = f"""
    SELECT row_id, tag_no, d.tag, label, l.tag AS decoded
    FROM ({question_tags_sql("daily_posts")}) d LEFT JOIN ({LABEL_INDEX}) l ON d.tag = l.tag
"""
