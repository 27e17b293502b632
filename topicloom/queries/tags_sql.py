"""DuckDB SQL equivalents of the ``tags`` queries."""

from topicloom.queries.shared_sql import (
    IS_ANSWER,
    IS_QUESTION,
    MONTH,
    LATEST_POST_STATES,
    TAG_LIST,
    question_tags_sql,
    training_rows_sql,
)

_TAGGED_CTE = f"WITH tagged AS ({question_tags_sql('posts')})"

TAG_POPULARITY_REPORT = f"""
    {_TAGGED_CTE}
    SELECT tag AS topic, count(*) AS qty, row_number() OVER (ORDER BY qty DESC, tag)::INT AS place
    FROM tagged
    GROUP BY tag
    QUALIFY place <= 5000
"""

REPORT_TOP5_TOPICS = (
    f"SELECT place, topic, qty FROM ({TAG_POPULARITY_REPORT}) WHERE place <= 5"
)

REPORT_TOP100_HEADERLESS = f"""
    SELECT 1 AS line_no, 'topic' AS c1, 'qty' AS c2
    UNION ALL
    SELECT place + 1, topic, qty::VARCHAR FROM ({TAG_POPULARITY_REPORT}) WHERE place < 100
"""

TAG_MONTHLY_TREND = f"""
    {_TAGGED_CTE},
    months AS (
        SELECT {MONTH} AS creation_month, count(DISTINCT id) AS month_questions
        FROM posts
        WHERE {IS_QUESTION}
        GROUP BY creation_month
    )
    SELECT creation_month, tag, count(DISTINCT id) AS questions, month_questions,
        questions / month_questions AS share
    FROM tagged JOIN months ON creation_month = {MONTH}
    GROUP BY creation_month, tag, month_questions
"""

TAG_COOCCURRENCE = f"""
    {_TAGGED_CTE},
    members AS (
        SELECT id, tag, count(*) OVER (PARTITION BY tag) AS questions
        FROM (SELECT DISTINCT id, tag FROM tagged)
    )
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS together,
        together / (a.questions + b.questions - together) AS overlap
    FROM members a JOIN members b ON a.id = b.id AND a.tag < b.tag
    GROUP BY a.tag, b.tag, a.questions, b.questions
"""

TAG_POPULARITY_WITH_ANSWERS = f"""
    {_TAGGED_CTE}
    SELECT tag, count(DISTINCT q.id) AS questions, count(DISTINCT a.id) AS answers,
        questions + answers AS qty
    FROM tagged q LEFT JOIN (SELECT * FROM posts WHERE {IS_ANSWER}) a ON a.parentid = q.id
    GROUP BY tag
"""

TOP_ASKERS_PER_TAG = f"""
    {_TAGGED_CTE}
    SELECT tag,
        row_number() OVER (PARTITION BY tag ORDER BY count(DISTINCT q.id) DESC, u.id)::INT AS place,
        u.id AS user_id, displayname, reputation, count(DISTINCT q.id) AS questions
    FROM tagged q JOIN users u ON q.owneruserid = u.id
    GROUP BY tag, u.id, displayname, reputation
    QUALIFY place <= 5
"""

TAG_DRIFT = f"""
    WITH t AS (SELECT tag, count(*) AS n FROM ({training_rows_sql("posts")}) GROUP BY tag),
    d AS (SELECT tag, count(*) AS n FROM ({training_rows_sql("daily_posts")}) GROUP BY tag),
    counts AS (
        SELECT tag, coalesce(t.n, 0) AS train_rows, coalesce(d.n, 0) AS daily_rows
        FROM t FULL JOIN d USING (tag)
    )
    SELECT *,
        train_rows / greatest(sum(train_rows) OVER (), 1) AS train_share,
        daily_rows / greatest(sum(daily_rows) OVER (), 1) AS daily_share,
        CASE WHEN train_rows = 0 THEN 'new' WHEN daily_rows = 0 THEN 'absent' ELSE 'known' END
            AS status
    FROM counts
"""

TAG_ANSWER_REPORT = f"""
    WITH newest AS ({LATEST_POST_STATES}), per_question AS (
        SELECT q.id, q.tags, q.viewcount,
            count(a.id) > 0 AS is_answered,
            bool_or(a.id = q.acceptedanswerid) AS is_accepted,
            min(a.creationdate - q.creationdate) AS wait
        FROM (SELECT * FROM newest WHERE {IS_QUESTION}) q
        LEFT JOIN (SELECT * FROM newest WHERE {IS_ANSWER}) a ON a.parentid = q.id
        GROUP BY ALL
    )
    SELECT tag, count(*) AS questions,
        count(*) FILTER (is_answered) AS answered,
        count(*) FILTER (is_accepted) AS accepted,
        avg(wait) FILTER (wait >= 0) AS mean_wait_days,
        coalesce(sum(viewcount) FILTER (NOT is_answered), 0)::BIGINT AS unanswered_views
    FROM (SELECT *, unnest(list_distinct({TAG_LIST})) AS tag FROM per_question)
    GROUP BY tag
"""
