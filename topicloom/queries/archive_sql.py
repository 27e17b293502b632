"""DuckDB reference SQL for the ``archive`` queries."""

from topicloom.queries.shared_sql import (
    IS_COPIED,
    MONTH,
    LATEST_POST_STATES,
    POST_COLUMNS,
)

POSTS_WITH_TYPE = (
    "SELECT p.*, t.type FROM posts p JOIN posttypes t ON p.posttypeid = t.id"
)

POSTS_LINK_VALIDATION = """
    SELECT id, 'posttypeid' AS link, posttypeid AS missing_id FROM posts
    WHERE posttypeid IS NOT NULL AND posttypeid NOT IN (SELECT id FROM posttypes)
    UNION
    SELECT id, 'owneruserid', owneruserid FROM posts
    WHERE owneruserid IS NOT NULL AND owneruserid NOT IN (SELECT id FROM users)
    UNION
    SELECT id, 'lasteditoruserid', lasteditoruserid FROM posts
    WHERE lasteditoruserid IS NOT NULL AND lasteditoruserid NOT IN (SELECT id FROM users)
    UNION
    SELECT id, 'parentid', parentid FROM posts WHERE parentid NOT IN (SELECT id FROM posts)
    UNION
    SELECT id, 'acceptedanswerid', acceptedanswerid FROM posts
    WHERE acceptedanswerid NOT IN (SELECT id FROM posts)
"""

LANDING_FILE_AUDIT = f"""
    WITH marked AS (
        SELECT *,
            delivered_at = min(delivered_at) OVER (PARTITION BY id)
                AND id NOT IN (SELECT id FROM posts) AS is_new,
            delivered_at::DATE - coalesce(lasteditdate, creationdate) > 1 AS is_late
        FROM daily_posts
    )
    SELECT file_path, {IS_COPIED} AS copied,
        count(*) AS row_count,
        count(DISTINCT id) AS post_count,
        count(DISTINCT id) FILTER (is_new) AS new_posts,
        count(*) FILTER (is_late) AS late_rows
    FROM marked
    GROUP BY file_path
"""

POSTS_UPSERT_LATEST = LATEST_POST_STATES

LAKE_MONTHLY_LAYOUT = f"""
    SELECT {MONTH} AS creation_month, count(*) AS row_count, count(DISTINCT id) AS post_count
    FROM (SELECT id, creationdate FROM posts UNION ALL SELECT id, creationdate FROM daily_posts)
    GROUP BY creation_month
"""

POST_STATE_HISTORY = f"""
    WITH states AS (
        SELECT {POST_COLUMNS}, row_id, delivered_at FROM daily_posts
        UNION ALL
        SELECT {POST_COLUMNS}, NULL, NULL FROM posts
    ), on_each_day AS (
        SELECT states.*, day
        FROM (SELECT DISTINCT id AS post, delivered_at::DATE AS day FROM states)
        JOIN states ON id = post AND (delivered_at IS NULL OR delivered_at::DATE <= day)
        QUALIFY 1 = row_number() OVER (
            PARTITION BY id, day
            ORDER BY lasteditdate DESC NULLS LAST, delivered_at DESC NULLS LAST, row_id DESC
        )
    ), changed AS (
        SELECT * FROM on_each_day
        QUALIFY struct_pack({POST_COLUMNS}) IS DISTINCT FROM
            lag(struct_pack({POST_COLUMNS})) OVER (PARTITION BY id ORDER BY day NULLS FIRST)
    )
    SELECT {POST_COLUMNS}, (row_number() OVER by_day)::INT AS version,
        day AS valid_from, lead(day) OVER by_day AS valid_to
    FROM changed
    WINDOW by_day AS (PARTITION BY id ORDER BY day NULLS FIRST)
"""
