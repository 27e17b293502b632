"""DuckDB reference SQL for the ``loading`` queries."""

from topicloom import schemas

_USER_VALUE_COLUMNS = sorted(set(schemas.USERS.names) - {"id"})

_USERS_EMPTY_AS_NULL = """
    SELECT * REPLACE (
        nullif(displayname, '') AS displayname, nullif(emailhash, '') AS emailhash,
        nullif(location, '') AS location, nullif(websiteurl, '') AS websiteurl
    )
    FROM users
"""


def _parse_number_sql(field_index: int, sql_type: str) -> str:
    is_integer = f"regexp_full_match(f[{field_index}], '[+-]?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN try_cast(f[{field_index}] AS {sql_type}) END"


PARSED_USER_RECORDS = rf"""
    SELECT *,
        {_parse_number_sql(1, "BIGINT")} AS id,
        {_parse_number_sql(2, "INT")} AS age,
        CASE WHEN regexp_full_match(f[3], '\d{{4}}-\d\d-\d\d( \d\d?:\d\d.*)?')
            THEN try_cast(f[3][:10] AS DATE) END AS creationdate,
        f[4] AS displayname,
        {_parse_number_sql(5, "INT")} AS downvotes,
        f[6] AS emailhash,
        f[7] AS location,
        {_parse_number_sql(8, "INT")} AS reputation,
        {_parse_number_sql(9, "INT")} AS upvotes,
        {_parse_number_sql(10, "INT")} AS views,
        f[11] AS websiteurl,
        {_parse_number_sql(12, "BIGINT")} AS accountid
    FROM (
        SELECT *, [
            nullif(if(x LIKE '"%"', regexp_replace(x[2:-2], '\\(["\\])', '\1', 'g'), x), '')
            FOR x IN regexp_extract_all(record_text || ',', '(?s)("(?:[^"\\]|\\.)*"|[^,]*),', 1)
        ] AS f
        FROM user_export
        WHERE record_no <> 1 AND record_text <> ''
    )
"""

WEEKLY_DIMENSION_COPY = f"""
    SELECT 'users' AS source_table, * FROM ({_USERS_EMPTY_AS_NULL})
    UNION ALL BY NAME
    SELECT 'posttypes' AS source_table, id, nullif(type, '') AS type FROM posttypes
"""

USERS_CSV_LOAD = (
    f"SELECT record_id, {', '.join(schemas.USERS.names)} FROM ({PARSED_USER_RECORDS})"
)

USERS_CSV_REJECTS = f"""
    WITH checked AS (
        SELECT *, CASE
            WHEN len(f) <> 12 THEN NULL
            WHEN f[1] IS NOT NULL AND id IS NULL THEN 'id'
            WHEN f[2] IS NOT NULL AND age IS NULL THEN 'age'
            WHEN f[3] IS NOT NULL AND creationdate IS NULL THEN 'creationdate'
            WHEN f[5] IS NOT NULL AND downvotes IS NULL THEN 'downvotes'
            WHEN f[8] IS NOT NULL AND reputation IS NULL THEN 'reputation'
            WHEN f[9] IS NOT NULL AND upvotes IS NULL THEN 'upvotes'
            WHEN f[10] IS NOT NULL AND views IS NULL THEN 'views'
            WHEN f[12] IS NOT NULL AND accountid IS NULL THEN 'accountid'
        END AS bad_column
        FROM ({PARSED_USER_RECORDS})
    )
    SELECT record_id, file_name, record_no, record_text, CASE
        WHEN len(f) <> 12 THEN 'field_count'
        WHEN bad_column IS NOT NULL THEN 'bad_value'
        WHEN f[1] IS NULL THEN 'missing_id'
    END AS reason, bad_column
    FROM checked
    WHERE reason IS NOT NULL
"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(o.{c} IS DISTINCT FROM n.{c}, '{c}', NULL)" for c in _USER_VALUE_COLUMNS
)

USERS_WEEKLY_CHANGES = f"""
    WITH o AS (
        SELECT * FROM ({USERS_CSV_LOAD})
        WHERE id IS NOT NULL
        QUALIFY record_id = max(record_id) OVER (PARTITION BY id)
    )
    SELECT coalesce(o.id, n.id) AS id,
        CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END
            AS change,
        if(change = 'update', concat_ws(',', {_CHANGED_COLUMN_EXPRS}), NULL) AS changed_columns
    FROM o FULL JOIN ({_USERS_EMPTY_AS_NULL}) n ON o.id = n.id
    WHERE changed_columns IS DISTINCT FROM ''
"""

_DECIMAL_PATTERN = r"'[+-]?[0-9]+(\.[0-9]+)?'"

# Maps each legacy column with a mismatched type to (cast expression, truncation condition).
_CONVERSIONS = {
    "answercount": (
        f"""CASE WHEN regexp_full_match(trim(answercount, ' '), {_DECIMAL_PATTERN})
            THEN try_cast(split_part(trim(answercount, ' '), '.', 1) AS INT) END""",
        "trim(split_part(answercount, '.', 2), '0 ') <> ''",
    ),
    "commentcount": (
        "try_cast(trunc(commentcount) AS INT)",
        "commentcount <> trunc(commentcount)",
    ),
    "creationdate": ("creationdate::DATE", "creationdate::TIME <> TIME '00:00:00'"),
    "lasteditdate": (
        r"""CASE WHEN regexp_full_match(trim(lasteditdate, ' '), '(?s)\d{4}-\d\d-\d\d([ T].*)?')
            THEN try_cast(trim(lasteditdate, ' ')[:10] AS DATE) END""",
        "length(trim(lasteditdate, ' ')) > 10",
    ),
    "score": (
        f"""CASE WHEN regexp_full_match(trim(score, ' '), {_DECIMAL_PATTERN})
            AND isfinite(try_cast(score AS FLOAT)) THEN try_cast(score AS FLOAT) END""",
        "false",
    ),
    "viewcount": ("try_cast(viewcount AS INT)", "false"),
}

_CONVERTED_COLUMN_EXPRS = ", ".join(
    f"{cast_expr} AS {name}" for name, (cast_expr, _) in _CONVERSIONS.items()
)

POSTS_TYPE_CONVERSION = f"""
    SELECT {", ".join(schemas.POSTS.names)}
    FROM (SELECT * REPLACE ({_CONVERTED_COLUMN_EXPRS}), NULL::INT AS favoritecount FROM legacy_posts)
"""

TYPE_CONVERSION_LOSSES = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name,
        count({name}) AS filled,
        count({name}) FILTER ({cast_expr} IS NULL) AS nulled,
        count({cast_expr}) FILTER ({is_truncated}) AS truncated
    FROM legacy_posts
    """ for name, (cast_expr, is_truncated) in _CONVERSIONS.items())
