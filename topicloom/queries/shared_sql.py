"""DuckDB SQL fragments shared by the other ``*_sql`` modules."""

from topicloom import schemas

POST_COLUMNS = ", ".join(schemas.POSTS.names)

IS_QUESTION = "posttypeid IN (SELECT id FROM posttypes WHERE type = 'Question')"
IS_ANSWER = "posttypeid IN (SELECT id FROM posttypes WHERE type = 'Answer')"
IS_COPIED = "starts_with(file_path, 'Posts/') AND ends_with(file_path, '.parquet')"
MONTH = "coalesce(strftime(creationdate, '%Y-%m'), 'unknown')"
TAG_LIST = "string_split(trim(replace(replace(tags, '<', ' '), '>', ''), ' '), ' ')"

# DuckDB's "." and "\S" differ from Java's, so line terminators and whitespace are explicit.
PLAIN_TEXT = r"regexp_replace(body, '<[^>\n\r\x{85}\x{2028}\x{2029}]*>', '', 'g')"
_WITHOUT_URLS = rf"regexp_replace({PLAIN_TEXT}, 'http[^ \t\n\x0B\f\r]+', '', 'g')"
CLEAN_TEXT = f"trim(lower(regexp_replace({_WITHOUT_URLS}, '[^A-z]+', ' ', 'g')))"
STRICT_TEXT = f"trim(lower(regexp_replace({_WITHOUT_URLS}, '[^A-Za-z]+', ' ', 'g')))"

LATEST_POST_STATES = f"""
    SELECT * EXCLUDE (delivered_at)
    FROM (
        SELECT {POST_COLUMNS}, row_id, delivered_at FROM daily_posts
        UNION ALL
        SELECT {POST_COLUMNS}, NULL, NULL FROM posts
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY lasteditdate DESC NULLS LAST, delivered_at DESC NULLS LAST, row_id DESC
    )
"""


def question_tags_sql(table: str) -> str:
    """Build SQL that explodes the questions in ``table`` to one row per ``tag`` and ``tag_no``."""
    return f"""
        SELECT *, unnest({TAG_LIST}) AS tag, (generate_subscripts({TAG_LIST}, 1) - 1)::INT AS tag_no
        FROM {table}
        WHERE {IS_QUESTION}
    """


def training_rows_sql(table: str) -> str:
    """Build SQL that adds cleaned ``text`` to ``question_tags_sql``, dropping null bodies."""
    return f"SELECT *, {CLEAN_TEXT} AS text FROM ({question_tags_sql(table)}) WHERE body IS NOT NULL"


def cleaned_texts_sql(table: str) -> str:
    """Build SQL that adds cleaned ``text`` to ``table``, dropping null bodies."""
    return f"SELECT *, {CLEAN_TEXT} AS text FROM {table} WHERE body IS NOT NULL"


def term_occurrences_sql(table: str) -> str:
    """Build SQL that explodes ``text`` to one row per ``term`` occurrence, excluding stop words."""
    return f"""
        SELECT * FROM (SELECT *, unnest(string_split(text, ' ')) AS term FROM {table})
        WHERE term NOT IN (SELECT lower(word) FROM stop_words)
    """
