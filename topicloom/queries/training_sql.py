"""DuckDB SQL equivalent of the only ``training`` query that needs no model."""

from topicloom.queries.shared_sql import training_rows_sql

ACCURACY_CEILING = f"""
    WITH training AS ({training_rows_sql("posts")}),
    texts AS (
        SELECT sum(n) AS text_rows, max(n) AS best
        FROM (SELECT text, count(*) AS n FROM training GROUP BY text, tag)
        GROUP BY text
    )
    SELECT coalesce(sum(text_rows), 0)::BIGINT AS row_count,
        count(*) AS text_count,
        coalesce(sum(best), 0)::BIGINT AS best_correct,
        sum(best) / sum(text_rows) AS ceiling,
        (SELECT max(n) FROM (SELECT count(*) AS n FROM training GROUP BY tag)) / sum(text_rows)
            AS baseline
    FROM texts
"""
