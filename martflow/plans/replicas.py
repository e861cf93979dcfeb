"""Jobs that replay the change log: current shop tables and the history of user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators.replicas import current_rows, profile_versions, row_versions
from martflow.sources.tables import read_change_entries


def shop_table_replicas(spark: SparkSession, base: str) -> DataFrame:
    """The current rows of every captured shop table, after all inserts, updates and deletions."""
    return current_rows(row_versions(read_change_entries(spark, base)))


def user_profile_history(spark: SparkSession, base: str) -> DataFrame:
    """Every captured version of each user's profile with its period of validity."""
    return profile_versions(read_change_entries(spark, base))


# --- the same results in plain SQL (DuckDB) ---------------------------------

# Every changed row of the shop's tables with the id it concerns; an image's last value per name counts.
ROW_CHANGES_SQL = """
entries AS (SELECT * FROM change_entries QUALIFY row_number() OVER (PARTITION BY entry_id) = 1),
changed AS (
  SELECT e.entry_id, e.executed_at, e.table_name, e.event_type, u.i AS row_index,
         e.rows[u.i + 1].before AS before, e.rows[u.i + 1].after AS after
  FROM entries e CROSS JOIN unnest(range(len(e.rows))) AS u(i)
  WHERE e.database = 'shop' AND e.entry_type = 'ROWDATA' AND e.event_type IN ('INSERT', 'UPDATE', 'DELETE')),
identified AS (
  SELECT *, list_filter(before, lambda x: x.name = 'id')[-1].value AS old_id,
         list_filter(CASE WHEN event_type = 'DELETE' THEN before ELSE after END, lambda x: x.name = 'id')[-1].value AS id
  FROM changed)
"""

SHOP_TABLE_REPLICAS_SQL = "WITH " + ROW_CHANGES_SQL + """,
versions AS (
  SELECT table_name, id, CASE WHEN event_type <> 'DELETE' THEN after END AS after, entry_id, row_index, executed_at
  FROM identified WHERE id IS NOT NULL
  UNION ALL
  SELECT table_name, old_id, NULL, entry_id, row_index, executed_at
  FROM identified WHERE event_type = 'UPDATE' AND id IS NOT NULL AND old_id <> id),
latest AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY entry_id DESC, row_index DESC) = 1)
SELECT table_name, id,
       map_from_entries(list_transform(after, lambda x: {'k': x.name, 'v': x.value})) AS image,
       entry_id, executed_at AS changed_at
FROM latest WHERE after IS NOT NULL
"""

USER_PROFILE_HISTORY_SQL = "WITH " + ROW_CHANGES_SQL + """,
ordered AS (
  SELECT *, row_number() OVER w AS n, lead(executed_at) OVER w AS next_at
  FROM identified WHERE table_name = 'user_info' AND id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY entry_id, row_index)),
spans AS (
  SELECT id, entry_id, row_index, 0 AS part, before AS image, NULL AS valid_from, executed_at AS valid_to
  FROM ordered WHERE n = 1 AND before IS NOT NULL
  UNION ALL
  SELECT id, entry_id, row_index, 1, after, executed_at, next_at FROM ordered WHERE event_type <> 'DELETE')
SELECT id AS user_id, (row_number() OVER (PARTITION BY id ORDER BY entry_id, row_index, part))::INT AS version,
       list_filter(image, lambda x: x.name = 'user_level')[-1].value AS user_level,
       list_filter(image, lambda x: x.name = 'birthday')[-1].value AS birthday,
       list_filter(image, lambda x: x.name = 'gender')[-1].value AS gender, valid_from, valid_to
FROM spans
"""
