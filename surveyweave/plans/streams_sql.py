"""Reference SQL (DuckDB dialect) for the streaming queries' final results."""

from .assembly_sql import GEO_CTE, with_ctes

STREAM_SUBMISSION_UPSERT_SQL = with_ctes(GEO_CTE) + """
SELECT household_id, wave, cons_quint, hh_size, adulteq, upload_ts FROM cover"""

STREAM_FIELDWORK_PROGRESS_SQL = with_ctes(GEO_CTE) + """
SELECT g.wave, g.region, count(*) AS households,
  count(*) FILTER (WHERE c.upload_ts > c.interview_ts + INTERVAL 30 DAYS) AS late, max(c.upload_ts) AS last_upload
FROM geo g JOIN cover c USING (household_id, wave) GROUP BY g.wave, g.region"""
