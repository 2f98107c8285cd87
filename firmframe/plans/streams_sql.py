"""DuckDB SQL that reproduces the final results of :mod:`firmframe.plans.streams`."""

from firmframe.plans.lookups_sql import TO_RESULT_RECORD, WITH_SEARCH_URL
from firmframe.plans.pages_sql import FIELDS, USABLE_PROFILE_RECORDS
from firmframe.plans.results_sql import CLEAN_RESULTS

_QUEUED_KEYS = f"({WITH_SEARCH_URL}) JOIN key_lines USING (line_id)"

ENRICH_INCREMENTAL = TO_RESULT_RECORD

STREAM_NEW_KEYS = f"""
SELECT pib, count(*) AS n_lines, min(queued_at) AS first_queued_at, max(queued_at) AS last_queued_at
FROM {_QUEUED_KEYS} GROUP BY pib"""

STREAM_KEY_CAPTURE_DELAY = f"""
SELECT line_id, pib, queued_at, page_id,
       (epoch_us(captured_at) - epoch_us(queued_at)) // 1000 AS delay_ms
FROM {_QUEUED_KEYS} LEFT JOIN page_captures
     ON url = search_url AND captured_at BETWEEN queued_at AND queued_at + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY captured_at, page_id) = 1"""

STREAM_CURRENT_PROFILES = f"""
SELECT * FROM ({USABLE_PROFILE_RECORDS})
QUALIFY row_number() OVER (PARTITION BY url ORDER BY captured_at DESC, page_id DESC) = 1"""

STREAM_CAPTURE_HEALTH = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', captured_at))) AS hour_start,
       count(*) AS n_captures, count(*) FILTER (blocked) AS n_blocked,
       count(*) FILTER (NOT blocked AND html IS NULL) AS n_failed,
       count(*) FILTER (blocked OR html IS NULL) / count(*) AS unusable_share
FROM (SELECT DISTINCT *, contains(coalesce(final_url, url), 'registracija') AS blocked
      FROM page_captures)
GROUP BY hour_start"""

STREAM_CLEAN_RESULTS = f"""
SELECT row_id,
       CASE WHEN regexp_full_match(pib, '[0-9]{{8}}') THEN 'clean' ELSE 'quarantine' END AS destination,
       pib, {FIELDS}, web
FROM ({CLEAN_RESULTS})"""

STREAM_RUN_SESSIONS = """
WITH marked AS (
    SELECT run_id, saved_at,
           saved_at > lag(saved_at) OVER (PARTITION BY run_id ORDER BY saved_at) + INTERVAL 30 MINUTE
               AS after_break
    FROM result_rows),
numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY run_id ORDER BY saved_at) AS session
    FROM marked)
SELECT run_id, min(saved_at) AS started_at, max(saved_at) AS ended_at, count(*) AS n_rows
FROM numbered GROUP BY run_id, session"""
