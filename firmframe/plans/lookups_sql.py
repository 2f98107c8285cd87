"""DuckDB SQL equivalents of the queries in :mod:`firmframe.plans.lookups`."""

from firmframe.plans.companies_sql import UPSERT_COMPANY_MASTER
from firmframe.plans.pages_sql import (
    EXTRACT_PROFILES,
    FIELDS,
    FIRST_PROFILE_LINK,
    FLAG_BLOCKED,
    PAGE_TEXT,
    PROFILE_LINKS,
    SPACE,
    USABLE_PROFILE_RECORDS,
    strip_sql,
)
from firmframe.plans.results_sql import cleaned, cleaned_columns_sql
from firmframe.schemas import PROFILE_FIELDS, RESULT_COLUMNS

_SEARCH_URL = "'https://registry.invalid/pretraga?n=' || pib"
_FILLED_FIELDS = ", ".join(f"coalesce({name}, '') AS {name}" for name in PROFILE_FIELDS)
_PROFILES = f"(SELECT page_id AS profile_page_id, {FIELDS} FROM ({EXTRACT_PROFILES}))"


def _lookup_sql(keys_sql: str, capture_filter: str = "true") -> str:
    """Build SQL that joins keys to their latest search and profile captures and adds a lookup status.

    Only captures matching ``capture_filter`` are considered.
    """
    return f"""
    WITH newest AS MATERIALIZED (
        SELECT url, page_id, blocked, html IS NOT NULL AS loaded, captured_at
        FROM ({FLAG_BLOCKED}) JOIN page_captures USING (page_id, url) WHERE {capture_filter}
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY page_id DESC) = 1)
    SELECT asked.*, {_SEARCH_URL} AS search_url, search.page_id AS search_page_id,
           search.blocked AS search_blocked, search.loaded AS search_loaded, profile_url,
           profile.page_id AS profile_page_id, profile.captured_at, profile.loaded,
           coalesce(profile.blocked, false) AS blocked,
           CASE WHEN profile_url IS NULL THEN 'no_profile' WHEN profile.loaded THEN 'saved'
                ELSE 'extract_failed' END AS status
    FROM ({keys_sql}) AS asked
    LEFT JOIN newest AS search ON search.url = {_SEARCH_URL}
    LEFT JOIN ({FIRST_PROFILE_LINK}) AS link ON link.page_id = search.page_id
    LEFT JOIN newest AS profile ON profile.url = profile_url"""


READ_KEY_LINES = "SELECT value FROM key_lines"

_KEYS = f"SELECT line_id, file_id, queued_at, {strip_sql('value')} AS pib FROM key_lines WHERE pib <> ''"
_DISTINCT_KEYS = f"SELECT pib, count(*) AS n_lines FROM ({_KEYS}) GROUP BY pib"
_LINES = _lookup_sql(_KEYS)

CLEAN_KEYS = f"SELECT line_id, file_id, pib FROM ({_KEYS})"

WITH_SEARCH_URL = f"SELECT *, {_SEARCH_URL} AS search_url FROM ({CLEAN_KEYS})"

NUMBER_KEYS = f"""
SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS seq FROM ({CLEAN_KEYS})"""

KEY_LIST_QUALITY = f"""
WITH lines AS (SELECT file_id, line_id, {strip_sql("value")} AS pib FROM key_lines),
judged AS (
    SELECT *, pib <> '' AND NOT regexp_full_match(pib, '[0-9]{{8}}') AS malformed,
           arg_min(file_id, line_id) OVER (PARTITION BY pib) AS first_file
    FROM lines)
SELECT file_id, count(*) FILTER (pib = '') AS n_blank, count(*) FILTER (pib <> '') AS n_keys,
       count(DISTINCT nullif(pib, '')) AS n_distinct, count(*) FILTER (malformed) AS n_malformed,
       count(*) FILTER (malformed AND regexp_full_match({cleaned("pib")}, '[0-9]{{8}}'))
           AS n_repairable,
       count(DISTINCT nullif(pib, '')) FILTER (first_file <> file_id) AS n_seen_before
FROM judged GROUP BY file_id"""

LOAD_KEY_FILES = rf"""
WITH lines AS (
    SELECT upload_id, unnest(found) AS line, generate_subscripts(found, 1) AS n
    FROM (SELECT upload_id, regexp_split_to_array(try(decode(content)), '\r\n|\n|\r') AS found
          FROM key_uploads))
SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY n) AS seq,
       {strip_sql("line")} AS pib, count(*) OVER (PARTITION BY upload_id) AS n_keys
FROM lines WHERE pib <> ''"""

JOIN_SEARCH_PAGES = (
    f"SELECT DISTINCT pib, search_url, search_page_id, profile_url FROM ({_LINES})"
)

JOIN_PROFILE_PAGES = (
    f"SELECT DISTINCT pib, profile_url, profile_page_id, captured_at FROM ({_LINES})"
)

CLASSIFY_OUTCOME = f"""
SELECT line_id, pib, search_url, search_page_id, profile_url, profile_page_id, status, blocked
FROM ({_LINES})"""

TO_RESULT_RECORD = f"""
SELECT line_id, pib, {_FILLED_FIELDS} FROM ({_LINES}) JOIN {_PROFILES} USING (profile_page_id)"""

ENRICH_COMPANIES = f"SELECT pib, {FIELDS} FROM ({TO_RESULT_RECORD})"

ENRICH_AND_CLEAN = f"""
SELECT {cleaned_columns_sql(*RESULT_COLUMNS)}
FROM (SELECT pib, {FIELDS} FROM result_rows UNION ALL {ENRICH_COMPANIES})"""

_OPEN_KEYS = f"""
FROM ({_DISTINCT_KEYS})
ANTI JOIN (SELECT unnest([pib, {cleaned("pib")}]) AS pib FROM result_rows) USING (pib)"""

RESUME_ENRICHMENT = f"""
SELECT pib, n_lines, status, {FIELDS}
FROM ({_lookup_sql(_OPEN_KEYS)})
LEFT JOIN (SELECT profile_page_id, {_FILLED_FIELDS} FROM {_PROFILES}) USING (profile_page_id)"""

ENRICH_KEY_FILES = f"""
SELECT upload_id, seq, pib, {_FILLED_FIELDS}
FROM ({_lookup_sql(LOAD_KEY_FILES)}) JOIN {_PROFILES} USING (profile_page_id)"""

REPORT_SKIPPED_KEYS = f"""
SELECT upload_id, seq, pib, status, profile_url FROM ({_lookup_sql(LOAD_KEY_FILES)}) WHERE status <> 'saved'"""

ENRICH_WITHOUT_WALLS = f"""
WITH last_ids AS (SELECT max(page_id) FROM page_captures GROUP BY url)
SELECT pib, profile_page_id AS page_id, captured_at, {FIELDS},
       search_page_id NOT IN (FROM last_ids) OR profile_page_id NOT IN (FROM last_ids) AS fell_back
FROM ({_lookup_sql(_DISTINCT_KEYS, "usable")}) JOIN {_PROFILES} USING (profile_page_id)"""

RUN_SUMMARY = f"""
SELECT file_id, count(*) AS n_lines, count(status) AS n_keys,
       count(*) FILTER (status = 'saved') AS n_saved,
       count(*) FILTER (status = 'no_profile') AS n_no_profile,
       count(*) FILTER (status = 'extract_failed') AS n_extract_failed,
       count(*) FILTER (status = 'saved' AND blocked) AS n_saved_blocked
FROM key_lines LEFT JOIN ({CLASSIFY_OUTCOME}) USING (line_id) GROUP BY file_id"""

RUNNING_SAVED = f"""
SELECT line_id, file_id, count(*) OVER so_far AS seq, pib, status,
       count(*) FILTER (status = 'saved') OVER so_far AS saved_so_far
FROM ({_LINES}) WINDOW so_far AS (PARTITION BY file_id ORDER BY line_id)"""

WRONG_PROFILE_MATCHES = f"""
SELECT pib, profile_url, profile_page_id, blocked, n_lines,
       count(*) OVER (PARTITION BY profile_url) AS n_keys_on_page
FROM ({_lookup_sql(_DISTINCT_KEYS)}) JOIN ({PAGE_TEXT}) ON page_id = profile_page_id
WHERE status = 'saved' QUALIFY NOT contains(text, pib)"""

CAPTURE_GAPS = f"""
WITH reasons AS (
    SELECT *, CASE WHEN search_page_id IS NULL THEN 'missing' WHEN search_blocked THEN 'blocked'
                   WHEN NOT search_loaded THEN 'failed' END AS at_search,
           CASE WHEN profile_url IS NULL THEN NULL WHEN profile_page_id IS NULL THEN 'missing'
                WHEN blocked THEN 'blocked' WHEN NOT loaded THEN 'failed' END AS at_profile
    FROM ({_LINES}))
SELECT if(at_search IS NULL, 'profile', 'search') AS stage,
       if(at_search IS NULL, profile_url, search_url) AS url,
       coalesce(at_search, at_profile) AS reason,
       count(*) AS n_lines, count(DISTINCT pib) AS n_keys, min(queued_at) AS first_queued_at
FROM reasons WHERE reason IS NOT NULL GROUP BY ALL"""

RELATED_PROFILE_REACH = f"""
WITH RECURSIVE edges AS MATERIALIZED ({PROFILE_LINKS}),
reach (url, hops) USING KEY (url) AS (
    SELECT DISTINCT profile_url, 0 FROM ({_LINES}) WHERE profile_url IS NOT NULL
    UNION ALL
    SELECT DISTINCT target_url, hops + 1 FROM reach JOIN edges ON source_url = url
    WHERE target_url NOT IN (SELECT url FROM recurring.reach))
SELECT url, hops, url IN (SELECT url FROM ({FLAG_BLOCKED}) WHERE usable) AS captured FROM reach"""

_DIFFERING = ", ".join(
    f"CASE WHEN kept.{name} IS DISTINCT FROM fresh.{name} THEN '{name}' END"
    for name in PROFILE_FIELDS
)

RECONCILE_RESULTS = f"""
WITH fresh AS (
    SELECT DISTINCT {cleaned_columns_sql(*RESULT_COLUMNS)}
    FROM (FROM ({ENRICH_COMPANIES}) WHERE regexp_full_match(pib, '[0-9]{{8}}')))
SELECT pib, CASE WHEN fresh.pib IS NULL THEN 'only_stored' WHEN kept.pib IS NULL THEN 'only_fresh'
                 WHEN concat({_DIFFERING}) = '' THEN 'same' ELSE 'changed' END AS status,
       CASE WHEN status = 'changed' THEN concat_ws(',', {_DIFFERING}) END AS changed_fields
FROM ({UPSERT_COMPANY_MASTER}) AS kept FULL JOIN fresh USING (pib)"""

BUILD_PROFILE_REGISTER = f"""
SELECT *, pib IN (SELECT pib FROM ({_KEYS})) AS requested
FROM (SELECT regexp_extract(text, 'PIB[:{SPACE}]*([0-9]{{8}})(?:[^0-9]|$)', 1) AS pib,
             page_id, url, captured_at, {FIELDS}
      FROM ({USABLE_PROFILE_RECORDS}) JOIN ({PAGE_TEXT}) USING (page_id))
WHERE pib <> ''
QUALIFY row_number() OVER (PARTITION BY pib ORDER BY captured_at DESC, page_id DESC) = 1"""
