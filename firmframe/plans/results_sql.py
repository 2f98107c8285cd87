"""DuckDB SQL equivalents of the queries in :mod:`firmframe.plans.results`."""

from firmframe.plans.pages_sql import SPACE
from firmframe.schemas import RESULT_COLUMNS, STORED_COLUMNS

_ISSUES = {
    "pib": "{0} <> '' AND (contains({0}, '.') OR length({0}) <> 8)",
    "telefon": "contains({0}, '.0') OR {0}[:2] IN ('67', '68', '69')",
    "kd": "contains({0}, '.0')",
    "naziv": "regexp_matches({0}, '[čćđšžČĆĐŠŽ]')",
}


def cleaned(column: str) -> str:
    """Return the SQL expression for a column's cleaned value."""
    if column == "pib":
        return """CASE WHEN pib <> '' THEN regexp_extract(pib, '^[+-]?')
            || repeat('0', greatest(0, 8 - length(split_part(pib, '.', 1))))
            || regexp_extract(pib, '^[+-]?([^.]*)', 1) END"""
    if column == "telefon":
        return r"nullif(regexp_replace(regexp_replace(telefon, '\.0$', ''), '^6[789]', '0\0'), '')"
    if column == "kd":
        return r"nullif(regexp_replace(kd, '\.0$', ''), '')"
    if column in ("naziv", "email", "grad", "web"):
        digraph_sql = f"replace(replace({column}, 'đ', 'dj'), 'Đ', 'Dj')"
        return f"nullif(translate({digraph_sql}, 'čćšžČĆŠŽ', 'ccszCCSZ'), '')"
    return f"nullif({column}, '')"


def cleaned_columns_sql(*columns: str) -> str:
    return ", ".join(f"{cleaned(column)} AS {column}" for column in columns)


def _issue_count_sql(column: str, name: str) -> str:
    return f"count(*) FILTER ({_ISSUES[column].format(column)}) AS {name}"


def _csv_round_trip_sql(columns: tuple[str, ...]) -> str:
    select_list = ", ".join(f"nullif({column}, '') AS {column}" for column in columns)
    return f"SELECT {select_list} FROM result_rows"


READ_RESULTS_CSV = _csv_round_trip_sql(STORED_COLUMNS)

APPEND_RESULTS_CSV = _csv_round_trip_sql(RESULT_COLUMNS)

OVERWRITE_RESULTS_CSV = _csv_round_trip_sql(RESULT_COLUMNS)

COUNT_ROWS = f"""
SELECT (SELECT count(*) FROM key_lines WHERE regexp_matches(value, '[^{SPACE}]')) AS n_keys,
       count(*) AS n_rows
FROM result_rows"""

AUDIT_PIB = f"SELECT {_issue_count_sql('pib', 'pib_issues')} FROM result_rows"

AUDIT_PHONE = f"SELECT {_issue_count_sql('telefon', 'phone_issues')} FROM result_rows"

AUDIT_KD = f"SELECT {_issue_count_sql('kd', 'kd_issues')} FROM result_rows"

AUDIT_DIACRITICS = (
    f"SELECT {_issue_count_sql('naziv', 'diacritic_issues')} FROM result_rows"
)

_ALL_ISSUES = f"""{_issue_count_sql("pib", "pib_issues")}, {_issue_count_sql("telefon", "phone_issues")},
    {_issue_count_sql("kd", "kd_issues")}, {_issue_count_sql("naziv", "diacritic_issues")}"""

AUDIT_RESULTS = f"SELECT count(*) AS n_rows, {_ALL_ISSUES} FROM result_rows"

_FILLED = ", ".join(
    f"count(nullif({column}, '')) AS n_{column}" for column in RESULT_COLUMNS
)

RUN_QUALITY = f"""
SELECT run_id, count(*) AS n_rows, {_FILLED},
       count(*) FILTER (concat(naziv, email, telefon, kd, prihod, broj_zaposlenih, grad) = '')
           AS n_empty,
       {_ALL_ISSUES}
FROM result_rows GROUP BY run_id"""

VALIDATE_PHONE = rf"""
SELECT row_id, telefon, regexp_replace(telefon, '[{SPACE}-]', '', 'g') AS compact,
       regexp_full_match(compact, '\+?\p{{Nd}}{{8,15}}') AS is_valid
FROM result_rows WHERE telefon <> ''"""

NORMALIZE_PIB = f"SELECT row_id, {cleaned_columns_sql('pib')} FROM result_rows"

NORMALIZE_PHONE = f"SELECT row_id, {cleaned_columns_sql('telefon')} FROM result_rows"

NORMALIZE_KD = f"SELECT row_id, {cleaned_columns_sql('kd')} FROM result_rows"

FOLD_DIACRITICS = f"""
SELECT row_id, {cleaned_columns_sql("naziv", "email", "grad", "web")} FROM result_rows"""

CLEAN_RESULTS = f"""
SELECT row_id, run_id, saved_at, {cleaned_columns_sql(*STORED_COLUMNS)} FROM result_rows"""

KEEP_RECORD_ORDER = f"""
SELECT row_number() OVER (ORDER BY row_id) AS position, {", ".join(RESULT_COLUMNS)},
       pib IS NOT NULL AND row_id = max(row_id) OVER (PARTITION BY pib) AS is_newest
FROM ({CLEAN_RESULTS})"""

PREVIEW_RESULTS = f"""
SELECT (row_number() OVER (ORDER BY row_id))::INT AS position, row_id, naziv, pib, telefon, kd
FROM ({CLEAN_RESULTS}) ORDER BY row_id LIMIT 5"""

_CELLS = " UNION ALL ".join(
    f"""SELECT row_id, '{column}' AS field, {column} AS old_value, {cleaned(column)} AS new_value,
               old_value IS DISTINCT FROM new_value AS changed,
               coalesce({_ISSUES.get(column, "false").format("new_value")}, false) AS still_flagged
        FROM result_rows"""
    for column in ("pib", "naziv", "email", "telefon", "kd", "grad", "web")
)

CLEANING_CHANGES = (
    f"SELECT * FROM ({_CELLS}) WHERE old_value <> '' AND (changed OR still_flagged)"
)

# One row per cell of every file. A newline is appended so that every cell ends with a delimiter.
_FILE_CELLS = r"""
WITH matched AS (
    SELECT export_id, regexp_extract_all(
        regexp_replace(content, '^\x{feff}', '') || chr(10),
        '(?:"(?:[^"]|"")*(?:"|$))?[^,\r\n]*(?:[,\r\n]|$)') AS found
    FROM result_files),
cells AS (
    SELECT *, count(*) FILTER (cell NOT LIKE '%,') OVER (
               PARTITION BY export_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS line
    FROM (SELECT export_id, unnest(found) AS cell, generate_subscripts(found, 1) AS n FROM matched)
    WHERE cell <> ''),
kept AS (
    SELECT *, regexp_extract(cell[:-2], '(?s)^(?:"((?:[^"]|"")*)")?(.*)', ['quoted', 'rest']) AS parts
    FROM cells QUALIFY length(cell) > 1 OR count(*) OVER (PARTITION BY export_id, line) > 1)
SELECT export_id, dense_rank() OVER (PARTITION BY export_id ORDER BY line) - 1 AS record_no,
       row_number() OVER (PARTITION BY export_id, line ORDER BY n) AS place,
       concat(replace(parts.quoted, '""', '"'), parts.rest) AS value,
       regexp_full_match(cell, '"(?:[^"]|"")*') AS unclosed
FROM kept"""

VALIDATE_RESULT_FILES = f"""
SELECT export_id,
       CASE WHEN count(place) = 0 THEN 'empty'
            WHEN bool_or(unclosed) THEN 'open_quote'
            WHEN NOT list_has_all(list(value) FILTER (record_no = 0), ['pib', 'naziv', 'telefon', 'kd'])
                THEN 'missing_columns'
            WHEN max(place) > count(*) FILTER (record_no = 0) THEN 'extra_cells'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN max(record_no) END AS n_records
FROM result_files LEFT JOIN ({_FILE_CELLS}) USING (export_id) GROUP BY export_id"""

_BY_NAME = ", ".join(
    f"max(nullif(value, '')) FILTER (title = '{column}') AS {column}"
    for column in STORED_COLUMNS
)

LOAD_RESULT_FILES = f"""
WITH file_cells AS MATERIALIZED ({_FILE_CELLS}),
headers AS (
    SELECT export_id, value AS title, min(place) AS place FROM file_cells
    WHERE record_no = 0 GROUP BY ALL)
SELECT export_id, record_no, {_BY_NAME}
FROM file_cells JOIN ({VALIDATE_RESULT_FILES}) USING (export_id)
     LEFT JOIN headers USING (export_id, place)
WHERE status = 'ok' AND record_no > 0 GROUP BY export_id, record_no"""

CLEAN_RESULT_FILES = f"""
SELECT export_id, record_no, {cleaned_columns_sql(*STORED_COLUMNS)} FROM ({LOAD_RESULT_FILES})"""
