"""DuckDB SQL equivalents of the queries in :mod:`firmframe.plans.companies`."""

from firmframe.plans.pages_sql import FIELDS
from firmframe.plans.results_sql import CLEAN_RESULTS
from firmframe.schemas import STORED_FIELDS

_RECORDS = f"(FROM ({CLEAN_RESULTS}) WHERE regexp_full_match(pib, '[0-9]{{8}}'))"

UPSERT_COMPANY_MASTER = f"""
SELECT pib, {FIELDS}, web, row_id, run_id, saved_at,
       min(saved_at) OVER (PARTITION BY pib) AS first_saved_at
FROM {_RECORDS} QUALIFY row_number() OVER (PARTITION BY pib ORDER BY saved_at DESC, row_id DESC) = 1"""

_LATEST_KNOWN = ", ".join(
    f"arg_max({name}, (saved_at, row_id)) AS {name}" for name in STORED_FIELDS
)

BEST_KNOWN_RECORD = f"""
SELECT pib, {_LATEST_KNOWN}, count(*) AS n_rows, max(saved_at) AS last_saved_at
FROM {_RECORDS} WHERE naziv IS DISTINCT FROM 'Registracija' GROUP BY pib"""

COMPANY_HISTORY = f"""
WITH compared AS (
    SELECT *, [{FIELDS}] IS DISTINCT FROM
              lag([{FIELDS}]) OVER (PARTITION BY pib ORDER BY saved_at, row_id) AS differs
    FROM {_RECORDS}),
numbered AS (
    SELECT *, count(*) FILTER (differs) OVER (PARTITION BY pib ORDER BY saved_at, row_id) AS version
    FROM compared)
SELECT pib, version, {FIELDS}, min(saved_at) AS valid_from,
       lead(min(saved_at)) OVER (PARTITION BY pib ORDER BY version) AS valid_to, count(*) AS n_rows
FROM numbered GROUP BY pib, version, {FIELDS}"""

_CODED_MASTER = f"""
SELECT master.*, codes.kd AS found_kd, sector, title,
       master.kd IN (SELECT kd FROM activity_codes) AS as_written
FROM (SELECT *, CASE WHEN regexp_full_match(kd, '[0-9]{{3}}') THEN '0' || kd ELSE kd END AS code
      FROM ({UPSERT_COMPANY_MASTER})) AS master
LEFT JOIN activity_codes AS codes ON codes.kd = master.code"""

CHECK_ACTIVITY_CODES = f"""
SELECT pib, kd,
       CASE WHEN kd IS NULL THEN 'missing' WHEN code = pib[:4] THEN 'tax_id_prefix'
            WHEN as_written THEN 'listed' WHEN found_kd IS NOT NULL THEN 'lost_zero'
            WHEN regexp_full_match(code, '[0-9]{{4}}') AND code BETWEEN '1900' AND '2099' THEN 'year'
            ELSE 'unknown' END AS verdict,
       CASE WHEN verdict IN ('listed', 'lost_zero') THEN found_kd END AS listed_kd,
       CASE WHEN verdict IN ('listed', 'lost_zero') THEN title END AS title
FROM ({_CODED_MASTER})"""

PUBLISH_TYPED_COMPANIES = rf"""
SELECT pib, naziv, grad, kd, sector,
       CASE WHEN regexp_full_match(prihod, '-?\d{{1,15}}(\.\d+)?')
            THEN try_cast(prihod AS DECIMAL(18, 2)) END AS revenue,
       CASE WHEN regexp_full_match(broj_zaposlenih, '\d{{1,9}}(\.0)?')
            THEN try_cast(broj_zaposlenih AS INT) END AS employees,
       (prihod IS NOT NULL AND revenue IS NULL)
           OR (broj_zaposlenih IS NOT NULL AND employees IS NULL) AS unreadable
FROM ({_CODED_MASTER})"""

_UNIFORM_CONTACTS = r"""
    CASE WHEN contains(email, '@') THEN lower(trim(email, ' ')) END AS email,
    '+382' || nullif(regexp_extract(regexp_replace(telefon, '\D', '', 'g'),
                                    '^(?:00382|382)?0?([1-9]\d{7})$', 1), '') AS phone"""

EXPORT_CONTACT_LIST = f"""
SELECT * FROM (SELECT pib, naziv, grad, {_UNIFORM_CONTACTS} FROM ({UPSERT_COMPANY_MASTER}))
WHERE coalesce(email, phone) IS NOT NULL"""

_CONTACT_ROWS = f"""
FROM (SELECT pib, {_UNIFORM_CONTACTS} FROM {_RECORDS}) UNPIVOT (contact FOR kind IN (email, phone))"""

SHARED_CONTACTS = f"""
SELECT kind, contact, count(DISTINCT pib) AS n_companies, count(*) AS n_rows, min(pib) AS first_pib,
       n_companies > 20 AS boilerplate
FROM ({_CONTACT_ROWS}) GROUP BY kind, contact HAVING n_companies > 1"""

COMPANY_GROUPS = f"""
WITH RECURSIVE holders AS (
    SELECT DISTINCT pib, kind, contact
    FROM ({_CONTACT_ROWS}) JOIN ({SHARED_CONTACTS}) USING (kind, contact) WHERE NOT boilerplate),
pairs AS MATERIALIZED (
    SELECT DISTINCT a.pib AS near, b.pib AS far FROM holders a JOIN holders b USING (kind, contact)),
reach AS (
    SELECT DISTINCT pib, pib AS other FROM {_RECORDS}
    UNION
    SELECT pib, far FROM reach JOIN pairs ON near = other)
SELECT pib, min(other) AS group_pib, count(*) AS group_size FROM reach GROUP BY pib"""

SIMILAR_COMPANY_NAMES = f"""
WITH names AS (
    SELECT DISTINCT upper(regexp_replace(naziv, '[^A-Za-z0-9]', '', 'g')) AS name
    FROM ({CLEAN_RESULTS})),
sets AS (
    SELECT name, list_distinct([name[i:i + 2] FOR i IN range(1, length(name) - 1)]) AS grams
    FROM names),
grams AS (SELECT name, len(grams) AS size, unnest(grams) AS gram FROM sets)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b ON a.gram = b.gram AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size HAVING similarity >= 0.75"""

CITY_SECTOR_TOTALS = f"""
SELECT level, coalesce(city, '*') AS grad, coalesce(trade, '*') AS sector, * EXCLUDE (level, city, trade)
FROM (SELECT ['city_sector', 'city', 'sector', 'all'][grouping(city, trade) + 1] AS level, city, trade,
             count(*) AS n_companies, count(revenue) AS n_with_revenue,
             sum(revenue) AS total_revenue, sum(employees)::BIGINT AS total_employees
      FROM (SELECT *, coalesce(grad, '') AS city, coalesce(sector, '') AS trade
            FROM ({PUBLISH_TYPED_COMPANIES}))
      GROUP BY CUBE (city, trade) HAVING n_companies > 0)"""

TOP_COMPANIES = f"""
SELECT grad, sector,
       (row_number() OVER (PARTITION BY grad, sector ORDER BY revenue DESC, pib))::INT AS place,
       pib, naziv, revenue,
       revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY grad, sector))::DOUBLE AS share
FROM ({PUBLISH_TYPED_COMPANIES})
WHERE grad IS NOT NULL AND sector IS NOT NULL AND revenue > 0 QUALIFY place <= 10"""

REVENUE_OUTLIERS = f"""
WITH rated AS (
    SELECT pib, sector, revenue, employees, revenue::DOUBLE / employees AS per_employee,
           {{cents: (revenue::DECIMAL(38, 2) * 100)::HUGEINT, heads: employees::HUGEINT}} AS rate
    FROM ({PUBLISH_TYPED_COMPANIES}) WHERE sector IS NOT NULL AND revenue > 0 AND employees > 0),
sectors AS (
    SELECT sector, median(per_employee) AS sector_median,
           list(rate ORDER BY rate.cents * 10000000000000000000 // rate.heads) AS rates,
           rates[(count(*) + 1) // 2] AS a, rates[count(*) // 2 + 1] AS b
    FROM rated GROUP BY sector)
SELECT pib, sector, revenue, employees, per_employee, sector_median,
       CASE WHEN own > 20 * typical THEN 'high' WHEN 20 * own < typical THEN 'low' END AS direction
FROM (SELECT *, 2 * rate.cents * a.heads * b.heads AS own,
             rate.heads * (a.cents * b.heads + b.cents * a.heads) AS typical
      FROM rated JOIN sectors USING (sector))
WHERE direction IS NOT NULL"""

# Exact reference values for checking the accuracy of the two approximate queries.
EXACT_DISTINCT_COVERAGE = f"""
WITH dated AS (
    SELECT *, date_trunc('month', timezone('UTC', saved_at))::DATE AS month FROM ({CLEAN_RESULTS}))
SELECT month, count(*) AS n_rows, count(DISTINCT pib) AS pibs, count(DISTINCT email) AS emails,
       count(DISTINCT telefon) AS phones,
       (SELECT count(DISTINCT pib) FROM dated AS earlier WHERE earlier.month <= dated.month)
           AS pibs_to_date
FROM dated GROUP BY month"""

SORTED_SECTOR_REVENUES = f"""
SELECT sector, list(revenue ORDER BY revenue) AS revenues FROM ({PUBLISH_TYPED_COMPANIES})
WHERE sector IS NOT NULL AND revenue IS NOT NULL GROUP BY sector"""
