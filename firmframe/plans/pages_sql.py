"""DuckDB SQL equivalents of the queries in :mod:`firmframe.plans.pages`."""

from html.entities import name2codepoint

SPACE = r"\p{Z}\t-\r\x1c-\x1f\x85"
FIELDS = "naziv, email, telefon, kd, prihod, broj_zaposlenih, grad"

_MARKUP = (
    r"<!--.*?(?:-->|$)|<script\b.*?(?:</script\s*>|$)|<style\b.*?(?:</style\s*>|$)"
    r"""|</?[a-z](?:=\s*"[^"]*"|=\s*''[^'']*''|[^>])*>?|<[!?/][^>]*>?"""
)
_ENTITIES = ", ".join(
    f"'&{name};': {codepoint}" for name, codepoint in name2codepoint.items()
)
_GAP, _THREE = f"[{SPACE}-]?", r"\p{Nd}{3}"
_PHONE_FORMS = (
    rf"\+382{_GAP}\p{{Nd}}{{2}}{_GAP}{_THREE}{_GAP}{_THREE}",
    rf"0\p{{Nd}}{{2}}{_GAP}{_THREE}{_GAP}{_THREE}",
    f"{_THREE}{_GAP}{_THREE}{_GAP}{_THREE}",
)
_DENIED = "registry|example|test|noreply"
_CAPTURES = "(SELECT DISTINCT * FROM page_captures)"


def strip_sql(text: str) -> str:
    return f"regexp_replace({text}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def _decode_entities_sql(text: str) -> str:
    return rf"""array_to_string(list_transform(
        regexp_extract_all({text}, '&#?\w+;|[^&]+|&'),
        lambda piece: coalesce(chr(CASE
            WHEN piece ILIKE '&#x%' THEN try_cast('0x' || piece[4:-2] AS INT)
            WHEN piece LIKE '&#%' THEN try_cast(piece[3:-2] AS INT)
            WHEN piece LIKE '&%' THEN MAP {{{_ENTITIES}}}[piece] END), piece)), '')"""


def _attribute_sql(name: str) -> str:
    pattern = rf"""(?is)\s{name}\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))"""
    return _decode_entities_sql(
        " || ".join(
            f"regexp_extract(token, '{pattern}', {group})" for group in (1, 2, 3)
        )
    )


def _tokens_sql(pages: str) -> str:
    return rf"""
    SELECT page_id, n, token, lower(regexp_extract(token, '(?i)^<(/?[a-z][^\s/>]*)', 1)) AS tag,
           CASE WHEN regexp_matches(token, '(?s)^<.') THEN '' ELSE {_decode_entities_sql("token")} END AS text
    FROM (SELECT page_id, unnest(found) AS token, generate_subscripts(found, 1) AS n
          FROM (SELECT page_id, regexp_extract_all(html, '(?is){_MARKUP}|[^<]+|<') AS found
                FROM {pages}))"""


def _elements_sql(pages: str) -> str:
    """Build SQL that extracts heading, div and span elements.

    An element ends at the first token whose nesting depth is lower than that of its opening tag.
    """
    return f"""
    WITH tokens AS MATERIALIZED ({_tokens_sql(pages)}),
    nesting AS (
        SELECT page_id, list(text ORDER BY n) AS texts, list_reduce(
            list({{'open': [tag], 'depths': []::BIGINT[]}} ORDER BY n),
            lambda so_far, item: list_transform(
                [CASE WHEN item.open[1] IN ('', 'script', 'style', 'br', 'hr', 'img', 'input', 'meta')
                      THEN so_far.open
                      WHEN item.open[1] NOT LIKE '/%' THEN list_prepend(item.open[1], so_far.open)
                      ELSE so_far.open[coalesce(list_position(so_far.open, item.open[1][2:]), 0) + 1:]
                 END],
                lambda stack: {{'open': stack, 'depths': list_append(so_far.depths, len(stack))}})[1],
            {{'open': []::VARCHAR[], 'depths': []::BIGINT[]}}).depths AS depths
        FROM tokens GROUP BY page_id)
    SELECT page_id, n, tag, regexp_split_to_array({_attribute_sql("class")}, '[{SPACE}]') AS classes,
           n + coalesce(list_position(
               list_transform(depths[n + 1:], lambda depth: depth < depths[n]), true), len(depths)
           ) AS ends_at,
           array_to_string(texts[n:ends_at], '') AS text
    FROM tokens JOIN nesting USING (page_id)
    WHERE tag IN ('h1', 'h2', 'h3', 'div', 'span')"""


def _page_text_sql(pages: str) -> str:
    return f"""
    SELECT page_id, CASE WHEN html IS NOT NULL THEN coalesce(text, '') END AS text
    FROM {pages} LEFT JOIN (SELECT page_id, string_agg(text, '' ORDER BY n) AS text
                            FROM ({_tokens_sql(pages)}) GROUP BY page_id) USING (page_id)"""


def _company_names_sql(pages: str) -> str:
    return f"""
    SELECT page_id, naziv, level
    FROM {pages} LEFT JOIN (
        SELECT page_id, {strip_sql("text")} AS naziv, tag[2]::INT AS level
        FROM ({_elements_sql(pages)})
        WHERE tag LIKE 'h%' AND length(naziv) > 3 AND NOT contains(lower(naziv), 'rezultati')
        QUALIFY n = min(n) OVER (PARTITION BY page_id)) USING (page_id)"""


# RE2 word boundaries are ASCII-only, so words with non-ASCII letters are masked first. A second
# pattern then extracts the emails, allowing a match to start at punctuation after a masked word.
_EMAILS = r"""list_transform(
    regexp_extract_all(
        regexp_replace(text, '[\pL\pN_]*[^\x00-\x7f\pC\pM\pP\pS\pZ][\pL\pN_]*', 'é', 'g'),
        '(?:é|\b)[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b'),
    lambda address: ltrim(address, 'é'))"""

FLAG_BLOCKED = """
SELECT DISTINCT page_id, url, coalesce(final_url, url) AS final_url,
       contains(coalesce(final_url, url), 'registracija') AS blocked,
       NOT blocked AND html IS NOT NULL AS usable
FROM page_captures"""

READ_PAGES = """
SELECT page_id, url, coalesce(final_url, url) AS final_url, html, captured_at FROM page_captures"""

COMPACT_CAPTURES = f"""
SELECT url, page_id, final_url, captured_at, length(html) AS html_chars
FROM ({READ_PAGES}) QUALIFY row_number() OVER (PARTITION BY url ORDER BY page_id DESC) = 1"""

PAGE_TEXT = _page_text_sql(_CAPTURES)

EXTRACT_NAME = _company_names_sql(_CAPTURES)

_RESOLVED_LINKS = rf"""
WITH links AS (
    SELECT page_id, n, {strip_sql(_attribute_sql("href"))} AS href, coalesce(final_url, url) AS base,
           regexp_extract(base, '^([A-Za-z][\w+.-]*:)(//[^/?#]*)?([^?#]*/)?',
                          ['scheme', 'host', 'folder']) AS b
    FROM ({_tokens_sql(_CAPTURES)}) JOIN {_CAPTURES} USING (page_id)
    WHERE tag = 'a' AND contains(href, '/firma/')),
merged AS (
    SELECT *, regexp_extract(
        CASE WHEN regexp_matches(href, '^[A-Za-z][\w+.-]*:') THEN href
             WHEN href LIKE '//%' THEN b.scheme || href
             WHEN href LIKE '/%' THEN b.scheme || b.host || href
             WHEN href LIKE '#%' THEN split_part(base, '#', 1) || href
             WHEN href LIKE '?%' THEN regexp_extract(base, '^[^?#]*') || href
             ELSE b.scheme || b.host || coalesce(nullif(b.folder, ''), '/') || href END,
        '(?s)^([^:]*:(?://[^/?#]*)?)([^?#]*)(.*)', ['site', 'path', 'rest']) AS t
    FROM links)
SELECT page_id, n, CASE WHEN b.scheme = '' THEN href ELSE t.site || list_reduce(
           string_split(regexp_replace(t.path, '/\.\.?$', '\0/'), '/'),
           lambda kept, segment: CASE segment WHEN '.' THEN kept
                                              WHEN '..' THEN regexp_replace(kept, '/[^/]*$', '')
                                              ELSE kept || '/' || segment END) || t.rest END AS target
FROM merged"""

FIRST_PROFILE_LINK = f"""
SELECT page_id, arg_min(target, n) AS profile_url, count(DISTINCT target) AS n_targets
FROM {_CAPTURES} LEFT JOIN ({_RESOLVED_LINKS}) USING (page_id) GROUP BY page_id"""

FAQ_BLOCKS = f"""
WITH elements AS MATERIALIZED ({_elements_sql(_CAPTURES)})
SELECT block.page_id, (row_number() OVER (PARTITION BY block.page_id ORDER BY block.n) - 1)::INT AS pos,
       block.text, arg_min(span.text, span.n) AS bold
FROM elements AS block
LEFT JOIN (FROM elements WHERE tag = 'span' AND list_contains(classes, 'text-bold')) AS span
       ON span.page_id = block.page_id AND span.n BETWEEN block.n AND block.ends_at
WHERE block.tag = 'div' AND list_contains(block.classes, 'qanda-body')
GROUP BY block.page_id, block.n, block.text"""

_BLOCK_VALUES = rf"""
SELECT page_id, pos,
       CASE WHEN contains(lower(text), 'prihod') THEN
           nullif(replace(replace(regexp_extract(bold, '[\p{{Nd}}.,]+'), '.', ''), ',', '.'), '')
       END AS prihod,
       CASE WHEN contains(lower(text), 'zaposlenih')
             AND length(regexp_extract(bold, '\p{{Nd}}+')) BETWEEN 1 AND 5
            THEN regexp_extract(bold, '\p{{Nd}}+') END AS broj_zaposlenih,
       CASE WHEN contains(lower(text), 'adresa') THEN list_filter(
           ['BAR', 'PODGORICA', 'CETINJE', 'BUDVA', 'ULCINJ', 'HERCEG NOVI', 'KOTOR', 'TIVAT',
            'NIKŠIĆ', 'PLJEVLJA'], lambda city: contains(upper(text), city))[1] END AS grad
FROM ({FAQ_BLOCKS})"""

EXTRACT_REVENUE = (
    f"SELECT page_id, pos, prihod FROM ({_BLOCK_VALUES}) WHERE prihod IS NOT NULL"
)

EXTRACT_EMPLOYEES = f"""
SELECT page_id, pos, broj_zaposlenih FROM ({_BLOCK_VALUES}) WHERE broj_zaposlenih IS NOT NULL"""

FIRST_FAQ_VALUES = f"""
SELECT page_id, arg_min(prihod, pos) AS prihod, arg_min(broj_zaposlenih, pos) AS broj_zaposlenih,
       arg_min(grad, pos) AS grad
FROM {_CAPTURES} LEFT JOIN ({_BLOCK_VALUES}) USING (page_id) GROUP BY page_id"""

MATCH_CITY = f"""
SELECT page_id, pos, arg_min(city, priority) AS city, min(priority) AS priority,
       count(priority) AS n_fits
FROM ({FAQ_BLOCKS}) LEFT JOIN cities ON contains(upper(text), city)
WHERE contains(lower(text), 'adresa') GROUP BY page_id, pos"""


def _text_fields_sql(pages: str, denylist_pattern: str) -> str:
    phone_exprs = ", ".join(
        f"regexp_extract_all(text, '{pattern}')" for pattern in _PHONE_FORMS
    )
    return rf"""
    SELECT page_id, coalesce({_EMAILS}, []) AS emails, [{phone_exprs}] AS phones,
           list_filter(emails, lambda e: NOT regexp_matches(lower(e), '{denylist_pattern}')) AS allowed,
           allowed[1] AS email, flatten(phones)[1] AS telefon,
           nullif(regexp_extract(text, '(?i)KD[:{SPACE}]*(\p{{Nd}}{{4}})', 1), '') AS labelled,
           coalesce(labelled, nullif(regexp_extract(text, '\p{{Nd}}{{4}}'), '')) AS kd
    FROM ({_page_text_sql(pages)})"""


_TEXT_FIELDS = _text_fields_sql(_CAPTURES, _DENIED)

EXTRACT_EMAIL = f"SELECT page_id, email, len(emails) - len(allowed) AS n_denied FROM ({_TEXT_FIELDS})"

EXTRACT_PHONE = f"""
SELECT page_id, telefon, list_position(list_transform(phones, lambda p: len(p) > 0), true) AS form
FROM ({_TEXT_FIELDS})"""

EXTRACT_ACTIVITY_CODE = f"""
SELECT page_id, kd,
       CASE WHEN labelled IS NOT NULL THEN 'label' WHEN kd IS NOT NULL THEN 'fallback' END AS source
FROM ({_TEXT_FIELDS})"""

EXTRACT_PROFILES = f"""
SELECT page_id, url, {FIELDS}
FROM {_CAPTURES} JOIN ({EXTRACT_NAME}) USING (page_id) JOIN ({_TEXT_FIELDS}) USING (page_id)
     JOIN ({FIRST_FAQ_VALUES}) USING (page_id)
WHERE html IS NOT NULL"""

EXTRACT_OTHER_SITES = f"""
SELECT page_id, url, naziv, email, telefon
FROM pages JOIN ({_company_names_sql("pages")}) USING (page_id)
     JOIN ({_text_fields_sql("pages", "noreply")}) USING (page_id)"""

CONTACT_CANDIDATES = f"""
WITH lists AS (
    SELECT page_id, unnest(['email', 'phone']) AS kind, unnest([emails, flatten(phones)]) AS found
    FROM ({_TEXT_FIELDS}))
SELECT page_id, kind, contact,
       (row_number() OVER (PARTITION BY page_id, kind ORDER BY min(n)))::INT AS preference,
       kind = 'email' AND regexp_matches(lower(contact), '{_DENIED}') AS denied
FROM (SELECT page_id, kind, unnest(found) AS contact, generate_subscripts(found, 1) AS n FROM lists)
GROUP BY page_id, kind, contact"""

FREQUENT_PAGE_CONTACTS = f"""
SELECT kind, contact, count(*) AS approx_urls, denied
FROM ({CONTACT_CANDIDATES}) JOIN ({COMPACT_CAPTURES}) USING (page_id)
GROUP BY kind, contact, denied
HAVING 100 * count(*) >= (SELECT count(DISTINCT url) FROM page_captures)"""

USABLE_PROFILE_RECORDS = f"""
SELECT url, page_id, captured_at, {FIELDS}
FROM ({EXTRACT_PROFILES}) JOIN ({FLAG_BLOCKED}) USING (page_id, url)
     JOIN {_CAPTURES} USING (page_id, url)
WHERE usable AND contains(url, '/firma/')"""

_FIELD_VALUES = f"""
FROM ({USABLE_PROFILE_RECORDS}) UNPIVOT INCLUDE NULLS (value FOR field IN ({FIELDS}))"""

EXTRACTION_DRIFT = f"""
SELECT *, n_filled / n_pages AS fill_rate,
       sum(n_filled) OVER week / sum(n_pages) OVER week AS baseline,
       coalesce(2 * n_filled * sum(n_pages) OVER week < n_pages * sum(n_filled) OVER week, false)
           AS alert
FROM (SELECT timezone('UTC', captured_at)::DATE AS day, field, count(*) AS n_pages,
             count(value) AS n_filled
      FROM ({_FIELD_VALUES}) GROUP BY ALL)
WINDOW week AS (PARTITION BY field ORDER BY day
                RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)"""

PROFILE_CHANGES = f"""
SELECT page_id, field, url, captured_at, lag(page_id) OVER visits AS previous_page_id,
       lag(value) OVER visits AS old_value, value AS new_value
FROM ({_FIELD_VALUES})
WINDOW visits AS (PARTITION BY url, field ORDER BY captured_at, page_id)
QUALIFY previous_page_id IS NOT NULL AND old_value IS DISTINCT FROM new_value"""

PROFILE_LINKS = f"""
WITH sources AS (
    SELECT url, max(page_id) AS page_id FROM ({FLAG_BLOCKED})
    WHERE usable AND contains(url, '/firma/') GROUP BY url)
SELECT url AS source_url, target AS target_url, count(*) AS n_links,
       target IN (SELECT url FROM sources) AS target_captured
FROM sources JOIN ({_RESOLVED_LINKS}) USING (page_id) WHERE target <> url GROUP BY url, target"""

RESOLVE_MOVED_PROFILES = """
WITH RECURSIVE moves AS (
    SELECT url, arg_max(final_url, page_id) AS target FROM page_captures
    WHERE contains(url, '/firma/') AND NOT contains(final_url, 'registracija')
    GROUP BY url HAVING target <> url),
walks AS (
    SELECT url, target, [url] AS seen FROM moves
    UNION ALL
    SELECT walks.url, moves.target, list_append(seen, moves.url)
    FROM walks JOIN moves ON moves.url = walks.target WHERE NOT list_contains(seen, moves.url))
SELECT url, ends.target AS target_url, len(seen)::INT AS hops, seen IS NULL AS looped
FROM moves LEFT JOIN (FROM walks WHERE target NOT IN (SELECT url FROM moves)) AS ends USING (url)"""
