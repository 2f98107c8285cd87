"""Input table schemas and company record columns."""

# Name, email, phone, activity code, revenue, employee count and city.
PROFILE_FIELDS = (
    "naziv",
    "email",
    "telefon",
    "kd",
    "prihod",
    "broj_zaposlenih",
    "grad",
)

# The header of a result CSV; pib is the tax ID.
RESULT_COLUMNS = ("pib", *PROFILE_FIELDS)

# Stored results may also have a website, which is cleaned but never extracted.
STORED_FIELDS = (*PROFILE_FIELDS, "web")
STORED_COLUMNS = ("pib", *STORED_FIELDS)

# Results without these columns cannot be audited or cleaned.
REQUIRED_COLUMNS = ("pib", "naziv", "telefon", "kd")


def string_columns_ddl(names: tuple[str, ...]) -> str:
    """Return the DDL for string columns with the given names."""
    return ", ".join(f"{name} string" for name in names)


TABLES = {
    "page_captures": (
        "page_id bigint, url string, final_url string, html string, captured_at timestamp"
    ),
    "pages": "page_id bigint, url string, html string",
    "page_labels": "page_id bigint, kind string",
    "key_lines": "line_id bigint, file_id bigint, queued_at timestamp, value string",
    "key_uploads": "upload_id bigint, file_name string, content binary",
    "result_rows": (
        f"row_id bigint, run_id bigint, saved_at timestamp, {string_columns_ddl(STORED_COLUMNS)}"
    ),
    "result_files": "export_id bigint, file_name string, content string",
    "cities": "priority bigint, city string",
    "activity_codes": "kd string, sector string, title string",
}
