"""Site-specific extraction rules for the company directory."""

from dataclasses import dataclass


@dataclass(frozen=True)
class SiteRules:
    """URL patterns, CSS classes and keywords of a company directory. Keywords are lowercase."""

    # The search URL for a tax ID is this prefix followed by the ID.
    search_prefix: str = "https://registry.invalid/pretraga?n="

    # URL substrings that identify a company profile and the sign-up wall.
    profile_marker: str = "/firma/"
    wall_marker: str = "registracija"

    # CSS classes of a Q&A div and of the span that highlights its value.
    block_class: str = "qanda-body"
    value_class: str = "text-bold"

    # Keywords that identify the topic of a Q&A block.
    revenue_keyword: str = "prihod"
    employees_keyword: str = "zaposlenih"
    address_keyword: str = "adresa"

    # A heading with this keyword is a search results title, not a company name.
    results_keyword: str = "rezultati"

    # Cities to match in an address, in priority order.
    cities: tuple[str, ...] = (
        "BAR",
        "PODGORICA",
        "CETINJE",
        "BUDVA",
        "ULCINJ",
        "HERCEG NOVI",
        "KOTOR",
        "TIVAT",
        "NIKŠIĆ",
        "PLJEVLJA",
    )

    # Denylist for the directory's own email addresses, placeholders and unmonitored mailboxes.
    denied_email_words: tuple[str, ...] = ("registry", "example", "test", "noreply")


DEFAULT_RULES = SiteRules()
