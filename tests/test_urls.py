from firmframe.functions.urls import resolve_link
from tests.support import evaluate_rule

# Examples from RFC 3986 section 5.4, all resolved against this base URL.
BASE_URL = "http://a/b/c/d;p?q"
EXAMPLES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "g?y": "http://a/b/c/g?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g?y#s": "http://a/b/c/g?y#s",
    ";x": "http://a/b/c/;x",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "./": "http://a/b/c/",
    "..": "http://a/b/",
    "../g": "http://a/b/g",
    "../..": "http://a/",
    "../../g": "http://a/g",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g",
    "./../g": "http://a/b/g",
    "./g/.": "http://a/b/c/g/",
    "g/../h": "http://a/b/c/h",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
    "http:g": "http:g",
}


def test_resolves_rfc_3986_examples(spark):
    resolved = evaluate_rule(
        spark, resolve_link, [(BASE_URL, href) for href in EXAMPLES]
    )
    assert dict(zip(EXAMPLES, resolved)) == EXAMPLES


def test_nonstandard_urls_are_neither_repaired_nor_rejected(spark):
    cases = {
        ("https://h/p?n=a b#/c/", "firma/š %20\tx"): "https://h/firma/š %20\tx",
        ("https://h?n=n/a", "x/firma/1?#"): "https://h/x/firma/1?#",
        ("HTTPS://H/a//b", "./firma//1"): "HTTPS://H/a//firma//1",
        ("https://h/a", "https://[o/a/../firma/1"): "https://[o/firma/1",
        ("https://h/a\nb/c", "d\ne/../firma/"): "https://h/a\nb/firma/",
        ("/relative/base", "../firma/1"): "../firma/1",
    }
    assert dict(zip(cases, evaluate_rule(spark, resolve_link, cases))) == cases
