import time
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from firmframe.functions import markup
from firmframe.functions.markup import Page
from firmframe.operators.pages import parse_pages
from tests.support import create_df, collect_rows


def parse_blocks(html):
    return list(markup.blocks(Page(html), "qanda-body", "text-bold"))


def parse_headings(html):
    page = Page(html)
    return [
        (int(page.tags[index][1]), page.text(index))
        for index in page.find("h1", "h2", "h3")
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a</p><script>x</script><!--c--><p>b &amp; &#352;", "ab & Š"),
        ("<!DOCTYPE html><TITLE>t</TITLE><STYLE a='>'>p{}</Style >\n u", "t\n u"),
        ("<script>var a='</p><!--';</script>b<scripted>c</scripted>", "bc"),
        ("<!-- <script> -->a<!-->b<!-- never closed <p>c", "ab"),
        ("<a title='a>b' data-x=\"c>d\" e=f'>g</a>", "g"),
        ("1 < 2 <3 &amp;amp; &am<b>p;", "1 < 2 <3 &amp; &amp;"),
        ("a\r\n&nbsp;&#x110;&bogus;", "a\r\n\xa0Đ&bogus;"),
        ('a<a href="/firma/cut', "a"),
        ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", "\ufffdA"),
        ("", ""),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_page_text(html, text):
    assert markup.whole_text(Page(html)) == text


def test_extracts_only_first_href_of_each_anchor_element():
    html = """<!-- <a href="/0"> --><a name=x><link href="/0"><a data-href="/0" HREF = '/1'>
        <a title="href='/0'" href=/2?a=1&amp;b=2&copy=3 href="/0"><A href=" /&#51; ">"""
    assert markup.hrefs(Page(html)) == ["", "/1", "/2?a=1&b=2&copy=3", " /3 "]


def test_element_closes_at_own_end_tag_ancestor_end_tag_or_eof():
    html = "<h3>a<b>b</b></h2>c</h3><main><h1>d<p>e</main>f<h2>g<br></br>h"
    assert parse_headings(html) == [(3, "abc"), (1, "de"), (2, "gh")]


def test_blocks_match_class_tokens_and_support_nesting():
    html = """<div class="qanda-body-note">x</div><div class="Qanda-Body">x</div>
        <span class=text-bold>x</span><div class="a qanda-body"><b class=text-bold>1</b>\
<div class=qanda-body><i><span class="text-bold b"></span></i>2</div></div>
        <div class='qanda-body'>3</div><span class=text-bold>x</span>"""
    assert parse_blocks(html) == [("12", ""), ("2", ""), ("3", None)]


def test_snippets_include_selector_and_preceding_text():
    html = "<ul><li>Tel: <b class='x y'>1</b>!</li></ul>"
    assert markup.snippets(Page(html)) == [
        ("ul > li", "", "Tel: "),
        ("li > b.x.y", "Tel: ", "1"),
        ("ul > li", "1", "!"),
    ]


class ReferenceParser(HTMLParser):
    """Naive reference parser that builds the element tree with the standard library's tokenizer."""

    def __init__(self, html):
        super().__init__()
        self.open = [{"tag": "", "text": "", "inside": []}]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = {
            "tag": tag,
            "class": dict(attrs).get("class"),
            "text": "",
            "inside": [],
        }
        for ancestor in self.open:
            ancestor["inside"].append(element)
        if tag != "br":
            self.open.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element["tag"] == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if self.open[-1]["tag"] != "script":
            for element in self.open:
                element["text"] += data


FRAGMENTS = [
    *(
        "<div>",
        "<DIV t='>' class=qanda-body>",
        "</div>",
        '<span class="text-bold">',
        "<span>",
    ),
    *("</span>", "<h1>", "</h1>", "<h3>", "</H3>", "<p>", "</p>", "<br>", "</br>"),
    *("<!-- <h1> -->", "<script></div></script>", "a", " ", "š&amp;", "&#49;"),
]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_parsed_page_matches_reference_parser(html):
    root = ReferenceParser(html).open[0]

    def find_by_class(parent, class_name):
        return [
            element for element in parent["inside"] if element["class"] == class_name
        ]

    assert markup.whole_text(Page(html)) == root["text"]
    assert parse_headings(html) == [
        (int(e["tag"][1]), e["text"])
        for e in root["inside"]
        if e["tag"] in ("h1", "h3")
    ]
    assert parse_blocks(html) == [
        (
            block["text"],
            next((span["text"] for span in find_by_class(block, "text-bold")), None),
        )
        for block in find_by_class(root, "qanda-body")
    ]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text("<>/!?=&#;x9'\" -a") | st.text()).map(
        "".join
    )
)
def test_parses_arbitrary_text_without_error(html):
    page = Page(html)
    assert len(markup.whole_text(page)) <= len(html)
    assert all(
        text in markup.whole_text(page) for _, text in markup.headings(page, "a")
    )
    assert all(text in markup.whole_text(page) for *_, text in markup.snippets(page))
    assert len(markup.hrefs(page)) + len(parse_blocks(html)) <= html.count("<")


@pytest.mark.parametrize(
    "unit",
    ["<p></i>", "<a b='", "<!--", "<script>", "<a ", "&a", "<b><i></b>", "<h2>a"],
)
def test_parses_pathological_markup_in_linear_time(unit):
    start_time = time.process_time()
    markup.headings(Page("<h1>" + unit * 100_000), "a")
    assert time.process_time() - start_time < 5


def test_null_and_undecodable_html_do_not_fail_the_job(spark):
    raw_df = create_df(
        spark, "id int, html binary", [(1, None), (2, b""), (3, b"<h1>a\xffb")]
    )
    parsed_df = parse_pages(
        raw_df.withColumn("html", col("html").cast("string")), "text", "hrefs"
    )
    assert collect_rows(parsed_df) == [
        (1, None, None),
        (2, "", []),
        (3, "a\ufffdb", []),
    ]
