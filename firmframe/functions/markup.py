"""Parse HTML element boundaries. This is the only step that runs Python code on executors.

Nested and unclosed tags require a stack, which Spark's built-in functions do not provide. This step only
splits a page into text and elements; all company-specific rules are Spark expressions on that output.
Parsing never fails: malformed markup yields text or nothing, and invalid UTF-8 bytes decode to U+FFFD.

Unclosed elements all extend to the end of the page, so copying each one's text would take quadratic time
and memory. For nested elements, only those that a rule could select are extracted.

The module is pickled by value for executors, so it must not import anything else from the package.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from html import unescape
from html.entities import html5
from itertools import accumulate

import pyarrow as pa

_FLAGS = re.ASCII | re.DOTALL | re.VERBOSE
_ATTRIBUTES = (
    r"""[^>=]*+ (?: =\s*+ (?: "[^"]*+"? | '[^']*+'? | [^\s>]*+ ) [^>=]*+ )*+"""
)

# Matches all non-text markup. Only regular tags populate the two capture groups: name and attributes.
_MARKUP = re.compile(
    rf"""<(?: [sS](?i:cript)(?=[\s/>]) {_ATTRIBUTES} (?: .*?</(?i:script)(?=[\s/>])[^>]*+>? | .* )
            | [sS](?i:tyle)(?=[\s/>]) {_ATTRIBUTES} (?: .*?</(?i:style)(?=[\s/>])[^>]*+>? | .* )
            | (/?[a-zA-Z][^\s/>]*+) (?: > | ({_ATTRIBUTES}) > )
            | /?[a-zA-Z].*                  # a tag cut off by the end of the page
            | !-- (?: -?> | .*?--!?> | .* )
            | [!?/][^>]*+>?                 # the doctype and its like
        )""",
    _FLAGS,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++) (?:\s*+=\s*+ (?:"([^"]*)"|'([^']*)'|(\S*)) )?""", _FLAGS
)
_ATTRIBUTE_ENTITY = re.compile(r"&(\#\w+;? | [a-zA-Z0-9]++(?:;|(?!=)))", _FLAGS)
_PADDED_NUMBER = re.compile(r"&\#0*([0-9]{1,8})[0-9]*", _FLAGS)

# HTML void elements, which never have content.
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Small output batches bound memory usage and let Spark apply the rules while later batches are parsed.
_PAGES_AT_ONCE = 500
_CHARACTERS_AT_ONCE = 4 << 20

# Criteria for a block to contain a value: a required keyword, a pattern that locates the candidate
# position in its highlighted text, and a pattern that must match at that position.
Cue = tuple[str, str, str]


def _decode(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits; eight already exceed the maximum code point.
        return unescape(_PADDED_NUMBER.sub(r"&#\1", text))


def _decode_entity(entity: re.Match) -> str:
    return (
        _decode(entity[0]) if entity[1][0] == "#" else html5.get(entity[1], entity[0])
    )


class Page:
    """An HTML page tokenized into alternating text pieces and tags; ``tags[i]`` follows ``pieces[i]``."""

    def __init__(self, html: str):
        parts = _MARKUP.split(html)
        self.pieces = [
            _decode(piece) if "&" in piece else piece for piece in parts[0::3]
        ]
        self.tags = [tag.lower() if tag else "" for tag in parts[1::3]]
        self._attributes = parts[2::3]
        self._ends: list[int] | None = None

    def find(self, *names: str) -> list[int]:
        """Return the indices of the start tags with any of the given names."""
        return [idx for idx, tag in enumerate(self.tags) if tag in names]

    def attribute(self, at: int, name: str) -> str:
        """Return a decoded attribute value; as in browsers, ``&copy=`` in a query string is not decoded."""
        for attr_name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
            self._attributes[at] or ""
        ):
            if attr_name.lower() == name:
                value = double_quoted or single_quoted or unquoted
                return (
                    _ATTRIBUTE_ENTITY.sub(_decode_entity, value)
                    if "&" in value
                    else value
                )
        return ""

    def has_class(self, at: int, class_name: str) -> bool:
        return class_name in self.attribute(at, "class").split()

    def end(self, at: int) -> int:
        """Return an element's end index: its own end tag, an ancestor's end tag, or the end of the page."""
        # Fast path: most elements contain only text or a single child, so skip matching all tags.
        tag, *next_tags = self.tags[at : at + 4]
        if next_tags[:1] == [f"/{tag}"]:
            return at + 1
        if next_tags and next_tags[1:] == [f"/{next_tags[0]}", f"/{tag}"]:
            return at + 3
        if self._ends is None:
            self._ends = self._match_tags()
        return self._ends[at]

    def text(self, at: int) -> str:
        return "".join(self.pieces[at + 1 : self.end(at) + 1])

    def _match_tags(self) -> list[int]:
        end_indices = [len(self.tags)] * len(self.tags)
        stack: list[int] = []
        open_counts = dict.fromkeys(self.tags, 0)
        for idx, tag in enumerate(self.tags):
            if not tag or tag in _VOID:
                continue
            if tag[0] != "/":
                stack.append(idx)
                open_counts[tag] += 1
            elif open_counts.get(name := tag[1:]):
                closed_tag = None
                while closed_tag != name:
                    start_idx = stack.pop()
                    end_indices[start_idx] = idx
                    closed_tag = self.tags[start_idx]
                    open_counts[closed_tag] -= 1
        return end_indices


class _ElementTextIndex:
    """Index for searching the text of a page's elements without copying it per element."""

    def __init__(self, page: Page, case_fold: Callable[[str], str] = str):
        self._page, self._fold = page, case_fold
        self._places: dict[str, list[int]] = {}

    @cached_property
    def _text_and_ends(self) -> tuple[str, list[int]]:
        pieces = list(map(self._fold, self._page.pieces))
        return "".join(pieces), list(accumulate(map(len, pieces)))

    def matches(self, at: int, locator: str, pattern: str) -> bool:
        """Return whether ``pattern`` matches within the element at the first match of regex ``locator``."""
        text, end_offsets = self._text_and_ends
        if locator not in self._places:
            self._places[locator] = [
                match.start() for match in re.finditer(rf"(?={locator})|\Z", text)
            ]
        offset = self._places[locator][
            bisect_left(self._places[locator], end_offsets[at])
        ]
        return bool(
            re.compile(pattern).match(text, offset, end_offsets[self._page.end(at)])
        )

    def contains(self, at: int, word: str) -> bool:
        return self.matches(at, re.escape(word), re.escape(word))


def _filter_outermost(page: Page, indices: Iterable[int]) -> list[int]:
    outermost, end_idx = [], -1
    for idx in indices:
        if idx > end_idx:
            outermost.append(idx)
            end_idx = page.end(idx)
    return outermost


def whole_text(page: Page) -> str:
    return "".join(page.pieces)


def headings(page: Page, barred_word: str) -> list[tuple[int, str]]:
    """Return the level and text of candidate headings; some may be omitted when headings are nested.

    For any minimum length, the result includes the first long enough heading without ``barred_word``.
    """
    indices = page.find("h1", "h2", "h3")
    if _filter_outermost(page, indices) != indices:
        lower_text = _ElementTextIndex(page, str.lower)
        indices = _filter_outermost(
            page, (idx for idx in indices if not lower_text.contains(idx, barred_word))
        )
    return [(int(page.tags[idx][1]), page.text(idx)) for idx in indices]


def hrefs(page: Page) -> list[str]:
    return [page.attribute(idx, "href") for idx in page.find("a")]


def blocks(
    page: Page, block_class: str, value_class: str
) -> Iterator[tuple[str, str | None]]:
    """Yield the text of each ``block_class`` div and of its first ``value_class`` span, if any."""
    for idx, span_idx in _locate_blocks(page, block_class, value_class).items():
        yield page.text(idx), span_idx and page.text(span_idx)


def deciding_blocks(
    page: Page, block_class: str, value_class: str, cues: Sequence[Cue]
) -> list[tuple[str, str | None]]:
    """Return the outermost :func:`blocks`, which cover all block text, plus the first match for each cue."""
    value_spans = _locate_blocks(page, block_class, value_class)
    selected = set(_filter_outermost(page, value_spans))
    if len(selected) < len(value_spans):
        raw_text = _ElementTextIndex(page)
        lower_text = _ElementTextIndex(page, str.lower)
        for keyword, locator, pattern in cues:
            for idx, span_idx in value_spans.items():
                if (
                    span_idx
                    and lower_text.contains(idx, keyword)
                    and raw_text.matches(span_idx, locator, pattern)
                ):
                    selected.add(idx)
                    break
    return [
        (page.text(idx), value_spans[idx] and page.text(value_spans[idx]))
        for idx in sorted(selected)
    ]


def _locate_blocks(
    page: Page, block_class: str, value_class: str
) -> dict[int, int | None]:
    span_indices = (
        idx for idx in page.find("span") if page.has_class(idx, value_class)
    )
    span_idx, value_spans = -1, {}
    for idx in page.find("div"):
        if page.has_class(idx, block_class):
            while span_idx < idx:
                span_idx = next(span_indices, len(page.tags))
            value_spans[idx] = span_idx if span_idx < page.end(idx) else None
    return value_spans


def snippets(page: Page) -> list[tuple[str, str, str]]:
    """Return (selector of the two nearest ancestors, preceding text, text) for each text piece."""
    ancestors: list[tuple[int, str]] = []
    results, preceding_text = [], ""
    for idx, (tag, piece) in enumerate(zip(page.tags, page.pieces[1:])):
        while ancestors and ancestors[-1][0] <= idx:
            ancestors.pop()
        if tag and tag[0] != "/" and tag not in _VOID:
            ancestors.append(
                (page.end(idx), ".".join([tag, *page.attribute(idx, "class").split()]))
            )
        if piece.strip():
            results.append(
                (
                    " > ".join(selector for _, selector in ancestors[-2:]),
                    preceding_text,
                    piece,
                )
            )
        # Whitespace resets the preceding text, unless it follows a label element (dt, th or label).
        if piece and tag not in ("/dt", "/th", "/label"):
            preceding_text = piece
    return results


def split_batches(
    readers: Mapping[str, Callable[[Page], object]],
    types: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace the ``html`` column of each batch with one column per reader."""
    for batch in batches:
        for start in range(0, len(batch), _PAGES_AT_ONCE):
            chunk = batch.slice(start, _PAGES_AT_ONCE)
            columns: dict[str, list] = {name: [] for name in readers}
            for page in _iter_pages(chunk):
                for name, reader in readers.items():
                    columns[name].append(page and reader(page))
            for name, values in columns.items():
                chunk = chunk.append_column(
                    name, pa.array(values, types.field(name).type)
                )
            yield chunk.drop_columns("html")


def block_batches(
    block_class: str,
    value_class: str,
    types: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield size-bounded batches with each block's ``page_id``, position, text and highlighted text."""
    rows, buffered_size = [], 0
    for batch in batches:
        for page_id, page in zip(batch["page_id"].to_pylist(), _iter_pages(batch)):
            for position, (text, value) in enumerate(
                blocks(page, block_class, value_class) if page else ()
            ):
                rows.append((page_id, position, text, value))
                buffered_size += len(text) + 100
                if buffered_size > _CHARACTERS_AT_ONCE:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(rows, pa.struct(types))
                    )
                    rows, buffered_size = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(types)))


def _iter_pages(batch: pa.RecordBatch) -> Iterator[Page | None]:
    for html in batch["html"].cast(pa.large_binary()).to_pylist():
        yield None if html is None else Page(html.decode(errors="replace"))
