"""Small random tables for fuzz tests, with many nulls, ties, duplicates, extreme IDs and malformed strings.

All data is synthetic and intentionally corrupted.
"""

import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from tests.support import SITE_URL, START_TIME, create_df

KEYS = [
    *(
        "04000001",
        "4000001",
        "4000002.0",
        "0400 3",
        "\ufeff04000001",
        "０４",
        "#a/b",
        'a"b,c',
        "NA",
    ),
    *("\\", "a\0b", "-5", ".5", *(f"0400002{n}" for n in range(10))),
]
PADDING = ["", "", "", " ", "\t", "\x1f", " ", "\x85"]
PROFILE_PATHS = [
    f"/firma/{slug}" for slug in (*range(25), "registracija", "1?a=1&b=2", "2#x", "a b")
]
MARKUP_FRAGMENTS = [
    *(
        "<h1>",
        "</h1>",
        '<H2 a=">">',
        "</h2>",
        "<main>",
        "</main>",
        "<br>",
        "<div>",
        "</div>",
        "</div>",
    ),
    *(
        '<div class="qanda-body">',
        '<div class="a qanda-body">',
        "<span class=text-bold>",
        "</span>",
    ),
    *(
        "<!-- <h1>c -->",
        '<script><a href="/firma/9"></script>',
        "&nbsp;",
        "&#352;",
        "\r\n",
        "\r",
        "😀",
    ),
    *(
        "Prihod ",
        "zaposlenih ",
        "ADRESA ",
        "Nikšić",
        "Barska",
        "Rezultati",
        'Đuro "Č", \\d',
        "04000001",
    ),
    *(
        " 1.234,5 ",
        "12",
        "123456",
        ".",
        " KD: 0111 ",
        "kd",
        " a@b.invalid ",
        " Test@b.invalid ",
    ),
    *("+382 67 123 456", " 067-123-456 "),
]
JUNK_VALUES = [
    None,
    "",
    " ",
    ".0",
    '"',
    "a,b",
    "\r",
    "\r\n",
    '\\"',
    "null",
    "\0",
    "\ufeff",
]
CELL_VALUES = {
    "pib": [*KEYS * 4, *map(str, range(200))],
    "naziv": [
        "Đuro Čelik DOO",
        "Djuro Celik DOO 1",
        "Djuro Celika DOO",
        "Registracija",
        "ž",
    ],
    "email": [
        *["A@b.invalid", " a@B.invalid ", "nema"] * 9,
        *(f"đ{n}@b.invalid" for n in range(200)),
    ],
    "telefon": [
        "67111222.0",
        "067 111 222",
        "+382 (0)67 111 222",
        "6.0.0",
        "１２３４５６７８",
    ],
    "kd": ["111", "111.0", "0111", "400", "2014", "1999", "4711.0.0", "222"],
    "prihod": [
        "1",
        "0",
        "-0.005",
        "5.555",
        "1e3",
        "999999999999999.999",
        "20",
        "400",
        "401",
    ],
    "broj_zaposlenih": ["0", "1", "1.0", "2", "999999999", "1.00"],
    "grad": ["BAR", "NIKŠIĆ", "*", "bar"],
    "web": ["č.invalid", "www.b.invalid"],
}


class FuzzTableGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def write(self, spark, folder):
        tables = {
            "page_captures": [
                row
                for n in self.ids(350)
                for row in [self.capture(n)] * self.pick(1, 1, 3)
            ],
            "pages": [(n, self.pick(None, "u"), self.html()) for n in self.ids(100)],
            "key_lines": [
                (n, self.pick(1, 2, -3), self.time(), self.line())
                for n in self.ids(300)
            ],
            "key_uploads": [(n, "", self.upload()) for n in self.ids(60)],
            "result_rows": self.results(),
            "result_files": [
                (n, "", self.pick(None, "", *[self.file()] * 12)) for n in self.ids(150)
            ],
            "cities": list(zip(self.ids(6), ["BAR", "", "Bar", "BAR", "NIKŠIĆ", "."])),
            "activity_codes": [
                ("0111", "a", "t"),
                ("0400", "", ""),
                ("2014", "*", "t"),
                ("222", "a", "t"),
            ],
        }
        for name, rows in tables.items():
            pq.write_table(
                create_df(spark, name, rows).toArrow(), folder / f"{name}.parquet"
            )

    def pick(self, *options):
        return self.random.choice(options)

    def several(self, factory, max_count):
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def ids(self, count):
        return [
            *self.random.sample(range(-count, count), count - 2),
            2**63 - 1,
            -(2**63),
        ]

    def time(self):
        start = self.pick(*[START_TIME] * 6, datetime(1969, 12, 31, tzinfo=UTC))
        days = self.pick(*range(10))
        minutes = self.pick(0, 30, 60, 90)
        return start + timedelta(
            days=days, minutes=minutes, microseconds=self.pick(0, 0, 1, -1, 999)
        )

    def line(self):
        return self.pick(*PADDING) + self.pick("", *KEYS) + self.pick(*PADDING)

    def upload(self):
        text = self.pick("\n", "\r", "\r\n").join(self.several(self.line, 8))
        return self.pick(None, b"\xff", *[text.encode()] * 6)

    def link(self):
        prefix = self.pick("", "", " ", ".", "/x/..", SITE_URL, "//registry.invalid")
        return (
            f"<a href='{prefix}{self.pick(*PROFILE_PATHS).replace('&', '&amp;')}'>x</a>"
        )

    def html(self):
        page = "".join(
            self.several(lambda: self.pick(*MARKUP_FRAGMENTS, *[self.link()] * 4), 45)
        )
        return self.pick(None, "", *[page] * 12)

    def capture(self, page_id):
        url = self.pick(
            f"{SITE_URL}/pretraga?n={self.pick(*KEYS)}",
            *[SITE_URL + self.pick(*PROFILE_PATHS)] * 2,
        )
        final_url = self.pick(
            *[url] * 5,
            None,
            "",
            f"{SITE_URL}/registracija",
            *[SITE_URL + self.pick(*PROFILE_PATHS)] * 2,
        )
        return page_id, url, final_url, self.html(), self.time()

    def record(self):
        return {
            name: self.pick(self.pick(*JUNK_VALUES), *[self.pick(*values)] * 3)
            for name, values in CELL_VALUES.items()
        }

    def results(self):
        records = [self.record() for _ in range(350)]
        run_ids = (1, -2, 2**63 - 1)
        return [
            (n, self.pick(*run_ids), self.time(), *self.pick(*records).values())
            for n in self.ids(700)
        ]

    def file(self):
        def format_cell(cell):
            quoted = '"' + cell.replace('"', '""') + '"' + self.pick(*[""] * 9, 'z"')
            return (
                quoted if set(cell) & set('",\r\n') else self.pick(cell, cell, quoted)
            )

        def make_csv_row():
            record = self.record()
            return ",".join(
                format_cell(record.get(name) or "")
                for name in header[: self.pick(1, 3, 99, 99)]
            )

        header = self.random.sample(
            [*CELL_VALUES, "note", "pib", ""], self.pick(9, 10, 11, 12)
        )
        newline = self.pick("\n", "\r", "\r\n")
        body = newline.join([",".join(header), *self.several(make_csv_row, 4)])
        return (
            self.pick("", "\ufeff", "\n", "\ufeff" * 2)
            + body
            + self.pick(newline, "", ',"', "," * 13)
        )
