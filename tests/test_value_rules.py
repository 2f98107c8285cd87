"""Edge-case tests for rules on individual values. All addresses and numbers are synthetic."""

import random
import re
import time

import pytest
from pyspark.sql.functions import struct

from firmframe import DEFAULT_RULES
from firmframe.functions import cleaning, contacts, fields
from firmframe.functions.text import strip
from tests.support import evaluate_rule


def make_block_rule(extractor):
    return lambda text, bold: extractor(
        struct(text.alias("text"), bold.alias("bold")), DEFAULT_RULES
    )


def email(text):
    candidates = contacts.email_candidates(text)
    return contacts.first_allowed_email(candidates, DEFAULT_RULES.denied_email_words)


CASES = {
    "strip": (
        strip,
        {
            " 02000001\t": "02000001",
            "\x1f\xa0\u2003\x85": "",
            "\ufeffa b\u200b": "\ufeffa b\u200b",
        },
    ),
    "revenue": (
        make_block_rule(fields.block_revenue),
        {
            ("Ukupan PRIHOD", "1.234.567,89 EUR"): "1234567.89",
            ("prihod", "-5.000,00"): "5000.00",
            ("prihod", "1.5"): "15",
            ("prihod", "1,234,567"): "1.234.567",
            ("prihod", "１２"): "１２",
            ("prihod", "cca. 500"): None,
            ("prihod 500", None): None,
            ("dobit", "500"): None,
        },
    ),
    "employees": (
        make_block_rule(fields.block_employees),
        {
            ("Broj zaposlenih", "oko\n12"): "12",
            ("zaposlenih", "0"): "0",
            ("zaposlenih", "1.250"): "1",
            ("zaposlenih", "99999"): "99999",
            ("zaposlenih", "123456 ili 7"): None,
            ("radnika", "5"): None,
        },
    ),
    "city": (
        make_block_rule(fields.block_city),
        {
            ("Adresa: Nikšić", None): "NIKŠIĆ",
            ("Adresa: Barska 5, Podgorica", None): "BAR",
            ("Adresa: Tivat, put za Kotor", None): "KOTOR",
            ("Adresa: Niksic, Herceg\xa0Novi", None): None,
            ("Podgorica", None): None,
        },
    ),
    "email": (
        email,
        {
            "NoReply@a.invalid Info@Firma.invalid b@c.invalid": "Info@Firma.invalid",
            "atest@firma.invalid": None,
            "a@firma.invalid|Tel": "a@firma.invalid|Tel",
            "šef@firma.invalid": None,
            "\U0001d401abc@firma.invalid": None,
            "abc@firma.invalid\U0001d401": None,
            "\U0001f600abc@firma.invalid": "abc@firma.invalid",
            "đuro.b@firma.invalid": ".b@firma.invalid",
            None: None,
        },
    ),
    "phone": (
        contacts.best_phone,
        {
            "067 111 222 ili +382 69 333 444": "+382 69 333 444",
            "123456789, 020-111-222": "020-111-222",
            "067\xa0111\x1c222": "067\xa0111\x1c222",
            "racun 1234567891234": "123456789",
            "067/111-222, PIB 02000001": None,
        },
    ),
    "labelled code": (
        fields.labelled_activity_code,
        {
            "Osnovano 2009, kd: 0111": "0111",
            "KD 47.11, skd::\n47112": "4711",
            "KD 471": None,
        },
    ),
    "guessed code": (
        fields.guessed_activity_code,
        {"PIB 02000001": "0200", "KD 471": None},
    ),
    "valid phone": (
        lambda phone: contacts.is_valid_phone(contacts.strip_phone_separators(phone)),
        {
            "+382 67-111-222\n": True,
            "1234567": False,
            "067/111222": False,
            "1" * 16: False,
        },
    ),
    "uniform phone": (
        contacts.uniform_phone,
        {
            "067/111-222": "+38267111222",
            "+382 (0)67 111 222": "+38267111222",
            "0038267111222": "+38267111222",
            "38211122": "+38238211122",
            "+381 67 111 222": None,
        },
    ),
    "uniform email": (
        contacts.uniform_email,
        {" A@B.invalid\t ": "a@b.invalid\t", "nema": None},
    ),
    "pib": (
        cleaning.repair_pib,
        {
            "2000001.0": "02000001",
            "12.9": "00000012",
            "123456789": "123456789",
            "-5": "-0000005",
            "+": "+0000000",
            "１２": "000000１２",
            " 1": "000000 1",
            ".5": "00000000",
            "": None,
            None: None,
        },
    ),
    "repaired phone": (
        cleaning.repair_phone,
        {
            "67111222.0": "067111222",
            "20111222.0": "20111222",
            "1.0\n": "1.0\n",
            ".0": None,
        },
    ),
    "repaired code": (
        cleaning.repair_activity_code,
        {"111.0": "111", "47.01": "47.01", "1.0.0": "1.0", ".0": None},
    ),
    "folding": (
        cleaning.fold_letters,
        {
            "šŠčČćĆđĐžŽ": "sScCcCdjDjzZ",
            "ĐURO Café c\u030c": "DjURO Café c\u030c",
            "": None,
        },
    ),
    "damaged pib": (
        cleaning.pib_is_damaged,
        {"2000001": True, "123456.0": True, "02000001": False, "": False},
    ),
    "damaged phone": (
        cleaning.phone_is_damaged,
        {"69111222": True, "020.011.222": True, "069111222": False},
    ),
    "damaged code": (cleaning.activity_code_is_damaged, {"47.01": True, "4711": False}),
    "diacritics": (cleaning.has_diacritics, {"Čelik": True, "Café C\u030c": False}),
    "typed revenue": (
        lambda text: cleaning.parse_revenue(text).cast("string"),
        {
            "-1.005": "-1.01",
            "1.004" + "9" * 60: "1.00",
            "9" * 15 + ".995": "1" + "0" * 15 + ".00",
            **dict.fromkeys(["1" * 16, "1.", ".5", "1e3", " 1", "1\n", "1.2.3", "１"]),
        },
    ),
    "typed employees": (
        cleaning.parse_employees,
        {"12.0": 12, "007": 7, "1" * 10: None, "12.00": None, "-1": None},
    ),
}


@pytest.mark.parametrize(("rule", "expected"), CASES.values(), ids=CASES)
def test_rule_handles_edge_cases(spark, rule, expected):
    assert dict(zip(expected, evaluate_rule(spark, rule, expected))) == expected


def generate_random_strings(tokens, count=3000):
    rng = random.Random(1)
    return ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(count)]


def test_email_candidates_match_python_regex_word_boundaries(spark):
    texts = generate_random_strings(
        ["ab", "a@b.cd", "@", ".", ".ef", "-", "|", "_", "1", "š", "²", "\u0301", " "]
    )
    pattern = re.compile(rf"\b{contacts.EMAIL_PATTERN}\b")
    assert evaluate_rule(spark, contacts.email_candidates, texts) == list(
        map(pattern.findall, texts)
    )


def test_email_candidates_avoid_excessive_backtracking_on_long_input(spark):
    texts = ["a." * 200_000 + "@b c@d.invalid", "x@" + "a.1" * 100_000]
    start_time = time.monotonic()
    assert evaluate_rule(spark, contacts.email_candidates, texts) == [
        ["c@d.invalid"],
        [],
    ]
    assert time.monotonic() - start_time < 30


@pytest.mark.parametrize("repair", [cleaning.repair_pib, cleaning.fold_letters])
def test_repair_is_idempotent(spark, repair):
    repaired = evaluate_rule(
        spark, repair, generate_random_strings(list("01.-+ đĐša"), 500)
    )
    assert evaluate_rule(spark, repair, repaired) == repaired
