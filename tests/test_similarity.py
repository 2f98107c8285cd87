import random
from itertools import combinations

import pytest

from firmframe.operators.similarity import similar_company_names
from tests.support import create_df, collect_rows


def generate_misspelled_names():
    """Generate groups of misspelled names on both sides of each signature length threshold."""
    rng = random.Random(1)
    names = {"AAA", "AAAA", "ABA", "ABAB", "BABA", "ABCDE", "ABCDEF", "ABCD", "BCDEF"}
    for length in (5, 8, 14, 22, 30, 34, 37, 44, 110, 130, 140, 600):
        base_name = "".join(rng.choices("ABCDEFGHIJKL01", k=length))
        for _ in range(12):
            edit_pos = rng.choice([0, length, rng.randrange(length)])
            insertion = "".join(rng.choices("ABCXYZ", k=rng.randrange(length // 4 + 1)))
            names.add(
                base_name[:edit_pos]
                + insertion
                + base_name[edit_pos + rng.randrange(length // 5 + 1) :]
            )
    return sorted(names)


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_similar_pairs_match_brute_force_jaccard(spark, at_scale, threshold):
    names = generate_misspelled_names()
    trigrams = {name: {name[n : n + 3] for n in range(len(name) - 2)} for name in names}
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(names, 2)
    )
    expected = [pair for pair in scored_pairs if pair[2] >= threshold]
    names_df = create_df(spark, "naziv string", [(name,) for name in names])
    assert len(expected) > 100
    assert collect_rows(similar_company_names(names_df, threshold)) == expected


def test_name_variants_are_normalized_and_deduplicated(spark):
    names = [
        '"Đuro Čelik" d.o.o.',
        "DJURO CELIK DOO",
        "Djuro Celik DOO 2",
        "A.B.",
        "Ђуро",
        "",
        None,
    ]
    names_df = create_df(spark, "naziv string", [(name,) for name in names * 3])
    assert collect_rows(similar_company_names(names_df)) == [
        ("DJUROCELIKDOO", "DJUROCELIKDOO2", 11 / 12)
    ]
