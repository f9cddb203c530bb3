"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.conftest import ODD
from twindex.llm import spelling_variants


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter makes two words equal."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(counts):
    """Forms and roots of counted words, by trying all pairs."""
    form, near = {}, {}
    for w, n in counts.items():
        near[w] = [v for v in counts if one_apart(w, v)]
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * n else None
    rows = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), counts[form[w]] if form[w] else None))
    return sorted(rows)


@pytest.mark.parametrize("crowd", [1, 50])
def test_groups_equal_those_of_trying_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(spelling_variants, "CROWD", crowd)
    draw = np.random.default_rng(4)
    words = {"".join(draw.choice(list("abé"), int(draw.integers(6, 9)))) for _ in range(220)}
    words |= {"x" * k for k in range(6, 12)} | {"prefixes" + c for c in "abcdefghijÿ"} | {"éèêëçà", "éèêëça"}
    counts = {w: 5 * 6 ** int(draw.integers(0, 4)) for w in sorted(words)}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [("rareword",)] * 4 + [("short",)] * 50 + [(None,)]
    found = spelling_variants.group_variants(spark.createDataFrame(rows, "word string").selectExpr("*", "1 AS n", "2 AS root"))
    expected = plain_groups(counts)
    assert sorted(map(tuple, found.collect())) == expected
    assert any(f and f != r for _, f, r, *_ in expected)


def test_words_of_odd_texts(corpus):
    texts = ODD + [(20, "L'Été ÀÉ, Straße_x2y ÆON×d Ωmega")]
    got = spelling_variants.words_of(corpus(texts)).where("doc_id = 20").collect()
    assert [r["word"] for r in got] == ["l", "Été", "ÀÉ", "straße", "x", "y", "Æon×d", "mega"]
    groups = {r["word"]: r["n"] for r in spelling_variants.group_variants(spelling_variants.words_of(corpus(texts))).collect()}
    assert groups == {}
    assert spelling_variants.group_variants(spelling_variants.words_of(corpus(texts).limit(0))).count() == 0
