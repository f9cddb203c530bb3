"""Periodic runs against a reading of their definition, on texts full of repeats."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.conftest import ODD
from twindex.llm import periodic_runs


def plain_runs(tokens):
    """Every longest stretch with a smallest period, by trying all periods."""
    n, runs = len(tokens), []
    for q in range(1, n // 3 + 1):
        start = 0
        while start + q < n:
            stop = start
            while stop + q < n and tokens[stop] == tokens[stop + q]:
                stop += 1
            length = stop - start + q
            part = tokens[start : start + length]
            if length >= max(24, 3 * q) and not any(part[d:] == part[:-d] for d in range(1, q)):
                runs.append((start, length, q))
            start = stop + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def periodic_text(draw):
    """Random words, with stretches of random period copied in, some inside others."""
    letters = int(draw.choice([2, 3, 50]))
    tokens = draw.integers(0, letters, int(draw.integers(0, 300))).tolist()
    for _ in range(int(draw.integers(0, 4))):
        period = int(draw.choice([1, 2, 7, 8, 9, 15, 16, 17, 24, 31, 32, 33, 40]))
        part = (draw.integers(0, letters, period).tolist() * 12)[: int(draw.integers(period, 6 * period + 25))]
        at = int(draw.integers(0, len(tokens) + 1))
        tokens[at : at + int(draw.integers(0, 20))] = part
    return tokens


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_those_of_trying_all_periods(seed):
    draw = np.random.default_rng(seed)
    texts = [periodic_text(draw) for _ in range(60)]
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
    got = periodic_runs.find_runs(np.array([x for t in texts for x in t], dtype=np.int32), bounds)
    expected = [(i, s, n, q) for i, t in enumerate(texts) for s, n, q in plain_runs(t)]
    assert [(i, s - bounds[i], n, q) for i, s, n, q in got.tolist()] == expected
    assert len(expected) > 20


def test_long_runs_take_few_steps():
    """One word, a long period, and a word whose parts all occur twice in its period."""
    one = [1] * 300_000
    long = np.random.default_rng(0).integers(0, 9, 70_000).tolist() * 3
    twice = ([0] * 20 + [1] + [0] * 21 + [1]) * 5
    tokens, bounds = np.array(one + long + twice), np.cumsum([0, len(one), len(long), len(twice)])
    assert periodic_runs.find_runs(tokens, bounds).tolist() == [
        [0, 0, 300_000, 1], [1, 300_000, 210_000, 70_000], [2, 510_000, 215, 43],
    ]


def test_texts_collapse_to_the_first_period(spark, corpus):
    texts = ODD + [
        (20, "start " + "Buy now!\n" * 20 + "end"), (21, "a b " * 11 + "a"), (22, "a b " * 12), (23, "A a " * 6 + "a A " * 6),
        (24, " ".join("one two three".split() * 9 + ["two", "three"] * 15)),
    ]
    found = periodic_runs.collapse_runs(corpus(texts))
    got = {r["doc_id"]: r for r in found.withColumn("best", periodic_runs.strongest(found["runs"])).collect()}
    assert (got[20]["collapsed"], [tuple(r) for r in got[20]["runs"]]) == ("start Buy now! end", [(1, 40, 2)])
    assert got[21]["runs"] == [] and got[21]["collapsed"] == ("a b " * 11 + "a")
    assert got[22]["collapsed"] == "a b" and got[23]["runs"] == []
    assert [tuple(r) for r in got[24]["runs"]] == [(0, 27, 3), (25, 32, 2)]
    assert got[24]["collapsed"] == "one two three" and got[24]["best"]["period"] == 2 and got[23]["best"] is None
    assert got[7]["collapsed"] == "long" and got[7]["n_words"] == 30_000
    assert all((got[i]["n_words"], got[i]["runs"], got[i]["collapsed"]) == (0, [], "") for i in (0, 1, 2))
    assert periodic_runs.collapse_runs(corpus(texts).limit(0)).count() == 0
