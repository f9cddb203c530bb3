"""Near-duplicates against a comparison of all pairs of small tables."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from tests.llm.conftest import ODD
from twindex.llm import epsilon_grid, simhash
from twindex.llm.components import connected_components


def smallest_reachable(ids, linked):
    """The smallest id reachable from each, by brute force."""
    part = list(ids)
    while True:
        new = [min([part[i], *(part[j] for j in range(len(ids)) if linked(i, j))]) for i in range(len(ids))]
        if new == part:
            return part
        part = new


def test_components_of_chains_stars_and_loops(spark, tmp_path):
    chain = [(i + 1, i) for i in range(40)]
    star = [(100, i) for i in range(101, 130)]
    links = spark.createDataFrame(chain + star + [(7, 7), (200, 201), (201, 200), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links, str(tmp_path)).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}


def test_vectors_link_by_cosine_within_a_label(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 16))
    rows = []
    for i in range(400):
        vector = centres[i % 12] + draw.normal(size=16) * draw.choice([0.0, 0.1, 0.2, 0.5])
        rows.append((i, [float(np.float32(x)) for x in vector], int(draw.integers(0, 2))))
    odd = [
        (400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 1), (403, [None] + [1.0] * 15, 1),
        (404, rows[0][1], None), (405, [float("inf")] + [1.0] * 15, 1), (406, rows[0][1][:8], rows[0][2]), (407, [], 1),
        (408, rows[0][1], rows[0][2]),
    ]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: r for r in epsilon_grid.near_vectors(table.selectExpr("*", "1 AS rep", "2 AS size")).collect()}

    sound = rows + odd[-1:]
    unit = np.array([np.float32(v) for _, v, _ in sound], dtype=np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array([x[2] for x in sound])[:, None] == np.array([x[2] for x in sound]))
    np.fill_diagonal(near, False)
    parts = smallest_reachable([x[0] for x in sound], lambda i, j: near[i, j])
    assert near.any()
    for (i, _, _), links, part in zip(sound, near.sum(axis=1), parts):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (links, part, part == i)
    for i in range(400, 408):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)
    assert epsilon_grid.near_vectors(table.limit(0)).count() == 0


def test_long_runs_of_near_vectors_are_joined_piece_by_piece(spark, monkeypatch):
    monkeypatch.setattr(epsilon_grid, "PIECE", 8)
    one = np.column_stack([np.cos(np.arange(300) / 20), np.sin(np.arange(300) / 20)])
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(one)], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r["n_links"] for r in epsilon_grid.near_vectors(table).collect()}
    assert got == dict(enumerate(((one @ one.T) >= 0.98).sum(axis=1) - 1))


def plain_fingerprint(text):
    """The bit counts of a fingerprint, written out."""
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_link_at_three_bits(spark, corpus):
    draw = np.random.default_rng(9)
    texts = list(ODD)
    for i in range(10, 130):
        words = [f"w{x}" for x in np.random.default_rng(i // 4).integers(0, 5000, 400)]
        for _ in range(i % 4):
            words[draw.integers(0, 400)] = "edited"
        texts.append((i, " ".join(words)))
    rows = simhash.near_texts(corpus(texts)).collect()
    prints = [plain_fingerprint(t) for _, t in texts]
    ids = [10**9 if i is None else i for i, _ in texts]
    parts = smallest_reachable(ids, lambda i, j: bin(prints[i] ^ prints[j]).count("1") <= 3)
    expected = sorted((i, f"{p:016x}", None if part == 10**9 else part) for i, p, part in zip(ids, prints, parts))
    assert sorted((10**9 if r[0] is None else r[0], r[1], r[2]) for r in rows) == expected
    assert sum(a != b for a, b in zip(ids, parts)) > 20
    assert simhash.near_texts(corpus(texts).limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [1, 30, 500])
@pytest.mark.parametrize("distance", [1, 2, 3, 5])
def test_no_pair_within_the_distance_is_missed(spark, tmp_path, monkeypatch, distance, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    draw = np.random.default_rng(distance)
    values = [int(x) for x in draw.integers(-(2**63), 2**63, 40)]
    values += [v ^ sum(1 << int(b) for b in draw.choice(63, k, replace=False)) for v in values for k in range(1, 7)]
    values += [values[0] ^ int(x) for x in draw.integers(0, 2**10, 60)]  # many with the same upper half
    values += [values[1] ^ (int(x) << 40) for x in draw.integers(0, 2**10, 60)]  # and with the same lower one
    got = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in values], "bits long"), str(tmp_path), distance)
    gap = lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1")
    assert {tuple(r) for r in got.collect()} == {(a, b) for a in set(values) for b in set(values) if a < b and gap(a, b) <= distance}
