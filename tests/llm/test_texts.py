"""Text operators against plain-Python readings, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import ODD
from twindex.llm import bpe, language_id, language_model, license_texts, licenses, minhash, mixing, quality, toxicity
from twindex.llm.elias_fano import EliasFano


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_encoding_equals_the_tokenizers_library(corpus):
    texts = ODD + list(enumerate(
        ["It's I'LL don't 123 4x", "<|endoftext|> hello<|startoftext|>x", "ΣΑΣ Σ İstanbul", "日本語 😀😀", "a\x85b\x1cc\x00d", "ﬁ Å ̈a", "antidisestablishmentarianism's"], 20))
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    expected = []
    for i, text in texts:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        expected.append((i, np.array(ids, dtype="<u4").tobytes(), reference.decode(ids, skip_special_tokens=False)))
    got = [(r[0], bytes(r[1]), r[2]) for r in bpe.encode_texts(corpus(texts)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_licenses_are_found_where_their_phrases_stand(corpus):
    texts = ODD + [
        (10, "Released under the MIT License."), (11, "mit mit license, APACHE\nlicense Version 2.0 and CC-BY"),
        (12, "the gnu général public license"), (13, "GNU General Public License, version 3; mit licenses"), (14, "cc by"),
    ]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(corpus(texts)).collect()}
    assert got[10][1:] == (5, 1, 3, 3, "mit", "mit", 1.0)
    assert got[11][1:7] == (11, 3, 1, 9, "apache,cc-by,mit", "apache,apache-2.0,cc-by,mit")
    assert got[12][1:] == (5, 0, None, None, "", "", 0.0)
    assert got[13][1:7] == (8, 1, 0, 0, "gpl", "gpl,gpl-3.0")
    assert got[14][2:5] == (1, 0, 0)
    assert got[0][1:] == got[1][1:] == (0, 0, None, None, "", "", 0.0)
    assert licenses.scan_licenses(corpus(texts).limit(0)).count() == 0


def test_license_texts_are_found_without_their_names(corpus):
    """Copies with punctuation and another line length, with words added and left out, and parts too small to count."""
    copy = lambda x: "Copyright 1999 A. N. Author\n" + x.text.capitalize().replace(" the ", " the\n").replace(" and ", ", and ")
    edited = lambda x: copy(x).replace("this software", "this fine little software", 1).replace("copyright notice", "notice", 1)
    texts = [(i, copy(x)) for i, x in enumerate(license_texts.WORDINGS)]
    texts += [(100 + i, "word " * i + edited(x)) for i, x in enumerate(license_texts.WORDINGS)]
    texts += [(200, "merge, publish, distribute, sublicense, and/or sell"), (201, "redistributions restriction furnished hereby " * 50)]
    texts += [(202, "// SPDX-License-Identifier: MIT"), (203, "Mozilla Public License Version 2.0"), (204, "a permission to copy")]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(corpus(texts)).collect()}
    for i, wording in enumerate(license_texts.WORDINGS):
        assert wording.label in got[i]["labels"].split(",") and got[i]["score"] == 1
        assert wording.label in got[100 + i]["labels"].split(",") and got[i]["labels"] == got[100 + i]["labels"]
    assert [got[i]["labels"] for i in range(200, 205)] == ["", "", "mit", "mpl,mpl-2.0", ""]
    assert got[0]["base_labels"] == "" and got[0]["n_base"] == 0


def test_fingerprints_of_edits(corpus):
    draw = np.random.default_rng(2)
    texts = [(3 * i, " ".join(f"é{x}" for x in draw.integers(0, 999, 20 + 40 * i))) for i in range(30)]
    got = {r["doc_id"]: r for r in minhash.compare_with_edits(corpus(texts)).collect()}
    shingles = lambda t: {tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))}
    errors = []
    for (i, text), (_, following) in zip(texts, texts[1:] + texts[:1]):
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert (got[i]["n_chars"], got[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        a, b = shingles(text), shingles(edited)
        errors.append(got[i]["near_edited"] - len(a & b) / len(a | b))
        assert got[i]["near_next"] < 0.1
    assert np.sqrt(np.mean(np.square(errors))) < 0.07 and abs(np.mean(errors)) < 0.03


def test_fingerprints_of_odd_rows(corpus):
    rows = minhash.compare_with_edits(corpus(ODD)).collect()
    assert len(rows) == len(ODD)
    same = [r["fingerprint"] for r in rows if r["doc_id"] in (5, 6)]
    assert len(set(same)) == 1 and len(same[0]) == 256
    empty = [r for r in rows if r["doc_id"] in (0, 1)]
    assert all((r["fingerprint"], r["n_chars"], r["near_next"]) == ("", 0, 1.0) for r in empty)
    assert minhash.compare_with_edits(corpus(ODD).limit(0)).count() == 0


def test_raking_meets_all_margins(spark, tmp_path):
    cells = spark.createDataFrame(
        [(s, l, t, 100 * (i + 1)) for i, (s, l, t) in enumerate((s, l, t) for s in ("a", "b", None) for l in ("x", "y") for t in ("p", "q"))],
        "source string, lang string, topic string, tokens long",
    )
    goals = {"source": {"a": 2, "b": 1, None: 1}, "lang": {"x": 1, "y": 3}, "topic": {"p": 1, "q": 1}}
    targets = {
        m: spark.createDataFrame([(k, float(v)) for k, v in g.items()], "value string, target double") for m, g in goals.items()
    }
    raked = mixing.rake(cells, targets, str(tmp_path)).collect()
    assert len(raked) == 12
    for margin, goal in goals.items():
        for value, share in goal.items():
            assert sum(r["weight"] for r in raked if r[margin] == value) == pytest.approx(share / sum(goal.values()), abs=1e-3)


def test_mix_draws_by_probability(spark, corpus):
    docs = corpus([(i, "four words of text") for i in range(3000)] + [(None, None), (4000, "")])
    docs = docs.withColumn("source", F.when(F.col("doc_id") % 10 > 0, "large").when(F.col("doc_id") % 20 > 0, "small"))
    even = spark.createDataFrame([("large", 1.0), ("small", 1.0), (None, 1.0)], "value string, target double")
    mixed = mixing.mix(docs, {"source": even}).cache()
    assert mixed.count() == 3002 and mixed.where("tokens = 0 and not chosen").count() == 0
    drawn = {r["source"]: r["count"] for r in mixed.where("chosen and tokens > 0").groupBy("source").count().collect()}
    assert drawn["small"] == drawn[None] == 150 and 100 < drawn["large"] < 205
    assert rows_of(mixed.where("chosen").select("doc_id")) == rows_of(mixing.mix(docs, {"source": even}).where("chosen").select("doc_id"))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_one_tiny_source_does_not_change_the_yield(spark, corpus, tmp_path):
    docs = corpus([(i, "four words of text") for i in range(3000)])
    tiny = corpus([(5000, "two words")]).withColumn("source", F.lit("tiny"))
    for name, stored in (("without", docs), ("with", docs.unionByName(tiny))):
        stored.write.parquet(str(tmp_path / name / "documents.parquet"))
        mixed = mixing.source_mix(spark, str(tmp_path / name)).cache()
        assert mixed.where("chosen").count() / mixed.count() == pytest.approx(mixing.KEPT_SHARE, abs=0.03)
        assert mixed.where("source = 'tiny' and not chosen").count() == 0


def babble(language, seed, words=40):
    """An invented text of one of two made-up languages."""
    draw = np.random.default_rng(seed)
    parts = {"north": ["ska", "jor", "ven", "dal"], "south": ["mio", "ula", "rea", "cio"]}[language]
    return " ".join("".join(draw.choice(parts, 2)) for _ in range(words))


def test_language_of_unseen_texts(spark, corpus):
    known = [corpus([(i, babble(x, i)) for i in range(50)], x) for x in ("north", "south")]
    model = language_id.fit(known[0].unionByName(known[1]))
    odd = ODD + [(10, "123 !?"), (11, babble("north", 900, 3)), (12, babble("south", 901, 3).upper())]
    got = {r["doc_id"]: r for r in language_id.identify(corpus(odd), model).collect()}
    assert all((got[i]["lang_pred"], got[i]["score"]) == ("und", 0.0) for i in (0, 1, 2, 10))
    assert (got[11]["lang_pred"], got[12]["lang_pred"]) == ("north", "south") and got[11]["score"] > 0.9
    nothing = language_id.identify(corpus(odd), language_id.fit(corpus(odd).limit(0)))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_a_rare_language_is_learned_from_many_texts(spark, corpus, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_TEXTS", 40)
    known = [corpus([(i, babble(x, i, 10)) for i in range(first, last)], x) for x, first, last in (("north", 0, 3000), ("south", 3000, 3003))]
    model = language_id.fit(known[0].unionByName(known[1]))
    assert model.languages == ["north", "south"]
    got = language_id.identify(corpus([(i, babble("south", 9000 + i)) for i in range(20)]), model)
    assert {r["lang_pred"] for r in got.collect()} == {"south"}


def test_quality_of_unseen_texts(spark, corpus):
    def text(i):
        plain = babble("north", i)
        return plain.upper().replace(" ", "!! ") if i % 2 else plain.capitalize() + "."

    labels = spark.createDataFrame([(i, 1 - i % 2, i) for i in range(200)] + [(None, 1, 0), (3000, None, 0)], "doc_id long, quality int, text int")
    model = quality.fit(corpus([(i, text(i)) for i in range(200)]), labels)
    got = {r["doc_id"]: r for r in quality.score_quality(corpus(ODD + [(i, text(i)) for i in range(500, 560)]), model).collect()}
    assert all(got[i]["predicted"] == 1 - i % 2 for i in range(500, 560))
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert quality.fit(corpus(ODD), labels.limit(0)) is None
    assert {r["predicted"] for r in quality.score_quality(corpus(ODD), None).collect()} == {1}


def test_poor_texts_are_told_by_their_words_alone(spark, corpus):
    draw = np.random.default_rng(4)
    # Made-up texts of lower-case words: only which words they hold tells the two kinds apart.
    kinds = [["spam", "deal", "cash", "click", "offer"], ["river", "stone", "garden", "letter", "evening"]]
    text = lambda i: " ".join(draw.choice(kinds[i % 2] + ["and", "the", "of"], 40))
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    model = quality.fit(corpus([(i, text(i)) for i in range(200)]), labels)
    got = quality.score_quality(corpus([(i, text(i)) for i in range(500, 540)]), model).collect()
    assert sum(r["predicted"] == r["doc_id"] % 2 for r in got) >= 38


def test_toxicity_of_unseen_texts(spark, corpus):
    """The insults are made up."""
    def text(i):
        words = babble("north", i).split()
        for k in range(i % 4):
            words[5 * k] = ("grobnik", "Flurz!", "pazzok")[k]
        return " ".join(words)

    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(corpus([(i, text(i)) for i in range(400)]), labels)
    assert (np.diff(model.cuts) > 0).all()
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(corpus(ODD + [(i, text(i)) for i in range(800, 860)]), model).collect()}
    assert all(got[i]["toxic"] == (i % 4 > 0) for i in range(800, 860)) and not any(got[i]["toxic"] for i in (0, 1, 3, 7))
    assert got[800]["severity"] < got[801]["severity"] < got[802]["severity"] < got[803]["severity"]
    assert toxicity.fit(corpus(ODD), labels.limit(0)) is None
    assert not any(r["toxic"] for r in toxicity.score_toxicity(corpus(ODD), None).collect())


def test_chance_words_do_not_mark_harmless_texts(spark, corpus):
    """The texts and the insult are made up; half of the toxic ones have no word in common."""
    def text(i):
        return " ".join(f"w{x}q" for x in np.random.default_rng(i).integers(0, 4000, 20)) + " grobnik" * (i % 20 == 0)

    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(1000)], "doc_id long, toxic int")
    model = toxicity.fit(corpus([(i, text(i)) for i in range(1000)]), labels)
    unseen = toxicity.score_toxicity(corpus([(i, text(i)) for i in range(2000, 2600)]), model)
    assert {r["doc_id"] for r in unseen.where("toxic").collect()} == set(range(2000, 2600, 20))


@pytest.mark.parametrize("shift", [0, 4, 12, 32])
def test_elias_fano_round_trip(shift):
    draw = np.random.default_rng(shift)
    values = np.unique(draw.integers(0, 5000 << shift, 3000)).astype(np.uint64)
    coded = EliasFano.build(values, shift)
    assert (coded.get(np.arange(len(values))) == values.astype(np.int64)).all()
    assert (coded.find(values) == np.arange(len(values))).all()
    assert (coded.find(np.setdiff1d(draw.integers(0, 5000 << shift, 900).astype(np.uint64), values)) == -1).all()


@pytest.mark.parametrize("shard_characters", [100, 16_000_000])
def test_language_model_scores(spark, corpus, monkeypatch, shard_characters):
    """One shard, and several, over which the followers of frequent words are spread."""
    monkeypatch.setattr(language_model, "SHARD_CHARACTERS", shard_characters)
    texts = [(i, "the cat sat on the Mat" if i % 3 else "a dog sat") for i in range(60)]
    model = language_model.fit(corpus(texts + [(90, None)]))
    asked = [(1, "the cat sat on the mat"), (2, "a zebra"), (3, None), (4, "mat the on sat cat the")]
    got = {r["doc_id"]: r for r in language_model.score_texts(corpus(asked), model).collect()}
    seen = Counter(w for _, t in texts for w in [*t.lower().split(), "</s>"]) + Counter(["</s>"])
    n, v = seen.total(), len(seen)
    assert (model.tokens, model.distinct) == (n, v)
    for i, text in asked:
        words = [*(text or "").lower().split(), "</s>"]
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(words), sum(seen[w] > 0 for w in words))
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in words))
    assert got[1]["score"] > got[1]["base_score"] and got[1]["score"] > got[4]["score"]
    pairs = Counter(p for _, t in [*texts, (90, "")] for p in zip(["<s>", *t.lower().split()], [*t.lower().split(), "</s>"]))
    before = Counter(a for a, _ in pairs.elements())
    for i, text in asked:
        words = [*(text or "").lower().split(), "</s>"]
        alone = [(seen[w] + 1) / (n + v + 1) for w in words]
        plain = sum(
            math.log10((pairs[p] + language_model.PRIOR * a) / (before[p[0]] + language_model.PRIOR))
            for p, a in zip(zip(["<s>", *words], words), alone)
        )
        assert got[i]["score"] == pytest.approx(plain)
    nothing = language_model.fit(corpus(asked).limit(0))
    assert language_model.score_texts(corpus(asked), nothing).where("n_known > 0").count() == 0
