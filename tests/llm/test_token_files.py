"""Token files: what is written comes back, ids equal the tokenizers library's, ranges read alone."""

from __future__ import annotations

import io
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import ODD
from twindex.llm import token_files


def file_of(**columns):
    out = io.BytesIO()
    planes = token_files.PlaneWriter(out)
    for name, portions in columns.items():
        for portion in portions:
            planes.add(name, portion)
        planes.add(name, portions[0][:0], last=True)
    planes.close()
    return out


def test_any_range_of_a_column_comes_back(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 64)
    draw = np.random.default_rng(5)
    ids = draw.integers(0, 2**32, 1000, dtype=np.uint32)
    signed = draw.integers(-(2**63), 2**63, 130)
    out = file_of(ids=np.split(ids, [0, 1, 64, 130, 700]), signed=[signed], none=[signed[:0]])
    planes = token_files.PlaneFile(out, len(out.getvalue()))
    assert (planes.read("signed") == signed).all() and len(planes.read("none")) == 0
    for start, stop in ((0, 1000), (63, 65), (64, 128), (999, 1000), (5, 5), (990, 2000)):
        assert (planes.read("ids", start, stop) == ids[start:stop]).all()
    with pytest.raises(ValueError, match="cut short"):
        token_files.PlaneFile(out, len(out.getvalue()) - 1)


def test_small_ids_take_little_room():
    ids = np.random.default_rng(1).integers(0, 200, 100_000, dtype=np.uint32)
    assert len(file_of(ids=[ids]).getvalue()) < 110_000


@pytest.mark.parametrize("end", [None, 1])
def test_documents_come_back_in_the_order_of_their_ids(spark, corpus, tmp_path, monkeypatch, end):
    monkeypatch.setattr(token_files, "LEAST_TEXT", 50_000)  # several files
    texts = ODD + list(enumerate(
        ["It's I'LL don't 123 4x", "<|endoftext|> hello<|startoftext|>x <|ENDOFTEXT|>", "ΣΑΣ Σ İstanbul", "日本語 😀😀", "×÷ Àé_É99!?",
         "a\x85b\x1cc\x00d", "ﬁ Å ̈a é", "x y　z"], 20)) + [(-4, "a negative id")]
    written = token_files.write_token_files(corpus(texts), str(tmp_path / "ids"), end=end)
    assert written.count() > 1
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    expected = [(i, library.encode(t or "", add_special_tokens=False).ids + ([] if end is None else [end])) for i, t in texts]
    got = [(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()]
    got.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert [r[1] for r in got] == np.cumsum([0, *(len(r[2]) for r in got[:-1])]).tolist()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted(((r[0], r[2]) for r in got), key=key) == sorted(expected, key=key)


def test_an_empty_table_gives_no_files(spark, corpus, tmp_path):
    assert token_files.write_token_files(corpus(ODD).limit(0), str(tmp_path / "ids")).count() == 0
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0
