"""Periodic runs in texts: stretches of words that repeat a shorter sequence three times or more.

In a run of period q, words q apart are equal, so the run matches itself on the diagonal of lag q. A
run of at least 3q and ``LEAST_WORDS`` words has an overlap of at least 16 words there, and of at least
2q. Grams of 16 words therefore find every period up to 16, grams of 32 those up to 32, and so on:
the overlap holds such a gram, and the gram is no shorter than the period. This makes the next
occurrence of the gram the only one to look at: a nearer one would mean a shorter period, and farther ones
are multiples. So there are never more pairs of occurrences than words. A pair is extended along its
diagonal as far as words agree, and a table of how far each lag is covered passes over the pairs
inside a run found before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twindex.llm import words

#: Least length of a run, in words and in periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words of the shortest gram: the least overlap of a run with itself, that of period 8.
GRAM = 16
RUN = "struct<start: bigint, length: bigint, period: bigint>"
_EVEN, _ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over their range."""
    values = (values ^ values >> np.uint64(32)) * _ODD
    return values ^ values >> np.uint64(29)


def _joined(grams: np.ndarray, width: int) -> np.ndarray:
    """Hashes of grams twice as wide as ``grams``, which are ``width`` words wide."""
    return _mix(grams[:-width] * _EVEN + grams[width:])


def _next_same(keys: np.ndarray, at: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (rising, from ``at``) that hold the same key as a later place of the same text, and
    the nearest such place of each."""
    bits = np.uint64(max(1, len(at).bit_length()))
    # A quick sort of shortened keys leaves only the few places whose key may repeat.
    short = np.sort((_mix(keys ^ text.astype(np.uint64) * _EVEN) >> bits << bits) | np.arange(len(at), dtype=np.uint64))
    same = short[1:] >> bits == short[:-1] >> bits
    maybe = short[np.concatenate((same, [False])) | np.concatenate(([False], same))] & ((np.uint64(1) << bits) - np.uint64(1))
    maybe = np.sort(maybe).astype(np.int64)
    maybe = maybe[np.lexsort([keys[maybe], text[maybe]])]
    same = (keys[maybe[1:]] == keys[maybe[:-1]]) & (text[maybe[1:]] == text[maybe[:-1]])
    return at[maybe[:-1][same]], at[maybe[1:][same]]


def _agreement(tokens: np.ndarray, start: int, lag: int, end: int) -> int:
    """How many words from ``start`` on equal the one ``lag`` after them, before ``end``."""
    done, step = start, 64
    while done + lag < end:
        stop = min(done + step, end - lag)
        differ = np.flatnonzero(tokens[done:stop] != tokens[done + lag : stop + lag])
        if len(differ):
            return done + int(differ[0]) - start
        done, step = stop, 2 * step
    return done - start


def find_runs(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs in texts of whole numbers, where text ``i`` has ``tokens[bounds[i]:bounds[i + 1]]``.

    Returns a row per run: its text, start in ``tokens``, length and period, by text, start and period.
    """
    runs: list[tuple[int, int, int, int]] = []
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    left = bounds[1:][text] - np.arange(len(tokens))  # words from here to the text's end
    grams, width = _mix(tokens.astype(np.uint64) + _EVEN), 1
    while width < GRAM:
        grams, width = _joined(grams, width), 2 * width
    at = np.flatnonzero(left >= width)
    while len(at):
        first, second = _next_same(grams[at], at, text[at])
        lag = second - first
        near = (lag <= width) & (lag > (width // 2 if width > GRAM else 0))
        covered: dict[int, int] = {}
        order = np.lexsort([first[near], lag[near]])
        starts, lags = first[near][order], lag[near][order]
        # A pair right after another on its lag lies inside what that one covers.
        new = np.ones(len(starts), dtype=bool)
        new[1:] = (np.diff(starts) != 1) | (np.diff(lags) != 0)
        for start, period in zip(starts[new].tolist(), lags[new].tolist()):
            if start < covered.get(period, 0):
                continue
            overlap = _agreement(tokens, start, period, int(bounds[text[start] + 1]))
            covered[period] = start + overlap
            if overlap + period >= max(LEAST_WORDS, LEAST_PERIODS * period):
                runs.append((int(text[start]), start, overlap + period, period))
        grams, width = _joined(grams, width), 2 * width
        at = np.unique(np.concatenate((first, second)))  # a wider gram repeats only where this one does
        at = at[left[at] >= width]
    return np.array(sorted((t, s, p, n) for t, s, n, p in runs), dtype=np.int64).reshape(-1, 4)[:, [0, 1, 3, 2]]


def _repeats(runs: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a run after its first period."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, runs[:, 1] + runs[:, 3], 1)
    np.add.at(change, runs[:, 1] + runs[:, 2], -1)
    return np.cumsum(change[:-1]) > 0


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of each whole text, and the text with each cut to its first period.

    Words are what stands between ASCII white space, compared exactly. A run is as long as it gets, of
    at least 24 words and three periods, and has its smallest period; runs may overlap. Returns
    ``doc_id``, ``n_words``, ``runs`` (start word from 0, length and period in words, by start and
    period) and ``collapsed``, the words left, joined by one space. A null or empty text has no
    runs and collapses to an empty one. Rows may repeat; other columns are ignored.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            bounds, found = words.split(batch["text"], lower=False)
            found = found.dictionary_encode()
            runs = find_runs(found.indices.to_numpy(), bounds)
            kept = ~_repeats(runs, len(found))
            kept_bounds = np.concatenate(([0], np.cumsum(kept)))[bounds]
            left = found.filter(pa.array(kept)).cast(pa.string())
            fields = [pa.array(x) for x in (runs[:, 1] - bounds[runs[:, 0]], runs[:, 2], runs[:, 3])]
            run_bounds = np.searchsorted(runs[:, 0], np.arange(len(bounds)))
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "n_words": np.diff(bounds),
                "runs": pa.ListArray.from_arrays(pa.array(run_bounds, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                "collapsed": pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_bounds, pa.int32()), left), " "),
            })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        collapse, f"doc_id long, n_words long, runs array<{RUN}>, collapsed string"
    )


def strongest(runs: Column) -> Column:
    """The run that repeats its period most often, the first of equals; null if there is none."""
    stronger = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.aggregate(runs, F.get(runs, 0), lambda best, run: F.when(stronger(run, best), run).otherwise(best))
