"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words in which each word equals the one a fixed number of words
later (its period), and which goes on for several periods.  Periods are looked for at
doubling scales.  At scale B, with periods from B to 2B - 1, every run covers a whole
block of B words that recurs one period later.  Such recurrences are the zeros of the
sum of squared differences between the block and the words that follow it, which a
number-theoretic transform gives for all distances at once, without rounding.  Each
distance found is then extended to both sides as far as the words agree.

All of this is done for many texts at a time: they are laid end to end, with a mark of
its own between any two, so that nothing repeats across them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
# A prime of the form 119 * 2^23 + 1, so that transforms of up to 2^23 numbers exist, and a generator of its residues.
PRIME, GENERATOR = 998_244_353, 3
HASH_PRIME, HASH_BASE = (1 << 31) - 1, 1_000_003
# Texts are taken together up to this many words, and blocks up to this many transformed numbers.
WORDS_AT_ONCE = 1 << 18
NUMBERS_AT_ONCE = 1 << 20


def _powers(base: int, count: int, prime: int) -> np.ndarray:
    powers = np.ones(1, dtype=np.int64)
    while len(powers) < count:
        powers = np.concatenate([powers, powers * pow(base, len(powers), prime) % prime])
    return powers[:count]


def _transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row; the row length is a power of two."""
    size = rows.shape[1]
    if size == 1:
        return rows
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    factors = _powers(pow(root, -1, PRIME) if inverse else root, size // 2, PRIME)
    # Each step halves the distance between the numbers that meet and leaves the results in natural order.
    out = rows.reshape(len(rows), size, 1)
    while out.shape[1] > 1:
        half = out.shape[1] // 2
        a, b = out[:, :half], out[:, half:]
        step = factors[:: out.shape[2]][:half, None]
        out = np.stack([(a + b) % PRIME, (a - b) % PRIME * step % PRIME], axis=2).reshape(len(rows), half, -1)
    out = out.reshape(len(rows), size)
    return out * pow(size, -1, PRIME) % PRIME if inverse else out


def recurrences(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) of blocks of ``size`` words that recur ``size`` to ``2 * size - 1`` words later.

    Differences are exact modulo ``PRIME``: none is missed, and the caller compares the words once more.
    """
    block = words[starts[:, None] + np.arange(size)] % PRIME
    window = words[np.minimum(starts[:, None] + size + np.arange(2 * size), len(words) - 1)] % PRIME
    padded = np.zeros_like(window)
    padded[:, (-np.arange(size)) % (2 * size)] = block  # reversed, so that the product compares and does not convolve
    products = _transform(_transform(padded) * _transform(window) % PRIME, inverse=True)[:, :size]
    squares = np.zeros((len(starts), 2 * size + 1), dtype=np.int64)
    np.cumsum(window * window % PRIME, axis=1, out=squares[:, 1:])
    own = (block * block % PRIME).sum(axis=1, keepdims=True)
    differences = (own + squares[:, size : 2 * size] - squares[:, :size] - 2 * products) % PRIME
    rows, distances = np.nonzero(differences == 0)
    return starts[rows], distances + size


class _Prefixes:
    """Hashes of all beginnings of the words, to compare stretches of any length at once."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.powers = _powers(HASH_BASE, len(words) + 1, HASH_PRIME)
        terms = (words + 1) % HASH_PRIME * self.powers[:-1] % HASH_PRIME
        self.sums = np.concatenate([[0], np.cumsum(terms) % HASH_PRIME])

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        left = (self.sums[a + length] - self.sums[a]) % HASH_PRIME * self.powers[b - a] % HASH_PRIME
        return left == (self.sums[b + length] - self.sums[b]) % HASH_PRIME

    def extended(self, starts: np.ndarray, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and end of the longest stretches with the given period around the given words."""
        before = np.zeros_like(starts)
        after = np.zeros_like(starts)
        step = 1 << (len(self.words).bit_length() - 1)
        while step:
            fits = starts - before - step >= 0
            at = np.where(fits, starts - before - step, 0)
            before += step * (fits & self.equal(at, at + distances, np.where(fits, before + step, 0)))
            fits = starts + distances + after + step <= len(self.words)
            after += step * (fits & self.equal(starts, starts + distances, np.where(fits, after + step, 0)))
            step //= 2
        return starts - before, starts + distances + after

    def confirmed(self, first: int, end: int, period: int) -> list[tuple[int, int, int]]:
        """The stretch itself, or the true ones within it if different words had the same hash."""
        if np.array_equal(self.words[first : end - period], self.words[first + period : end]):
            return [(first, end, period)]
        differs = np.concatenate([[-1], np.flatnonzero(self.words[:-period] != self.words[period:]), [len(self.words) - period]])
        within = (differs[1:] > first) & (differs[:-1] < end - period)
        return [(int(a) + 1, int(b) + period, period) for a, b in zip(differs[:-1][within], differs[1:][within])]


def find_runs(words: np.ndarray, longest: int, min_words: int, min_periods: int) -> list[tuple[int, int, int]]:
    """(start, end, smallest period) of all runs in an array of word numbers, by start and then period.

    ``longest`` is the length of the longest text in it.  Runs have at least ``min_words`` words and
    ``min_periods`` periods, four or more.
    """
    order = np.argsort(words, kind="stable")
    again = np.full(len(words), len(words), dtype=np.int64)  # how far on each word comes again
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    covered = np.zeros(len(words) + 1, dtype=np.int64)  # end of the longest known run over each word
    prefixes = None
    found: list[tuple[int, int, int]] = []
    size, farthest = 1, again
    while min_periods * size <= longest:
        # In a run, every word of a block and of the next one comes again within a period.
        near = farthest < 2 * size
        starts = np.flatnonzero(near[:-1] & near[1:]) * size
        # A run with a smaller period that goes on for three blocks leaves no room for another one there.
        starts = starts[covered[starts] < starts + 3 * size]
        hits: set[tuple[int, int, int]] = set()
        for i in range(0, len(starts), max(1, NUMBERS_AT_ONCE // size)):
            places, distances = recurrences(words, starts[i : i + max(1, NUMBERS_AT_ONCE // size)], size)
            if len(places):
                prefixes = prefixes or _Prefixes(words)
                first, end = prefixes.extended(places, distances)
                long_enough = end - first >= np.maximum(min_words, min_periods * distances)
                # A stretch inside a run with a smaller period is that run again, seen at a multiple of its period.
                new = long_enough & (covered[first] < end)
                hits.update(zip(first[new].tolist(), end[new].tolist(), distances[new].tolist()))
        for first, end, period in {run for hit in hits for run in prefixes.confirmed(*hit)}:
            if end - first >= max(min_words, min_periods * period) and covered[first] < end:
                found.append((first, end, period))
                covered[first:end] = np.maximum(covered[first:end], end)
        size *= 2
        farthest = np.append(farthest, [len(words)] * (len(farthest) % 2)).reshape(-1, 2).max(axis=1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def runs_of(texts: list[list[str]], min_words: int, min_periods: int) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of the runs in each of several lists of words."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    first = np.concatenate([[0], np.cumsum(lengths + 1)])
    everything = np.full(first[-1], -1, dtype=np.int64)
    numbers = pd.factorize(np.array([w for t in texts for w in t], dtype=object))[0]
    marks = first[1:] - 1
    everything[marks] = np.arange(len(texts))
    inside = np.ones(len(everything), dtype=bool)
    inside[marks] = False
    everything[inside] = numbers + len(texts)
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, end, period in find_runs(everything, int(lengths.max(initial=0)), min_words, min_periods):
        text = int(np.searchsorted(first, start, side="right")) - 1
        out[text].append((start - int(first[text]), end - start, period))
    return out


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, without those that follow the first period of any run."""
    if not runs:
        return " ".join(words)
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return " ".join(w for w, k in zip(words, kept.tolist()) if k)


def with_word_runs(documents: DataFrame, min_words: int = 6, min_periods: int = 4) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to ``documents`` (…, text), whole texts taken.

    ``runs`` lists (start, length, period) in words, by start and then period: all stretches with a
    smallest period that cannot be longer, have ``min_words`` words or more, and last for
    ``min_periods`` periods or more.  ``collapsed`` is the text with only the first period of each run.
    Null and empty texts have no words and no runs.  Columns of these names are replaced.
    """
    if min_periods < 4:
        raise ValueError("runs of fewer than four periods are not looked for")

    @F.pandas_udf(f"n_words bigint, runs {RUNS}, collapsed string")
    def searched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, waiting, size = [], [], 0

            def finish() -> None:
                for words, runs in zip(waiting, runs_of(waiting, min_words, min_periods)):
                    named = [{"start": s, "length": n, "period": p} for s, n, p in runs]
                    rows.append((len(words), named, collapsed(words, runs)))
                waiting.clear()

            for text in batch:
                waiting.append(WORDS.findall(text or ""))
                size += len(waiting[-1])
                if size >= WORDS_AT_ONCE:
                    finish()
                    size = 0
            finish()
            yield pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    kept = [c for c in documents.columns if c not in ("n_words", "runs", "collapsed")]
    # The whole row travels beside the result, so that no column can clash.
    found = documents.select(F.struct(*documents.columns).alias("row"), searched("text").alias("found"))
    return found.select(*[F.col("row")[c].alias(c) for c in kept], "found.n_words", "found.runs", "found.collapsed")
