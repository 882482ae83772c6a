"""Nearest vectors with a forest of hash prefixes.

Each tree gives every vector a string of 32 bits, the sides of 32 random planes
on which it lies, and keeps the strings in a sorted array.  A query goes down
every tree to the longest prefix that it shares with any vector, and then up in all
trees at once: each step shortens the prefix by one bit and so adds candidates.
Distances of candidates are exact.  The ascent ends when a vector as near as
the worst of those found would have met the query in some tree with the wanted
probability, so near copies take few steps and scattered vectors more.

Rows are dealt to blocks of bounded size, each with a forest of its own, and
blocks of queries visit every block of rows; the best of each block are merged.
No vector is in more than one forest, however often it repeats.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS = 32
ROWS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 4096


class PrefixForest:
    """Trees over the rows of a matrix.

    Vectors are scaled by the largest length and lifted to the unit sphere by
    one more coordinate, where planes through the centre part near vectors
    less often than far ones, whatever their lengths.
    """

    def __init__(self, vectors: np.ndarray, longest: float, trees: int, seed: int = 1):
        self.vectors, self.longest, self.trees = vectors, longest, trees
        self.planes = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, trees * BITS))
        self.lengths = np.sort(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)) / longest)
        strings = self.hash(vectors)
        self.order = np.argsort(strings, axis=0, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=0)

    def hash(self, vectors: np.ndarray) -> np.ndarray:
        """Bit strings of vectors (rows) in each tree (columns)."""
        scaled = vectors / self.longest
        up = np.sqrt(np.maximum(0.0, 1 - np.einsum("ij,ij->i", scaled, scaled)))
        sides = np.hstack([scaled, up[:, None]]) @ self.planes > 0
        packed = np.packbits(sides.reshape(len(vectors), self.trees, BITS), axis=2)
        return packed.view(">u4")[:, :, 0].astype(np.uint64)

    def nearest(self, query: np.ndarray, strings: np.ndarray, count: int, missed: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and exact distances of all candidates, once ``count`` near ones are missed with a chance below ``missed``."""
        far = np.full(len(self.vectors), np.inf)
        length = math.sqrt(query @ query) / self.longest
        depth = self._longest_match(strings)
        while True:
            low = strings >> np.uint64(BITS - depth) << np.uint64(BITS - depth)
            high = low + np.uint64(1 << (BITS - depth))
            rows = [
                self.order[np.searchsorted(self.sorted[:, t], low[t]) : np.searchsorted(self.sorted[:, t], high[t]), t]
                for t in range(self.trees)
            ]
            met = np.zeros(len(far), dtype=bool)
            met[np.concatenate(rows)] = True
            new = np.flatnonzero(met & np.isinf(far))
            far[new] = np.sqrt(((self.vectors[new] - query) ** 2).sum(axis=1))
            found = np.flatnonzero(np.isfinite(far))
            if depth == 0 or len(found) == len(far):
                break
            if len(found) >= count:
                worst = np.partition(far[found], count - 1)[count - 1]
                same_side = 1 - self._widest_angle(length, worst / self.longest) / math.pi
                if (1 - same_side**depth) ** self.trees <= missed:
                    break
            depth -= 1
        return found, far[found]

    def _widest_angle(self, length: float, distance: float) -> float:
        """Largest angle between a lifted query and any lifted vector within ``distance``, all scaled.

        Such vectors are at most ``distance`` shorter or longer than the query.
        The shortest and the longest of them differ most in the added coordinate.
        """
        first = min(int(np.searchsorted(self.lengths, length - distance)), len(self.lengths) - 1)
        last = max(int(np.searchsorted(self.lengths, length + distance, "right")) - 1, 0)
        own, *ends = (math.sqrt(max(0.0, 1 - x * x)) for x in (length, self.lengths[first], self.lengths[last]))
        apart = math.hypot(distance, max(abs(own - x) for x in ends))
        return 2 * math.asin(min(1.0, apart / 2))

    def _longest_match(self, strings: np.ndarray) -> int:
        longest = 0
        for t in range(self.trees):
            at = int(np.searchsorted(self.sorted[:, t], strings[t]))
            for neighbour in self.sorted[max(0, at - 1) : at + 1, t]:
                longest = max(longest, BITS - int(neighbour ^ strings[t]).bit_length())
        return longest


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, count: int = 10, trees: int = 96, missed: float = 0.05, seed: int = 1
) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``count`` nearest of ``vectors`` for each of ``queries`` (vec_id, embedding).

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller vec_id, and a row is no neighbour of a query with its own vec_id.
    Vectors that are null, empty, zero, or hold a null or non-finite number
    take no part.  Vectors are only compared with others of the same length.
    Without vectors or queries the result is empty.
    """
    numbers = F.col("embedding").cast("array<double>")
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = vectors.select("vec_id", numbers.alias("v")).where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & sound)
    asked = queries.select("vec_id", numbers.alias("v")).where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & sound)
    blocks = math.ceil(vectors.count() / ROWS_PER_BLOCK) or 1
    query_blocks = math.ceil(queries.count() / QUERIES_PER_BLOCK) or 1

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    keys = ["width", "block", "query_block"]
    own = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    left = rows.select("vec_id", "v", F.size("v").alias("width"), own(blocks).alias("block"), every(query_blocks).alias("query_block"))
    right = asked.select("vec_id", "v", F.size("v").alias("width"), every(blocks).alias("block"), own(query_blocks).alias("query_block"))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            rows = rows.sort_values("vec_id", ignore_index=True)
            ids, matrix, wanted = rows["vec_id"].to_numpy(), np.stack(rows["v"]), np.stack(asked["v"])
            longest = float(np.sqrt(max((matrix**2).sum(axis=1).max(), (wanted**2).sum(axis=1).max())))
            forest = PrefixForest(matrix, longest, trees, seed)
            for query_id, query, strings in zip(asked["vec_id"], wanted, forest.hash(wanted)):
                repeats = int(np.searchsorted(ids, query_id, "right") - np.searchsorted(ids, query_id))
                near, far = forest.nearest(query, strings, count + repeats, missed)
                other = ids[near] != query_id
                near, far = near[other], far[other]
                best = np.lexsort((ids[near], far))[:count]
                found += zip([query_id] * len(best), ids[near[best]], far[best])
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    parts = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return parts.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
