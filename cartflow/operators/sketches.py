"""Approximate aggregates for very large logs, with bounded error.

Distinct counts use mergeable Theta sketches (``theta_sketch_agg``): each
task keeps one bounded sketch per group and sketches are merged after the
shuffle, so memory does not grow with the number of distinct values.  Until a
group holds 2^lg_nom_entries distinct values the sketch keeps every hash and
its estimate is the exact count; beyond that the relative standard error is
about 1 / sqrt(2^lg_nom_entries).  Values are fed to the sketch as 64-bit
hashes of the non-null values, because the sketch ignores empty strings.  Quantiles use ``percentile_approx``, whose
answers are values of the group with a rank error of at most ``n / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the sketch's nominal entries: exact up to 4096 distinct values, then about 1.6% error.
LG_NOM_ENTRIES = 12


def approx_distinct(c: Column | str, lg_nom_entries: int = LG_NOM_ENTRIES) -> Column:
    """Approximate distinct count of non-null values (aggregate expression); exact for small groups."""
    c = F.col(c) if isinstance(c, str) else c
    hashed = F.when(c.isNotNull(), F.xxhash64(c))
    return F.theta_sketch_estimate(F.theta_sketch_agg(hashed, lg_nom_entries))


def approx_distinct_per_group(df: DataFrame, keys: list[str], column: str, name: str) -> DataFrame:
    return df.groupBy(*keys).agg(approx_distinct(F.col(column)).alias(name))


def approx_quantiles(df: DataFrame, keys: list[str], column: str, probabilities: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group: exact count ``n`` of non-null values and approximate quantiles named by ``probabilities``."""
    c = F.col(column)
    probs = list(probabilities.values())
    agg = df.where(c.isNotNull()).groupBy(*keys).agg(
        F.count(c).alias("n"), F.percentile_approx(c, probs, accuracy).alias("_q")
    )
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(probabilities)])


def top_counts(df: DataFrame, key: str, k: int, name: str) -> DataFrame:
    """The ``k`` most frequent non-null values of ``key`` with their counts, most frequent first.

    Counting is exact: each task pre-aggregates its rows into at most one
    counter per distinct key before the shuffle, so for keys from a bounded
    domain (a catalogue) this costs no more than a heavy-hitter sketch and has
    no counting error.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return counts.orderBy(F.desc(name), F.asc(key)).limit(k)
