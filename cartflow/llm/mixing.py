"""Mixing sources to target weights by balanced sampling with the cube method.

Each source has a target number of words.  A document of a source that is to
be taken 1.4 times on average is taken once for sure and a second time with
probability 0.4.  The cube method turns these probabilities into yes or no:
it takes three undecided documents at a time and moves their probabilities
along the one direction that changes neither the expected number of documents
nor the expected number of words, until one of them is 0 or 1.

Documents of a source are dealt to blocks of a few thousand, which leave at
most two undecided each.  Those meet in new blocks, until one block is left
per source.  Its last two are decided by a final draw.  Long documents go
first in every block, so that what is left at the end is short and a source
misses its target by little.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.storage import ROW_ID, stored, with_row_ids

WORD = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3
ROWS_PER_BLOCK = 4000


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """(source, source_size, documents, target) from ``sizes`` (source, size).

    Sources in code-point order, null last, take the ``weights`` in turn and
    share the total size by them.  A target stops at three times its source's
    size and the excess goes to the others by weight: each target is the
    smaller of that stop and weight times one level, which the sources in the
    order of the level at which they stop give by running sums.  There is one
    row per source here, so the two ordered passes are short.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((place - 1) % len(weights) + 1).cast("int"))
    table = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(MOST_REPEATS)))
    table = table.withColumn("stops_at", F.col("most") / F.col("weight"))
    everyone = Window.partitionBy()
    earlier = Window.orderBy("stops_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    stopped = F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    table = table.withColumn("level", (F.sum("source_size").over(everyone) - stopped) / left)
    # Past the first source that does not stop, this only falls.
    level = F.max(F.when(F.col("level") <= F.col("stops_at"), F.col("level"))).over(everyone)
    target = F.least("most", F.col("weight") * F.coalesce(level, F.lit(0.0)))
    return table.select("source", "source_size", "documents", target.alias("target"))


def decide(sizes: np.ndarray, chances: np.ndarray, last: bool, draw: np.random.Generator) -> np.ndarray:
    """Move ``chances`` to 0 or 1, keeping their sum and the sum of chance times size.

    At most two stay undecided; if ``last``, those are decided as well,
    keeping the expected number of words as long as two are left.
    """
    chances = np.where(chances > 1 - 1e-9, 1.0, np.where(chances < 1e-9, 0.0, chances))
    held: list[tuple[int, float, float]] = []
    waiting = iter(np.flatnonzero((chances > 0) & (chances < 1)).tolist())
    while True:
        while len(held) < 3 and (i := next(waiting, None)) is not None:
            held.append((i, float(sizes[i]), float(chances[i])))
        if len(held) == 3:
            (_, a, _), (_, b, _), (_, c, _) = held
            way = (1.0, -1.0, 0.0) if a == b == c else (b - c, c - a, a - b)
        elif last and len(held) == 2:
            (_, a, _), (_, b, _) = held
            way = (1.0, -1.0) if a == b else (b, -a)
        elif last and held:
            way = (1.0,)
        else:
            break
        room = [((1 - p) / w, p / w) if w > 0 else (p / -w, (1 - p) / -w) for (_, _, p), w in zip(held, way) if w]
        up, down = min(r[0] for r in room), min(r[1] for r in room)
        step = up if draw.random() * (up + down) < down else -down
        still = []
        for (i, size, p), w in zip(held, way):
            p += step * w
            chances[i] = p = 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p
            if 0 < p < 1:
                still.append((i, size, p))
        held = still
    return chances


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), seed: int = 1) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every row of ``documents`` (doc_id, text, source).

    ``copies`` is how often the mix takes the document, 0 to 3.  The same
    rows and seed give the same result.  Null and empty texts have size 0.
    Repeated rows are mixed as documents of their own.  If ``documents`` has
    the column ``ROW_ID``, the result has it as well.
    """
    row_id = [ROW_ID] if ROW_ID in documents.columns else []
    sizes = stored(documents.select(*row_id, "doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = stored(source_targets(sizes, weights))
    times = F.least(F.lit(float(MOST_REPEATS)), F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    units = (
        sizes.alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select(*row_id, "doc_id", "d.source", "size", "source_size", "target", F.col("documents").alias("rivals"), times.alias("times"))
        .withColumn("copies", F.floor("times"))
        .withColumn("chance", F.col("times") - F.col("copies"))
        .drop("times")
    )
    most = targets.agg(F.max("documents")).first()[0] or 0
    decided, level = [], 0
    while True:
        blocks = F.ceil(F.col("rivals") / ROWS_PER_BLOCK)
        deal = F.xxhash64("doc_id", F.lit(seed + level))
        if row_id:  # rows without a doc_id would all meet in one block
            deal = F.when(F.col("doc_id").isNull(), F.xxhash64(ROW_ID, F.lit(seed + level))).otherwise(deal)
        block = F.pmod(deal, blocks)
        dealt = units.withColumn("block", block).withColumn("rivals", 2 * blocks)
        units = stored(dealt.groupBy("source", "block").applyInPandas(_decide_block(seed, level), dealt.schema).drop("block"))
        decided.append(units.where("chance IN (0, 1)"))
        most = 2 * math.ceil(most / ROWS_PER_BLOCK)
        if most <= 2:
            break
        units, level = units.where("chance NOT IN (0, 1)"), level + 1
    result = decided[0]
    for more in decided[1:]:
        result = result.unionByName(more)
    copies = (F.col("copies") + F.col("chance")).cast("int").alias("copies")
    return result.select(*row_id, "doc_id", "source", "size", "source_size", "target", copies)


def _decide_block(seed: int, level: int):
    def of(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable", ignore_index=True)
        first = rows.iloc[0]
        name = "" if pd.isna(first["source"]) else first["source"]
        draw = np.random.default_rng([seed, level, int(first["block"]), zlib.crc32(name.encode("utf-8", "replace"))])
        last = first["rivals"] <= 2
        rows["chance"] = decide(rows["size"].to_numpy(), rows["chance"].to_numpy(), last, draw)
        return rows

    return of


def mixed_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with each row as often as the mix takes it, also where doc_ids repeat or are null."""
    rows = with_row_ids(documents)
    taken = mix_sources(rows).where("copies > 0").select(ROW_ID, F.col("copies").alias("_copies"))
    repeated = rows.join(taken, ROW_ID).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return repeated.select(*documents.columns)
