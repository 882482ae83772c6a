"""Document fingerprints from spot signatures, and their likeness.

A signature is a very common word (an anchor) with the next three words that
are not common.  Running text is full of anchors.  Menus and lists have few, so there
words far from any anchor serve as anchors too, and every part of a text has
signatures that do not depend on its other parts.  A fingerprint is that set
in hexadecimal digits: eight for each signature, in order.  Likeness is the
Jaccard similarity of two sets.  Sets whose lengths differ too much cannot be
alike, so they are not compared.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The commonest words of English, French, German and Spanish.
ANCHORS = frozenset(
    "the of and to in is that it was for on are with as be at by this a "
    "le la les de des et en un une du que est pour dans qui sur au "
    "der die das und den von zu mit sich ist ein eine dem nicht "
    "el los las y del se por con para su al lo como".split()
)
CHAIN = 3
# A word with no anchor among so many words before and after it is an anchor itself.
FAR = 5
WORDS = re.compile(r"\w+")
DIGITS = 8


def signatures(text: str | None) -> np.ndarray:
    """Sorted different signatures of a whole text, as unsigned 32-bit hashes.

    Words more than ``FAR`` words away from the next common word on either
    side are anchors as well.  In a text whose anchors have no word after
    them every word is an anchor; null, empty and wordless texts have no
    signature.
    """
    words = WORDS.findall((text or "").lower())
    content: list[str] = []
    spots: list[tuple[str, int]] = []
    start = 0  # where in ``content`` the words begin that are far from the last anchor
    for word in words:
        if word in ANCHORS:
            spots += [(content[i], i + 1) for i in range(start, len(content) - FAR)]
            spots.append((word, len(content)))
            start = len(content) + FAR
        else:
            content.append(word)
    spots += [(content[i], i + 1) for i in range(start, len(content))]
    spots = [s for s in spots if s[1] < len(content)]
    if not spots:
        content, spots = words + [""], [(word, i + 1) for i, word in enumerate(words)]
    found = {xxhash.xxh32_intdigest(" ".join([a, *content[i : i + CHAIN]]).encode("utf-8", "replace")) for a, i in spots}
    return np.array(sorted(found), dtype=">u4")


def likeness(left: np.ndarray, right: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard similarity; 0 without a comparison if the lengths already keep it below ``at_least``.  Empty sets are alike."""
    small, large = sorted((len(left), len(right)))
    if large == 0:
        return 1.0
    if small == 0 or small / large < at_least:
        return 0.0
    common = len(np.intersect1d(left, right, assume_unique=True))
    return common / (small + large - common)


def _with_previous(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text) in sorted runs, each led by the document before its first one.

    ``_lead`` marks those leading copies; the run of the smallest doc_id is led by the largest.
    Only doc_ids are read to place the borders of the runs, four runs for each shuffle partition.
    """
    runs = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = documents.select("doc_id").where("doc_id IS NOT NULL")
    shares = [i / runs for i in range(1, runs)]
    borders = sorted(set(ids.agg(F.percentile_approx("doc_id", shares, 100 * runs)).first()[0] or []))
    run = F.size(F.filter(F.array(*map(F.lit, borders)), lambda b: b < F.col("doc_id"))) if borders else F.lit(0)
    last = sorted(ids.groupBy(run.alias("run")).agg(F.max("doc_id").alias("last")).collect())
    following = {row["last"]: last[(i + 1) % len(last)]["run"] for i, row in enumerate(last)}
    placed = documents.where("doc_id IS NOT NULL").withColumn("_run", run).withColumn("_lead", F.lit(False))
    if following:
        next_run = F.create_map(*[F.lit(x) for pair in following.items() for x in pair])
        leads = documents.where(F.col("doc_id").isin(list(following)))
        leads = leads.withColumn("_run", next_run[F.col("doc_id")]).withColumn("_lead", F.lit(True))
        placed = placed.unionByName(leads)
    return placed.repartition("_run").sortWithinPartitions("_run", F.desc("_lead"), "doc_id")


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprint every document of ``documents`` (doc_id, text), an edited text of it, and compare them.

    The next document is the one before it by doc_id; the one after the
    smallest is the largest.  In the edited text the second half of the
    characters (rounded down) is replaced by as many from the start of the
    next document.  Null texts count as empty; rows with a null doc_id are
    left out.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_text, next_set = "", signatures("")
        for batch in batches:
            rows = []
            for doc_id, text, lead in zip(batch["doc_id"], batch["text"], batch["_lead"]):
                text = text or ""
                own = signatures(text)
                if not lead:
                    half = len(text) // 2
                    edited = text[: len(text) - half] + next_text[:half]
                    other = signatures(edited)
                    digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
                    prints = (own.tobytes().hex(), other.tobytes().hex())
                    rows.append((doc_id, len(text), digest, *prints, likeness(own, other), likeness(own, next_set)))
                next_text, next_set = text, own
            yield pd.DataFrame(rows, columns=names)

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double"
    )
    names = [part.split()[0] for part in schema.split(",")]
    return _with_previous(documents.select(F.col("doc_id").cast("long"), "text")).select("doc_id", "text", "_lead").mapInPandas(compare, schema)


def similar_fingerprints(fingerprints: DataFrame, at_least: float = 0.8) -> DataFrame:
    """(a, b, likeness) for different ``fingerprints`` (fingerprint) that are alike to ``at_least`` or more.

    Equal fingerprints are one, and empty ones are left out.  Sets are
    partitioned by length, so that alike sets are in the same or in
    neighbouring partitions, and only sets that share one of their first
    signatures (so many that alike sets must share one) are compared.
    """
    sets = fingerprints.select("fingerprint").distinct().where(F.length("fingerprint") > 0)
    size = (F.length("fingerprint") / DIGITS).cast("int")
    first = size - F.ceil(size * at_least - 1e-9) + 1
    spots = F.transform(F.sequence(F.lit(0), first - 1), lambda i: F.substring(F.col("fingerprint"), (i * DIGITS + 1).cast("int"), F.lit(DIGITS)))
    part = F.floor(F.log(size.cast("double")) / -math.log(at_least)) if at_least < 1 else size
    cut = sets.select("fingerprint", size.alias("n"), part.alias("part"), F.explode(spots).alias("spot"))
    left = cut.select(F.col("fingerprint").alias("a"), F.col("n").alias("n_a"), F.explode(F.array(F.col("part"), F.col("part") + 1)).alias("part"), "spot")
    right = cut.select(F.col("fingerprint").alias("b"), F.col("n").alias("n_b"), "part", "spot")
    fits = F.expr("n_a < n_b OR (n_a = n_b AND a < b)") & (F.col("n_a") >= F.col("n_b") * at_least - 1e-9)
    pairs = left.join(right, ["part", "spot"]).where(fits).select("a", "b").distinct()

    @F.pandas_udf("double")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        read = lambda x: np.frombuffer(bytes.fromhex(x), dtype=">u4")
        return pd.Series([likeness(read(x), read(y), at_least) for x, y in zip(a, b)], dtype=float)

    return pairs.withColumn("likeness", alike("a", "b")).where(F.col("likeness") >= at_least)
