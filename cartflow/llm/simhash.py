"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; a bit is set when it is set in more than half of
the hashes of the document's word shingles.  Documents whose fingerprints
differ in a few bits are linked, and linked documents form groups.

Search for close fingerprints (multi-index hashing): the 64 bits are cut into
so many segments that two close fingerprints differ in at most one bit in at
least one segment.  Each fingerprint looks up its segment values, and all
values one bit away, in a table of everyone's segments; the matches are then
verified on all 64 bits.  Equal fingerprints are one entry of that table,
whatever the number of copies.

Groups of many thousand near copies would give a link for nearly every pair.
So fingerprints one bit apart are joined into clusters first (at most 64 links
each, found on the whole fingerprint as the key), and the wider search only
reports links between different clusters.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.llm.components import connected_components
from cartflow.llm.storage import stored

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """64-bit fingerprint of a text, as an unsigned number.

    A-Z are lower-cased; words end at ASCII white space.  A text with fewer
    words than a shingle is one shingle; a text without words, or null, gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    set_bits, total = np.zeros(BITS, dtype=np.int64), 0
    while hashes := [xxhash.xxh64_intdigest(s, HASH_SEED) for s in islice(shingles, SHINGLES_AT_ONCE)]:
        octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint as a signed long holding the same 64 bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return of(text)


def as_hex(bits: Column) -> Column:
    return F.lower(F.lpad(F.hex(bits), BITS // 4, "0"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over links of
    at most ``max_distance`` differing bits, the document's own included.
    Texts without words have fingerprint 0 and are linked like any other.
    Rows with a null doc_id get a component only through others; repeated
    rows stay repeated.  Other columns are ignored.
    """
    prints = stored(documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL"))
    clusters = connected_components(_one_bit_links(distinct)) if max_distance else None
    if clusters is None:
        nodes = distinct.withColumn("cluster", F.col("node"))
    else:
        nodes = stored(
            distinct.join(clusters, "node", "left").select(
                "fingerprint", F.coalesce("component", "node").alias("cluster")
            )
        )
    groups = connected_components(_links_between_clusters(nodes, max_distance))
    labelled = nodes.join(groups, F.col("cluster") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "cluster").alias("component_id")
    )
    return prints.join(labelled, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def _one_bit_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) between fingerprints that differ in one bit, looked up from the one in which it is clear."""
    flips = F.expr(f"transform(sequence(0, {BITS - 1}), i -> shiftleft(1L, i))")
    probes = distinct.select(
        F.col("node").alias("a"), F.col("fingerprint").alias("_from"), F.explode(flips).alias("_bit")
    ).where("_from & _bit = 0")
    return probes.select("a", F.expr("_from | _bit").alias("fingerprint")).join(
        distinct.withColumnRenamed("node", "b"), "fingerprint"
    ).select("a", "b")


def _links_between_clusters(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Distinct links (a, b) between clusters holding fingerprints at most ``max_distance`` bits apart."""
    segments = max_distance // 2 + 1
    edges = [round(BITS * i / segments) for i in range(segments + 1)]
    masks = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:])]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("segment"), F.lit(m).cast("long").alias("mask")) for i, m in enumerate(signed)])
    cut = nodes.select("fingerprint", "cluster", F.explode(keys).alias("k")).select(
        "fingerprint", "cluster", "k.segment", "k.mask", F.expr("fingerprint & k.mask").alias("value")
    )
    table = cut.select("segment", "value", F.col("fingerprint").alias("_found"), F.col("cluster").alias("b"))
    # The segment's own value, and every value with one more bit set: of two fingerprints that
    # differ in one bit of a segment, the one with the clear bit finds the other.
    ball = F.expr(
        f"concat(array(0L), filter(transform(sequence(0, {BITS - 1}), i -> shiftleft(1L, i)),"
        " bit -> mask & bit <> 0 AND value & bit = 0))"
    )
    probes = cut.select("segment", "value", "fingerprint", F.col("cluster").alias("a"), F.explode(ball).alias("flip"))
    probes = probes.withColumn("value", F.expr("value | flip"))
    close = (
        F.expr("a <> b")
        & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("_found"))) <= max_distance)
        & F.expr("flip <> 0 OR fingerprint < _found")
    )
    joined = probes.alias("p").join(
        table.alias("t"), (F.col("p.segment") == F.col("t.segment")) & (F.col("p.value") == F.col("t.value")) & close
    )
    return joined.select("a", "b")
