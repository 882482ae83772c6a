"""Lines that many documents share, with DataFrame functions only.

Every line becomes a hash with its document and line number.  The hashes are dealt
out by range and sorted by document and line, so that one pass over each range sees
the lines of equal text together: the first document in that order keeps them, all
others lose them.  The result is a small bitmap for each document, not its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.storage import new_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"
LINES_PER_WORD = 64
# Lines that may be common enough to fill a task on their own: the sketch names any with more than one in 7,500 of all lines.
COMMON_LINES, TRACKED_LINES = 1000, 10_000
BITMAP = "array<struct<word:int,bits:bigint>>"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _text_id(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _occurrences(documents: DataFrame, min_chars: int) -> DataFrame:
    """(k1, k2, doc_id, text_id, line) of every line of ``min_chars`` or more, written once.

    The two hashes with different seeds have 128 bits together.
    """
    lines = documents.where("doc_id IS NOT NULL").select(
        "doc_id", _text_id(F.col("text")).alias("text_id"), F.posexplode(_lines(F.col("text"))).alias("line", "words")
    )
    key = F.btrim(F.translate("words", UPPER, LOWER), F.lit(BLANKS))
    long_enough = lines.select("doc_id", "text_id", "line", key.alias("key")).where(F.length("key") >= min_chars)
    folder = new_folder(documents.sparkSession, "lines")
    long_enough.select(
        F.xxhash64("key").alias("k1"), F.xxhash64(F.lit(1), "key").alias("k2"), "doc_id", "text_id", "line"
    ).write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def _repeats(lines: DataFrame, min_documents: int) -> DataFrame:
    """The occurrences that go: text in ``min_documents`` or more, and not the largest doc_id with it."""
    top = lines.agg(F.expr(f"approx_top_k(k1, {COMMON_LINES}, {TRACKED_LINES})").alias("top")).first()["top"]
    common = F.col("k1").isin([x["item"] for x in top or []])

    # Few texts with very many lines each: they are counted first, and the counts go to the lines.
    counts = lines.where(common).groupBy("k1", "k2").agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("first"))
    of_common = lines.where(common).join(F.broadcast(counts), ["k1", "k2"])

    # All other texts: equal lines lie side by side, the largest document first.
    same = Window.partitionBy("k1", "k2")
    in_order = same.orderBy(F.desc("doc_id"), "line")
    starts = F.when(F.lag("doc_id").over(in_order) == F.col("doc_id"), 0).otherwise(1)
    others = lines.where(~common).repartitionByRange("k1", "k2")
    others = others.select("*", starts.alias("starts"), F.first("doc_id").over(in_order).alias("first"))
    others = others.withColumn("documents", F.sum("starts").over(same)).drop("starts")

    gone = of_common.unionByName(others).where((F.col("documents") >= min_documents) & (F.col("doc_id") != F.col("first")))
    return gone.select("doc_id", "text_id", "line")


def line_bitmaps(documents: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """(doc_id, text_id, keep) of every document in ``documents`` (doc_id, text) that loses lines.

    Lines are compared without blanks at their ends and without regard to the case of A to Z.
    Lines of at least ``min_chars`` characters that at least ``min_documents`` documents hold stay
    only in the document with the largest doc_id.  ``keep`` lists 64 lines at a time: ``word`` is the
    line number divided by 64, a set bit stands for a line that stays, and words without a lost line are left out.

    Rows with the same doc_id count as one document; ``text_id`` tells them apart.  Rows without
    doc_id are not counted and lose nothing.
    """
    gone = _repeats(_occurrences(documents, min_chars), min_documents)
    bit = F.expr(f"shiftleft(1L, line % {LINES_PER_WORD})")
    words = gone.groupBy("doc_id", "text_id", F.expr(f"line div {LINES_PER_WORD}").cast("int").alias("word")).agg(
        F.bitwise_not(F.bit_or(bit)).alias("bits")
    )
    return words.groupBy("doc_id", "text_id").agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def kept_lines(text: Column, keep: Column) -> Column:
    """The lines of ``text`` that its bitmap keeps, in order; all of them where ``keep`` is null."""
    keep = F.coalesce(keep, F.array().cast(BITMAP))

    def with_gap(word: Column, i: Column) -> Column:
        before = F.when(i == 0, -1).otherwise(F.get(keep, i - 1)["word"])
        return F.concat(F.array_repeat(F.lit(-1).cast("long"), word["word"] - before - 1), F.array(word["bits"]))

    # One flag for each line, up to the last word of the bitmap; no flag means that the line stays.
    flags = F.flatten(F.transform(
        F.flatten(F.transform(keep, with_gap)),
        lambda bits: F.transform(F.sequence(F.lit(0), F.lit(LINES_PER_WORD - 1)), lambda i: F.getbit(bits, i)),
    ))
    flagged = F.slice(F.arrays_zip(_lines(text).alias("line"), flags.alias("stays")), 1, F.size(_lines(text)))
    stay = F.filter(flagged, lambda x: F.coalesce(x["stays"], F.lit(1)) == 1)
    return F.when(F.size(keep) == 0, _lines(text)).otherwise(F.transform(stay, lambda x: x["line"]))


def without_repeated_lines(documents: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """Replace ``text`` by the lines that stay, and add ``n_lines`` (before) and ``n_dropped``; see ``line_bitmaps``.

    A null or empty text is one empty line, which stays.
    """
    bitmaps = line_bitmaps(documents.select("doc_id", "text"), min_chars, min_documents)
    # The row travels as one column, so that none of its columns can clash with those added here.
    rows = documents.select("doc_id", _text_id(F.col("text")).alias("text_id"), F.struct(*documents.columns).alias("row"))
    joined = rows.join(bitmaps, ["doc_id", "text_id"], "left")
    counted = joined.select(
        "row", F.size(_lines(F.col("row.text"))).cast("long").alias("n_lines"), kept_lines(F.col("row.text"), F.col("keep")).alias("kept")
    )
    others = [F.col("row")[c].alias(c) for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
    return counted.select(
        *others, F.array_join("kept", "\n").alias("text"), "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped")
    )
