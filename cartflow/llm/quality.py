"""Document quality from statistics of the text, scored by gradient-boosted trees."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.boosting import Trees, fit
from cartflow.llm.storage import hash63, hash_limit

# Kinds of UTF-8 bytes whose shares are statistics.
BYTE_KINDS = {
    "upper": list(range(65, 91)),
    "lower": list(range(97, 123)),
    "digit": list(range(48, 58)),
    "sentence": list(b".,;:'\"-()"),
    "other_symbol": list(b"!?#$%&*+/<=>@[\\]^_`{|}~"),
    "line_end": [10],
    "space": [9, 11, 12, 13, 32],
    "control": [*range(9), *range(14, 32), 127],
}
STATISTICS = 9 + len(BYTE_KINDS)


def text_statistics(text: str | None) -> list[float]:
    """Length, shares of kinds of characters, and measures of repetition of a whole text; null counts as empty."""
    text = text or ""
    octets = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8), minlength=256)
    size = max(1, int(octets.sum()))
    words = text.split()
    n = max(1, len(words))
    lines = [x for x in text.split("\n") if x.strip()]
    most = max(Counter(words).values(), default=0)
    return [
        float(np.log1p(len(text))),
        float(np.log1p(len(words))),
        sum(map(len, words)) / n,
        max(map(len, words), default=0),
        len(set(words)) / n,
        most / n,
        len(set(zip(words, words[1:]))) / n,
        len(set(lines)) / max(1, len(lines)),
        n / max(1, len(lines)),
        *(float(octets[kind].sum()) / size for kind in BYTE_KINDS.values()),
    ]


def learn_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> Trees:
    """Fit the trees to ``labels`` (doc_id, quality) of ``documents`` (doc_id, text).

    About ``sample_rows`` labelled documents are read, or all if there are fewer: those
    whose ids have the smallest hashes, taken whole.  Labels other than 0 and 1 are left out.
    """
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
    chosen = known.where(hash63("doc_id") <= hash_limit(sample_rows, known.count()))

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts])

    # The sample is bounded, so it is the small side whatever the size of the tables.
    joined = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = joined.select("doc_id", "quality", statistics("text").alias("s")).toPandas().sort_values("doc_id")
    matrix = np.array(rows.s.tolist(), dtype=float).reshape(len(rows), STATISTICS)
    return fit(matrix, rows.quality.to_numpy(dtype=float))


def with_quality(documents: DataFrame, trees: Trees, name: str = "score") -> DataFrame:
    """Add column ``name``: the probability that a whole text is of quality 1, null and empty texts included."""
    shared = documents.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        matrix = np.array([text_statistics(t) for t in texts], dtype=float).reshape(len(texts), STATISTICS)
        return pd.Series(shared.value.probability(matrix))

    return documents.withColumn(name, scored("text"))
