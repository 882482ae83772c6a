"""Language identification with known words first and shorter and shorter letter groups for the rest.

The model holds, for each language, the log frequencies of its commonest
words and of letter groups of one to four letters.  A word that any language
knows is scored by its own frequencies; an unseen word by its known groups of
four letters, or else of three, two or one.  A text goes to the language with
the highest sum over all its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.storage import hash63, hash_limit

UNDETERMINED = "und"
LONGEST_GROUP = 4
WORDS = re.compile(r"[^\W\d_]+")
# Scores remembered in one Python worker; beyond this they are computed anew.
REMEMBERED_WORDS = 200_000
# Longer runs of letters are split up, so that a text without spaces stays cheap.
LONGEST_WORD = 64


@dataclass
class LanguageModel:
    """``tables[0]`` has words, ``tables[n]`` groups of n letters: each entry has a log frequency per language."""

    languages: list[str]
    tables: list[dict[str, np.ndarray]]

    def word_scores(self, word: str) -> np.ndarray:
        known = self.tables[0].get(word)
        if known is not None:
            return known
        marked = f"<{word}>"
        for n in range(LONGEST_GROUP, 0, -1):
            table = self.tables[n]
            groups = [table[g] for i in range(len(marked) - n + 1) if (g := marked[i : i + n]) in table]
            if groups:
                return np.mean(groups, axis=0, dtype=np.float32)
        return np.zeros(len(self.languages), dtype=np.float32)


class _Remembered(dict):
    """Word scores as bytes, computed when first asked for."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        scores = self[word] = self.model.word_scores(word).tobytes()
        return scores


def predict(text: str | None, model: LanguageModel, remembered: dict[str, bytes]) -> tuple[str, float]:
    """Language and its probability; ``und`` and 0 for null, for a text without letters, or without any language."""
    # Signs such as ½ are numbers only; others, such as 二, are letters as well.
    words = [w for w in WORDS.findall((text or "").lower()) if not w.isnumeric() or any(map(str.isalpha, w))]
    if not words or not model.languages:
        return UNDETERMINED, 0.0
    if max(map(len, words)) > LONGEST_WORD:
        words = [w[i : i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
    scores = np.frombuffer(b"".join(map(remembered.__getitem__, words)), dtype=np.float32)
    totals = scores.reshape(len(words), -1).sum(axis=0, dtype=np.float64)
    best = int(totals.argmax())
    return model.languages[best], float(1 / np.exp(totals - totals[best]).sum())


def learn_languages(documents: DataFrame, documents_per_language: int = 2000, entries_per_table: int = 10_000) -> LanguageModel:
    """Learn from ``documents`` (doc_id, text, lang), leaving out rows with a null text or language.

    About ``documents_per_language`` documents of each language are read, or all
    if there are fewer: those whose ids have the smallest hashes, taken whole.
    Languages whose documents have no letters are left out.  The model keeps the
    ``entries_per_table`` commonest words, and letter groups of each length,
    of each language, so its size does not grow with the data.
    """
    labelled = documents.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    counts = dict(labelled.groupBy("lang").count().collect())
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], [{} for _ in range(LONGEST_GROUP + 1)])
    limits = F.create_map(*[F.lit(x) for k in languages for x in (k, hash_limit(documents_per_language, counts[k]))])
    sample = labelled.where(hash63("doc_id") <= limits[F.col("lang")].cast("long"))
    split = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.length(w).between(1, LONGEST_WORD))
    words = sample.select("lang", F.explode(split).alias("entry")).groupBy("lang", "entry").agg(F.count("*").alias("n"))
    marked = F.concat(F.lit("<"), "entry", F.lit(">"))
    groups = words.select("lang", "n", marked.alias("w"), F.explode(F.sequence(F.lit(1), F.lit(LONGEST_GROUP))).alias("size"))
    groups = groups.select(
        "lang", "n", "size", F.explode(F.expr("transform(sequence(1, greatest(length(w) - size + 1, 1)), i -> substr(w, i, size))")).alias("entry")
    )
    groups = groups.groupBy("lang", "size", "entry").agg(F.sum("n").alias("n"))
    everything = words.select("lang", F.lit(0).alias("size"), "entry", "n").unionByName(groups)
    by_table = Window.partitionBy("lang", "size")
    commonest = (
        everything.withColumn("total", F.sum("n").over(by_table))
        .withColumn("place", F.row_number().over(by_table.orderBy(F.desc("n"), "entry")))
        .where(F.col("place") <= entries_per_table)
    )
    return _model(commonest.select("lang", "size", "entry", "n", "total").toPandas())


def _model(entries: pd.DataFrame) -> LanguageModel:
    """Languages are those with entries.  An entry that a language lacks counts there as half an occurrence."""
    languages = sorted(entries.lang.unique())
    totals = entries.groupby(["size", "lang"]).total.first()
    tables: list[dict[str, np.ndarray]] = []
    for size in range(LONGEST_GROUP + 1):
        own = entries[entries["size"] == size]
        counts = own.pivot(index="entry", columns="lang", values="n").reindex(columns=languages).fillna(0.5)
        # A language without any group of this length must not gain by it, so it gets the largest total.
        total = np.array([totals.get((size, k), own.total.max()) for k in languages], dtype=float)
        tables.append(dict(zip(counts.index, np.log(counts.to_numpy() / total).astype(np.float32))))
    return LanguageModel(languages, tables)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), read from the whole ``text`` alone."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        remembered = _Remembered(shared.value)
        for texts in batches:
            yield pd.DataFrame([predict(t, shared.value, remembered) for t in texts], columns=["lang_pred", "score"])

    return documents.withColumn("_language", predicted("text")).select(
        *[c for c in documents.columns if c not in ("lang_pred", "score")], "_language.lang_pred", "_language.score"
    )
