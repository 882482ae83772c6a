"""The operators applied to the document and vector tables of a folder, each over its whole table.

Every function takes (spark, folder) and returns a DataFrame.  Tokenizer files
are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.llm import (
    language,
    licences,
    mixing,
    personal_data,
    prefix_forest,
    quality,
    repeated_lines,
    sentencepiece_fst,
    simhash,
    spot_signatures,
    token_files,
    word_runs,
)
from cartflow.llm.storage import new_folder, read_table


def _fold(folds: int) -> Column:
    """Which of ``folds`` equal parts of the documents a doc_id belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of them: doc_id, held_out, score, predicted."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    trees = quality.learn_quality(documents.where(~held_out), read_table(spark, folder, "labels"))
    return quality.with_quality(documents, trees).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document so that sources meet their target weights."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"))
    taken = F.col("size") * F.col("copies")
    return mix.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "copies", "source")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, written to binary files and summed up from them."""
    tokenizer = _tokenizer_file("word_bpe_49k.json").read_text(encoding="utf-8")
    documents = read_table(spark, folder, "documents")
    files = token_files.write_token_files(documents, new_folder(spark, "token-ids"), tokenizer, end_id=2)
    return token_files.read_token_files(files)


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text decoded from them: doc_id, n_tokens, ids, decoded."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = sentencepiece_fst.encode_documents(documents, _tokenizer_file("piece_bpe_32k.model").read_bytes())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from four fifths of them: doc_id, held_out, lang_pred, score."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = language.learn_languages(documents.where(~held_out))
    return language.with_language(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to: doc_id, fingerprint, component_id."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, max_distance=3)
    return groups.select("doc_id", simhash.as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the base spans, and all spans as text."""
    found = personal_data.with_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    counts = [personal_data.count_of(F.col("base_spans"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    digest = F.sha2(personal_data.as_text(F.col("base_spans")).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), personal_data.as_text(F.col("spans")).alias("spans"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding: query_id, rank, vec_id, score."""
    vectors = read_table(spark, folder, "embeddings")
    return prefix_forest.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), count=10)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes: doc_id, licences, licence_sentences."""
    return licences.with_licences(read_table(spark, folder, "documents").select("doc_id", "text"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and how alike it is to an edited text of it and to the next document."""
    return spot_signatures.compare_with_next(read_table(spark, folder, "documents"))


def repeated_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that go because other documents have them: doc_id, n_lines, n_dropped, kept_sha256."""
    kept = repeated_lines.without_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def word_run_digests(documents: DataFrame) -> DataFrame:
    """Repeated stretches of words in ``documents`` (doc_id, text): their number, the one with most periods, and digests.

    The digests cover every run as a ``start,length,period`` line, and the text with one period of each run.
    """
    found = word_runs.with_word_runs(documents.select("doc_id", "text"))

    def more_periods_first(a: Column, b: Column) -> Column:
        longer = b["length"] * a["period"] - a["length"] * b["period"]
        order = F.when(longer != 0, longer).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.signum(order).cast("int")

    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    found = found.withColumn("best", F.get(F.array_sort("runs", more_periods_first), F.lit(0)))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
