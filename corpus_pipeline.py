"""From raw documents to training tokens, in five stages.

Low-quality documents go, one document of each group of near copies stays,
personal data is masked, sources are mixed to their target weights, and what is
left is encoded.  Each stage is written as Parquet to the shared folder and
read again by the next one, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.llm import mixing, personal_data, quality, sentencepiece_fst, simhash
from cartflow.llm.storage import ROW_ID, new_folder, read_table, with_row_ids


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose text is more likely of quality 0 than 1, by all labels of the folder."""
    trees = quality.learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality.with_quality(docs, trees, "_quality").where("_quality >= 0.5").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: one with the smallest doc_id, or without any if all are null."""
    rows = with_row_ids(docs)
    numbered = rows.select(F.col(ROW_ID).alias("doc_id"), "text")
    groups = simhash.near_duplicate_groups(numbered, shingle_words=3, max_distance=3)
    members = rows.select(ROW_ID, "doc_id").join(groups.select(F.col("doc_id").alias(ROW_ID), "component_id"), ROW_ID)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW_ID))[ROW_ID]
    return rows.join(members.groupBy("component_id").agg(first.alias(ROW_ID)), ROW_ID).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of each found span of personal data in its place."""
    return personal_data.masked(docs)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return sentencepiece_fst.encode_documents(docs, model).drop("decoded")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_to_target_weights),
    ("sentence_pieces", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    folder = new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
