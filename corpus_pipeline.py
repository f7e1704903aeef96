"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, sf_dir)`` and
returns what it keeps of ``docs``, with the columns of the documents table; the
last one returns the packed pieces. ``run`` writes every stage's result as
Parquet and reads it again for the next one, so a failed run loses one stage at
most and no stage recomputes another.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm import exact_dedup, minhash, packing, substring_dedup, toxicity
from linetally.llm.bpe import load_merges
from linetally.session import work_dir

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a network trained on the labelled ones doesn't find toxic."""
    network = toxicity.train_toxicity_network(toxicity.labelled_documents(spark, sf_dir, "toxic", docs))
    return docs.where(toxicity.toxicity("text", network) < toxicity.THRESHOLD)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text, the one with the smallest id."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id."""
    dropped = minhash.near_duplicate_classes(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with passages of 13 words or more left only in the first document that has them."""
    kept = substring_dedup.remove_repeats(docs)
    changed = F.when(F.col("n_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", changed).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, placed in sequences: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``."""
    merges = load_merges(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack(packing.token_pieces(docs, merges, SEQUENCE_TOKENS, END_OF_DOCUMENT), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("substring dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table of ``sf_dir`` and returns the packed pieces."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
