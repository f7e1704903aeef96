"""Token counts of whole texts.

Most pre-tokens of ordinary text are vocabulary strings that encode to a single
id. Which ones do is proved once per vocabulary, when its merges are loaded:
each string is encoded alone, and only those that end as one id count as whole.
Counting then looks pre-tokens up in that set and merges only the rest.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.bpe import EncodedSlice, PairMerges, load_merges
from linetally.llm.textarrays import text_pieces, text_slices

PIECE_BYTES = 1_000_000


def token_count(text: Column | str, merges: PairMerges) -> Column:
    """The number of tokens of a whole text as a long, without added special tokens; null counts as empty.

    A very long text is counted piece by piece, cut where no token can cross, so
    that it takes little more memory than itself.
    """

    def count(texts: pa.Array) -> pa.Array:
        pieces, owner = text_pieces(texts, PIECE_BYTES)
        batch = pa.RecordBatch.from_arrays([pieces], ["text"])
        total = np.zeros(len(texts), dtype=np.int64)
        np.add.at(total, owner, np.concatenate([np.zeros(0, dtype=np.int64), *(EncodedSlice(merges, part.column(0)).counts() for part in text_slices(batch))]))
        return pa.array(total, pa.int64())

    return F.arrow_udf(count, "long")(text)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """The size of every document in bytes and in tokens of the byte-level vocabulary, and whether it exceeds ``limit``.

    One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.
    """
    merges = load_merges(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted = documents.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count("text", merges).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
