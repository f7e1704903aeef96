"""Compress vectors to a few bytes each: every part of a vector becomes the number of its nearest codebook entry.

Components are turned into whole numbers, so codebooks, codes and errors are
exact and do not depend on how Spark deals out the rows. Vectors are cut into
equal parts, and each part position learns a codebook of its own by repeated
assignment and averaging over all rows.

Learning works on the distinct parts with their number of occurrences, stored
once in lexicographic order. That is the depth-first order of the trie that
their components form: parts with equal first components stand together. The
distances of a part to all entries are sums over its components, so parts below
the same node share the sum down to that node. A task walks its stretch of the
trie in runs of consecutive leaves and adds up each node once. Only sums per
entry leave the tasks, and only the codebooks pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.vectors import is_finite_vector, matrix, whole_numbers
from linetally.session import materialize

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
# Sums of squared differences stay exact below this size of a component.
COMPONENT_LIMIT = 1 << 26


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(entry, distance)`` of the nearest entry for each of the lexicographically sorted ``parts``.

    ``distances`` holds one row per trie node of the current depth: its parent's
    row plus the squared difference of one more component. Ties go to the lower entry.
    """
    node, distances = np.zeros(len(parts), dtype=np.int64), np.zeros((1, len(entries)), dtype=np.int64)
    starts = np.zeros(len(parts), dtype=bool)
    starts[:1] = True
    for depth in range(parts.shape[1]):
        starts[1:] |= parts[1:, depth] != parts[:-1, depth]
        first = np.flatnonzero(starts)
        distances = distances[node[first]] + (parts[first, depth, None] - entries[:, depth]) ** 2
        node = np.cumsum(starts) - 1
    best = distances.argmin(axis=1)
    return best[node], distances[np.arange(len(best)), best][node]


def _whole_vectors(rows: DataFrame, vector_column: str, scale: int) -> DataFrame:
    kept = rows.where(is_finite_vector(F.col(vector_column)))
    return kept.withColumn(vector_column, whole_numbers(F.col(vector_column), scale, COMPONENT_LIMIT))


def _entry_sums(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Assigns distinct parts to their nearest entries and adds up components and occurrences per entry."""
    positions, entries, size = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((positions, entries, size + 1), dtype=np.int64)
        for batch in batches:
            position, copies = (batch.column(c).to_numpy() for c in ("position", "copies"))
            parts = matrix(batch.column("part"), size, np.int64)
            for p in np.unique(position):
                here = position == p
                entry, _ = nearest_entries(parts[here], codebooks[p])
                counted = np.column_stack([parts[here], np.ones(len(entry), dtype=np.int64)]) * copies[here, None]
                np.add.at(sums[p], entry, counted)
        p, e, d = np.nonzero(sums)
        yield pa.record_batch({"position": pa.array(p, pa.int32()), "entry": pa.array(e, pa.int32()), "dimension": pa.array(d, pa.int32()), "total": sums[p, e, d]})

    return add_up


def learn_codebooks(
    rows: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> np.ndarray:
    """Codebooks as whole numbers, shaped ``(parts, entries, components per part)``.

    They start as the parts of the ``entries`` smallest ids (a null id comes last)
    and follow the floor of the mean of their parts for ``rounds`` rounds; an entry
    that is nearest to nothing stays. Vectors that are null or hold nulls or
    non-finite numbers are left out. Where widths differ or can't be cut evenly,
    vectors are filled up with zeros. Repeated rows count as often as they occur.
    With fewer vectors than entries the codebooks are smaller; an empty table
    gives empty ones.
    """
    vectors = _whole_vectors(rows.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")), "vector", scale)
    size = -(-max(vectors.agg(F.max(F.size("vector"))).first()[0] or 0, 1) // parts)
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    codebooks = matrix(first.column(0), parts * size, np.int64).reshape(-1, parts, size).transpose(1, 0, 2).copy()
    if not first.num_rows:
        return codebooks

    filled = F.concat("vector", F.array_repeat(F.lit(0), F.lit(parts * size) - F.size("vector")))
    cut = F.array(*[F.slice(filled, p * size + 1, size) for p in range(parts)])
    distinct = vectors.select(F.posexplode(cut).alias("position", "part")).groupBy("position", "part").agg(F.count("*").alias("copies"))
    trie = materialize(distinct.repartitionByRange("position", "part").sortWithinPartitions("position", "part"))
    for _ in range(rounds):
        sums = trie.mapInArrow(_entry_sums(codebooks), "position int, entry int, dimension int, total long")
        totals = np.zeros((parts, codebooks.shape[1], size + 1), dtype=np.int64)
        for position, entry, dimension, total in sums.groupBy("position", "entry", "dimension").agg(F.sum("total")).collect():
            totals[position, entry, dimension] = total
        count = totals[:, :, size:]
        codebooks = np.where(count > 0, totals[:, :, :size] // np.maximum(count, 1), codebooks)
    return codebooks


def encode_vectors(rows: DataFrame, codebooks: np.ndarray, vector_column: str = "embedding", keep: tuple[str, ...] = ("vec_id",), scale: int = SCALE) -> DataFrame:
    """``(*keep, code, error)``: one byte per part, and the squared distances to the entries added up.

    Rows whose vector is null or holds nulls or non-finite numbers are left out;
    every other row gives one row, whatever its id or other columns hold.
    """
    vectors = _whole_vectors(rows.select(*keep, F.col(vector_column).alias("_vector")), "_vector", scale)
    coded = vectors.select(*keep, F.arrow_udf(_encoder(codebooks), "struct<code: binary, error: long>")("_vector").alias("_coded"))
    return coded.select(*keep, F.col("_coded.code").alias("code"), F.col("_coded.error").alias("error"))


def _encoder(codebooks: np.ndarray) -> Callable[[pa.Array], pa.Array]:
    parts, _, size = codebooks.shape

    def encode(vectors: pa.Array) -> pa.Array:
        rows = matrix(vectors, parts * size, np.int64)
        codes, errors = np.zeros((len(rows), parts), dtype=np.uint8), np.zeros(len(rows), dtype=np.int64)
        for p in range(parts if len(rows) else 0):
            part = rows[:, p * size : (p + 1) * size]
            order = np.lexsort(part.T[::-1])
            codes[order, p], distances = nearest_entries(part[order], codebooks[p])
            errors[order] += distances
        packed = pa.Array.from_buffers(pa.binary(parts), len(rows), [None, pa.py_buffer(codes.tobytes())])
        return pa.StructArray.from_arrays([packed.cast(pa.binary()), pa.array(errors)], ["code", "error"])

    encode.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    return encode


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The compressed form of every embedding, with its error and that of its label.

    One row per finite vector: ``vec_id, code`` (two hex digits per part),
    ``error, label_error`` (over all rows of the label, nulls together) and
    ``codebooks_sha256``, which tells codebooks apart.
    """
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    codebooks = learn_codebooks(rows)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = materialize(encode_vectors(rows, codebooks, keep=("vec_id", "label")))
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
