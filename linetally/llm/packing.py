"""Packing documents into fixed-size training sequences with little padding.

Every document is cut into full sequences and one shorter rest. How the rests
share sequences is decided on the histogram of their lengths alone, which has at
most ``capacity`` rows however large the corpus is: lengths are placed from the
longest to the shortest, each into the emptiest pattern that still has room
(shortest-pack-first). The patterns then meet the pieces again by rank: the
``r``-th piece of a length takes the ``r``-th free place for that length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.bpe import EncodedSlice, PairMerges, load_merges
from linetally.llm.textarrays import text_slices
from linetally.session import materialize

PIECES = "start long, length long, ids binary, doc_tokens long"


def token_pieces(rows: DataFrame, merges: PairMerges, capacity: int, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every text as pieces of at most ``capacity`` token ids: ``(<id_column>, start, length, ids, doc_tokens)``.

    ``ids`` holds the piece's ids as little-endian unsigned 32-bit numbers. Each
    text ends with ``end_id``, so an empty or null text is one piece of one id.
    """
    id_type = rows.schema[id_column].dataType
    fields = [pa.field(*f) for f in (("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()))]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                ids, first = EncodedSlice(merges, part.column("text")).ids()
                texts, starts, pieces, sizes = [], [], [], []
                for i in range(part.num_rows):
                    own = np.append(ids[first[i] : first[i + 1]], end_id).astype("<u4")
                    for start in range(0, len(own), capacity):
                        texts.append(i)
                        starts.append(start)
                        pieces.append(own[start : start + capacity].tobytes())
                        sizes.append(len(own))
                columns = [starts, [len(p) // 4 for p in pieces], pieces, sizes]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(texts, pa.int64())), *(pa.array(c, f.type) for c, f in zip(columns, fields, strict=True))],
                    names=["id", *(f.name for f in fields)],
                )

    cut_rows = rows.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return cut_rows.mapInArrow(cut, f"id {id_type.simpleString()}, {PIECES}").withColumnRenamed("id", id_column)


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """``(count, lengths)`` of every packing pattern: how many sequences hold pieces of exactly these lengths.

    Lengths are placed longest first, each into the emptiest pattern with room
    for it; a pattern of which only some sequences get the piece is split in two.
    """
    by_room: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, patterns in by_room.items() if patterns and r >= length), default=0)
            if not room:
                room = capacity
                by_room[room].append((-(-left // (capacity // length)), []))
            count, lengths = by_room[room].pop()
            taken = min(count, left)
            if taken < count:
                by_room[room].append((count - taken, lengths))
            by_room[room - length].append((taken, [*lengths, length]))
            left -= taken
    return [pattern for patterns in by_room.values() for pattern in patterns]


class Places:
    """For each length, the places that the patterns hold for it, in rank order."""

    def __init__(self, patterns: list[tuple[int, list[int]]]):
        used: dict[int, int] = defaultdict(int)
        rows, sequence = [], 0
        for count, lengths in patterns:
            offset = 0
            for length in lengths:
                rows.append((length, used[length], sequence, offset))
                used[length] += count
                offset += length
            sequence += count
        table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
        self.keys, self.ranks, self.sequences, self.offsets = self.key(table[:, 0], table[:, 1]), table[:, 1], table[:, 2], table[:, 3]

    @staticmethod
    def key(lengths: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        return lengths * (1 << 40) + ranks

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(sequence, offset)`` of the piece with this rank among all pieces of its length."""
        at = np.searchsorted(self.keys, self.key(lengths, ranks), side="right") - 1
        return self.sequences[at] + ranks - self.ranks[at], self.offsets[at]


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each row's ``length`` tokens lie.

    ``length`` lies between 1 and ``capacity``. Sequences are numbered from 0 and
    filled without gaps. Other columns pass through; those with one of the two new
    names are replaced. An empty input gives no rows.
    """
    saved = materialize(pieces.drop("sequence_id", "offset"))
    names = {f"c{i}": c for i, c in enumerate(saved.columns)}
    plain = saved.toDF(*names)
    length = next(short for short, c in names.items() if c == "length")
    ranked = plain.mapInArrow(_rank_within_task(length), _ddl(plain, "part int, size long, local long"))
    # The saved rows keep their tasks, so a rank is the task's own count plus what earlier tasks hold.
    per_task = ranked.groupBy("part", "size").count()
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = materialize(per_task.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0))))
    histogram = {row["size"]: row["n"] for row in before.groupBy("size").agg(F.sum("count").alias("n")).collect()}
    places = Places(packing_patterns(histogram, capacity))
    ranks = ranked.join(before.drop("count"), ["part", "size"]).select(*names, "size", (F.col("local") + F.col("before")).alias("rank"))

    @F.arrow_udf("sequence_id long, offset long")
    def place(sizes: pa.Array, ranks: pa.Array) -> pa.Array:
        found = places.find(sizes.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in found], names=["sequence_id", "offset"])

    placed = ranks.withColumn("place", place("size", "rank"))
    return placed.select(*[F.col(short).alias(c) for short, c in names.items()], "place.sequence_id", "place.offset")


def _ddl(rows: DataFrame, added: str) -> str:
    return ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema), added])


def _rank_within_task(length: str):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(0, dtype=np.int64)
        for batch in batches:
            sizes = batch.column(length).to_numpy(zero_copy_only=False).astype(np.int64)
            counts = np.bincount(sizes, minlength=len(seen))
            seen = np.pad(seen, (0, len(counts) - len(seen)))
            order = np.argsort(sizes, kind="stable")
            first = np.cumsum(counts) - counts
            local = np.empty(len(sizes), dtype=np.int64)
            local[order] = np.arange(len(sizes)) - first[sizes[order]] + seen[sizes[order]]
            seen = seen + counts
            added = [pa.array(np.full(len(sizes), part), pa.int32()), pa.array(sizes), pa.array(local)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "part", "size", "local"])

    return rank


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """All documents packed into sequences of at most ``capacity`` tokens of the byte-level vocabulary.

    One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``. ``start`` counts the document's ids before the piece,
    ``doc_tokens`` all its ids with the closing one, and ``ids_crc32`` is the
    checksum of the piece's ids as little-endian unsigned 32-bit numbers.
    """
    merges = load_merges(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = token_pieces(spark.read.parquet(f"{folder}/documents.parquet"), merges, capacity, end_id)
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), capacity)
