"""Encoding and decoding a corpus through a table of its distinct words.

1. Texts are split into words, part of the corpus by part. A part keeps its
   texts as word numbers and lists each distinct word once, in one list per
   bucket of the word's hash.
2. A bucket's lists from all parts meet in one task, where each distinct word is
   encoded once.
3. The ids go back to the part they came from, and the texts are put together
   from them by position.
4. Decoding looks up the vocabulary piece of every id.

A word that a third of all texts hold is listed once per part, and a part is a
bounded stretch of text, so no task ever holds more than a part and its words, or
the distinct words of its buckets.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.bpe import PairMerges, load_merges, normalized, pretokens
from linetally.llm.textarrays import ragged_positions, span_hashes, text_bytes, text_slices
from linetally.session import materialize

PART_BYTES = 16_000_000
CODEC, COMPRESSION_LEVEL = "zstd", 9
# Encoded words that a task keeps at hand.
KNOWN_WORDS = 1_000_000


def encode_and_decode(rows: DataFrame, merges: PairMerges, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``rows``: ``(<id_column>, ids, decoded)``.

    ``ids`` are the text's token ids as little-endian unsigned 32-bit numbers,
    without added special tokens; ``decoded`` is their vocabulary pieces joined
    by single spaces, which is how a tokenizer without a decoder reads them. A null
    text counts as empty and gives no ids. An empty table gives no rows.
    """
    kind = rows.schema[id_column].dataType.simpleString()
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = rows.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    columns = f"part long, bucket int, words int, size long, body binary, places binary, id array<{kind}>, sizes array<long>, is_ids array<boolean>"
    split = materialize(source.mapInArrow(_splitter(merges, buckets), columns))
    listed = split.where("bucket IS NOT NULL").select("part", "bucket", "words", "size", "body")
    encoded = listed.repartition(buckets, "bucket").mapInArrow(_encoder(merges), listed.schema)
    texts = split.where("bucket IS NULL").drop("bucket")
    coded = texts.groupBy("part").cogroup(encoded.groupBy("part")).applyInArrow(_assembler(merges.pieces()), f"id {kind}, ids binary, decoded string")
    return coded.withColumnRenamed("id", id_column)


@cache
def _compressor() -> pa.Codec:
    """Made once per Python process, since it can't be sent to one."""
    return pa.Codec(CODEC, compression_level=COMPRESSION_LEVEL)


def _pack(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, compressed with their first bytes together, then their second bytes, and so on."""
    return _compressor().compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), asbytes=True)


def _unpack(body: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(body, 4 * count, codec=CODEC, asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, count).T).view("<u4").ravel()


class _PartWords:
    """The words of some texts: ``numbers`` of all words in order, and hash and spelling of the distinct ones, most frequent first."""

    def __init__(self, texts: pa.RecordBatch, merges: PairMerges):
        hashes, inverse, sizes, spelled, counts, aside, known = [], [], [], [], [], [], 0
        for piece in text_slices(texts):
            data, offsets = text_bytes(normalized(piece.column("text"), merges.style))
            starts, ends, first, odd = pretokens(data, offsets, merges.style)
            own, sample, numbers = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            hashes.append(own)
            inverse.append(numbers + known)
            sizes.append((ends - starts)[sample])
            spelled.append(data[ragged_positions(starts[sample], sizes[-1])])
            counts.append(np.diff(first))
            aside.append(odd | merges.with_specials(piece.column("text")))
            known += len(own)
        self.counts, self.aside = np.concatenate(counts), np.concatenate(aside)
        own, sample, merged = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        numbers = merged[np.concatenate(inverse)]
        order = np.argsort(-np.bincount(numbers, minlength=len(own)), kind="stable")
        rank = np.empty(len(own), dtype=np.int64)
        rank[order] = np.arange(len(own))
        lengths = np.concatenate(sizes)
        self.numbers, self.hashes = rank[numbers], own[order]
        self._data, self._sizes, self._starts = np.concatenate(spelled), lengths[sample[order]], (np.cumsum(lengths) - lengths)[sample[order]]

    def listed(self, words: np.ndarray) -> bytes:
        """The byte lengths of the given distinct words and then their spelling."""
        sizes = self._sizes[words]
        return sizes.astype("<u4").tobytes() + self._data[ragged_positions(self._starts[words], sizes)].tobytes()


def _splitter(merges: PairMerges, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each part, one row of texts and one row of distinct words per bucket.

    Texts are word numbers, or ids where only the tokenizer library can cut them.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            for texts in text_slices(batch, limit=PART_BYTES):
                words = _PartWords(texts, merges)
                bodies = np.split(words.numbers, np.cumsum(words.counts)[:-1])
                for i in np.flatnonzero(words.aside):
                    bodies[i] = np.array(merges.library_ids(texts.column("text")[int(i)].as_py()), np.int64)
                places = (words.hashes % np.uint64(buckets)).astype(np.int64)
                row = {"part": part, "words": len(places), "body": _pack(np.concatenate(bodies)), "places": _pack(places)}
                row |= {"id": texts.column("id").to_pylist(), "sizes": [len(b) for b in bodies], "is_ids": words.aside.tolist()}
                rows = [row]
                order = np.argsort(places, kind="stable")
                for members in np.split(order, np.flatnonzero(np.diff(places[order])) + 1) if len(order) else []:
                    listed = words.listed(members)
                    body = _compressor().compress(listed, asbytes=True)
                    rows.append({"part": part, "bucket": int(places[members[0]]), "words": len(members), "size": len(listed), "body": body})
                yield pa.RecordBatch.from_pylist(rows, schema=_split_schema(texts.column("id").type))
                part += 1

    return split


def _split_schema(id_type: pa.DataType) -> pa.Schema:
    fields = {"part": pa.int64(), "bucket": pa.int32(), "words": pa.int32(), "size": pa.int64(), "body": pa.binary(), "places": pa.binary()}
    return pa.schema(fields | {"id": pa.list_(id_type), "sizes": pa.list_(pa.int64()), "is_ids": pa.list_(pa.bool_())})


def _encoder(merges: PairMerges) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replaces each list of words by the number of ids of each word and then the ids."""

    def words_of(count: int, size: int, body: bytes) -> pa.Array:
        listed = pa.decompress(body, size, codec=CODEC, asbytes=True)
        offsets = np.concatenate(([0], np.cumsum(np.frombuffer(listed, "<u4", count)))).astype(np.int32)
        return pa.StringArray.from_buffers(count, pa.py_buffer(offsets), pa.py_buffer(listed[4 * count :]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words met before in this task; encoding one again gives the same ids, so they can be forgotten at any time.
        known: dict[str, bytes] = {}
        for batch in batches:
            for lists in text_slices(batch, column="body"):
                counts = lists.column("words").to_pylist()
                columns = (lists.column(c).to_pylist() for c in ("size", "body"))
                words = pa.concat_arrays([words_of(*row) for row in zip(counts, *columns, strict=True)]).dictionary_encode()
                distinct = words.dictionary.to_pylist()
                if len(known) > KNOWN_WORDS:
                    known.clear()
                fresh = [word for word in distinct if word not in known]
                data, offsets = text_bytes(pa.array(fresh, pa.string()))
                ids, first = merges.merge(data, offsets[:-1], offsets[1:])
                packed = ids.astype("<u4").tobytes()
                known.update(zip(fresh, (packed[4 * a : 4 * b] for a, b in pairwise(first.tolist())), strict=True))
                found = [known[word] for word in distinct]
                lengths, places = np.array([len(f) // 4 for f in found]), words.indices.to_numpy()
                table, begins = np.frombuffer(b"".join(found), "<u4"), np.cumsum(lengths) - lengths
                bodies = []
                for members in np.split(places, np.cumsum(counts)[:-1]):
                    bodies.append(np.concatenate((lengths[members], table[ragged_positions(begins[members], lengths[members])])))
                sizes, bodies = pa.array([len(b) for b in bodies], pa.int64()), pa.array([_pack(b) for b in bodies], pa.binary())
                yield pa.RecordBatch.from_arrays([lists.column("part"), lists.column("bucket"), lists.column("words"), sizes, bodies], names=lists.schema.names)

    return encode


def _assembler(pieces: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    # Every piece is followed by the space that separates it from the next one.
    spelled = [f"{piece} ".encode() for piece in pieces]
    letters, sizes = np.frombuffer(b"".join(spelled), dtype=np.uint8), np.array([len(s) for s in spelled])
    begins = np.cumsum(sizes) - sizes

    def assemble(texts: pa.Table, words: pa.Table) -> pa.Table:
        (part,) = texts.to_pylist()
        counts, tables = [np.zeros(0, np.int64)], [np.zeros(0, "<u4")]
        for row in words.sort_by("bucket").to_pylist():
            body = _unpack(row["body"], row["size"])
            counts.append(body[: row["words"]].astype(np.int64))
            tables.append(body[row["words"] :])
        # The lists name the words by bucket, the texts by frequency.
        order, counts, table = np.argsort(_unpack(part["places"], part["words"]), kind="stable"), np.concatenate(counts), np.concatenate(tables)
        starts, lengths = np.empty((2, len(order)), np.int64)
        starts[order], lengths[order] = np.cumsum(counts) - counts, counts
        ids, decoded = [], []
        for own, done in zip(np.split(_unpack(part["body"], sum(part["sizes"])), np.cumsum(part["sizes"])[:-1]), part["is_ids"], strict=True):
            own = own if done else table[ragged_positions(starts[own], lengths[own])]
            ids.append(own.tobytes())
            decoded.append(letters[ragged_positions(begins[own], sizes[own])].tobytes()[:-1])
        columns = [pa.array(part["id"], texts.schema.field("id").type.value_type), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary()).cast(pa.string())]
        return pa.table(columns, names=["id", "ids", "decoded"])

    return assemble


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded with the word-level vocabulary and decoded again.

    One row per document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``, the
    digests of the ids as little-endian unsigned 32-bit numbers and of the
    decoded text in UTF-8.
    """
    merges = load_merges(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    coded = encode_and_decode(spark.read.parquet(f"{folder}/documents.parquet"), merges)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return coded.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
