"""Removal of passages that an earlier document already holds, word for word.

A passage counts as repeated from ``window`` words on. Each document is cut into
non-overlapping blocks of half that size: every repeated window holds at least
one whole block of the earlier document. The search therefore takes three steps:

1. The blocks of all documents are the index, and every rolling run of block
   size probes it. Only runs found in a block of another document go on.
2. Around these hits, whole windows are compared, which extends each hit to the
   full repeated passage.
3. A window stays in the earliest document that has it, and the words that any
   other copy covers are removed.

Documents are dealt to chunks by a hash of their id. A chunk sends each distinct
run once, however often it occurs there, packed by hash range, and a window at a
hit with the smallest id that has it there. A hash range is a bounded share of all
runs, and a frequent passage adds at most one entry per chunk to it. Probing compares short fingerprints, which can only let
too much through; the windows themselves are compared by hashes of 64 bits and more.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.textarrays import span_hashes, text_bytes, text_slices, window_hashes, word_spans

WINDOW_WORDS = 13
CHUNK_BYTES = 4_000_000
RANGE_BYTES = 6_000_000

PACKED = "chunk int, hash_range int, hashes binary"


def remove_repeats(
    rows: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW_WORDS,
    rejoin_all: bool = False,
) -> DataFrame:
    """``rows`` without the words that lie in a repeated window, plus ``n_words`` and ``n_removed``.

    A changed text comes back as its remaining words joined by single spaces; an
    unchanged one stays as it is, or is joined the same way with ``rejoin_all``.
    Windows are judged on the input. Rows with equal ids remove nothing from each
    other, null ids count as the latest, a null text has no words (and stays null
    unless ``rejoin_all``), and an empty table gives no rows. Ids may be of any type that sorts. Other columns pass
    through; those named ``n_words`` or ``n_removed`` are replaced.
    """
    source = rows.drop("n_words", "n_removed")
    size = source.agg(F.coalesce(F.sum(F.octet_length(text_column)), F.lit(0))).first()[0]
    chunks, ranges = (max(1, int(size) // share) for share in (CHUNK_BYTES, RANGE_BYTES))
    names = {f"c{i}": c for i, c in enumerate(source.columns)}
    id_name, text_name = (next(short for short, c in names.items() if c == column) for column in (id_column, text_column))
    documents = source.toDF(*names).withColumn("chunk", F.pmod(F.xxhash64(id_name), F.lit(chunks)).cast("int"))
    ids_packed = f"{PACKED}, ids array<{documents.schema[id_name].dataType.simpleString()}>"
    block = (window + 1) // 2

    by_chunk = documents.groupBy("chunk")
    runs = by_chunk.applyInArrow(_block_runs(text_name, block, ranges), PACKED)
    shared = runs.groupBy("hash_range").applyInArrow(_runs_in_other_blocks, PACKED)
    windows = by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(_windows_at_hits(id_name, text_name, block, window, ranges), ids_packed)
    later = windows.groupBy("hash_range").applyInArrow(_all_but_smallest_id, PACKED)
    kept_schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in documents.schema if f.name != "chunk"), "n_words long, n_removed long"])
    kept = by_chunk.cogroup(later.groupBy("chunk")).applyInArrow(_without_repeats(id_name, text_name, window, rejoin_all), kept_schema)
    return kept.toDF(*source.columns, "n_words", "n_removed")


def _hashed_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first)`` of the words of all texts of a chunk."""
    hashes, counts = [np.zeros(0, dtype=np.uint64)], [np.zeros(1, dtype=np.int64)]
    for batch in pa.table({"text": texts}).to_batches():
        for part in text_slices(batch):
            data, offsets = text_bytes(part.column("text"))
            starts, ends, first = word_spans(data, offsets)
            hashes.append(span_hashes(data, starts, ends))
            counts.append(np.diff(first))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def _ranges_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """The hash range of each hash; it never falls as hashes grow."""
    return (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)


def _packed(chunks: np.ndarray, hash_ranges: np.ndarray, hashes: np.ndarray) -> pa.Table:
    """One row per run of equal (chunk, range), holding the hashes of that run."""
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (chunks[1:] != chunks[:-1]) | (hash_ranges[1:] != hash_ranges[:-1])
    heads = np.flatnonzero(new)
    offsets = np.append(heads, len(hashes)).astype(np.int32) * hashes.itemsize
    packed = pa.Array.from_buffers(pa.binary(), len(heads), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(hashes))])
    return pa.table([pa.array(chunks[heads], pa.int32()), pa.array(hash_ranges[heads], pa.int32()), packed], names=["chunk", "hash_range", "hashes"])


def _unpacked(packed: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(chunks, hash_ranges, hashes)`` with one entry per hash."""
    values = [np.frombuffer(v.as_buffer(), dtype=kind) for v in packed.column("hashes")]
    sizes = [len(v) for v in values]
    hashes = np.concatenate([np.zeros(0, dtype=kind), *values])
    return (*(np.repeat(packed.column(c).to_numpy().astype(np.int64), sizes) for c in ("chunk", "hash_range")), hashes)


def _block_runs(text_name: str, block: int, ranges: int) -> Callable[[pa.Table], pa.Table]:
    """A chunk's distinct runs as 31-bit fingerprints; the lowest bit marks runs that are a block of their document."""

    def runs(documents: pa.Table) -> pa.Table:
        words, first = _hashed_words(documents.column(text_name))
        starts, hashes = window_hashes(words, first, block)
        owner = np.searchsorted(first, starts, side="right") - 1
        keys = np.sort(hashes & ~np.uint64(1) | ((starts - first[owner]) % block == 0).astype(np.uint64))
        last = np.ones(len(keys), dtype=bool)
        last[:-1] = keys[1:] >> np.uint64(1) != keys[:-1] >> np.uint64(1)
        keys = keys[last]
        chunk = documents.column("chunk")[0].as_py()
        return _packed(np.full(len(keys), chunk), _ranges_of(keys, ranges), keys.astype(np.uint32))

    return runs


def _runs_in_other_blocks(packed: pa.Table) -> pa.Table:
    """The fingerprints that several chunks hold and that are a block in one of them, back to each of these chunks."""
    chunks, hash_ranges, prints = _unpacked(packed, np.uint32)
    # One sort brings equal fingerprints together: fingerprint, then chunk, then the block mark.
    entries = np.sort(prints.astype(np.uint64) >> np.uint64(1) << np.uint64(33) | chunks.astype(np.uint64) << np.uint64(1) | prints.astype(np.uint64) & np.uint64(1))
    values = entries >> np.uint64(33)
    heads = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, dtype=np.int64)
    sizes = np.diff(np.append(heads, len(values)))
    blocks = np.add.reduceat((entries & np.uint64(1)).astype(np.int64), heads) if len(heads) else sizes
    chosen = np.repeat((sizes > 1) & (blocks > 0), sizes)
    owners = entries[chosen] >> np.uint64(1) & np.uint64(0xFFFFFFFF)
    back = np.sort(owners << np.uint64(32) | values[chosen])
    return _packed((back >> np.uint64(32)).astype(np.int64), np.full(len(back), hash_ranges[0]), (back & np.uint64(0xFFFFFFFF)).astype(np.uint32))


def _windows_at_hits(id_name: str, text_name: str, block: int, window: int, ranges: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The distinct windows of a chunk that hold a run found in another chunk, each with the smallest id that has it."""

    def windows(documents: pa.Table, shared: pa.Table) -> pa.Table:
        _, hash_ranges, prints = _unpacked(shared, np.uint32)
        known = np.sort(hash_ranges.astype(np.uint64) << np.uint64(32) | prints.astype(np.uint64))
        documents = documents.select([id_name, text_name, "chunk"]).sort_by(id_name)
        if not len(known) or not documents.num_rows:
            return _with_ids(_packed(*(np.zeros(0, dtype=np.int64),) * 2, np.zeros(0, dtype=np.uint64)), documents.column(id_name).slice(0, 0))
        words, first = _hashed_words(documents.column(text_name))
        starts, hashes = window_hashes(words, first, block)
        keys = _ranges_of(hashes, ranges) << np.uint64(32) | (hashes & np.uint64(0xFFFFFFFF)) >> np.uint64(1)
        hits = np.zeros(len(words) + 1, dtype=np.int64)
        hits[starts + 1] = _contains(known, keys)
        hits = np.cumsum(hits)
        starts, hashes = window_hashes(words, first, window)
        near = hits[starts + window - block + 1] > hits[starts]
        found, earliest = np.unique(hashes[near], return_index=True)
        owner = np.searchsorted(first, starts[near][earliest], side="right") - 1
        chunk = documents.column("chunk")[0].as_py()
        return _with_ids(_packed(np.full(len(found), chunk), _ranges_of(found, ranges), found), documents.column(id_name).take(pa.array(owner)))

    return windows


def _with_ids(packed: pa.Table, ids: pa.ChunkedArray) -> pa.Table:
    """``packed`` with the id that belongs to each hash."""
    sizes = [len(v.as_buffer()) // 8 for v in packed.column("hashes")]
    offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
    return packed.append_column("ids", pa.ListArray.from_arrays(offsets, ids.combine_chunks()))


def _all_but_smallest_id(packed: pa.Table) -> pa.Table:
    """The windows of a hash range that a document with a smaller id has in another chunk, back to the chunks where they are repeats."""
    chunks, hash_ranges, hashes = _unpacked(packed, np.uint64)
    ids = pc.rank(pc.list_flatten(packed.column("ids")), null_placement="at_end", tiebreaker="dense").to_numpy()
    order = np.lexsort((ids, hashes))
    repeated = order[1:][hashes[order[1:]] == hashes[order[:-1]]]
    repeated = repeated[np.argsort(chunks[repeated], kind="stable")]
    return _packed(chunks[repeated], hash_ranges[repeated], hashes[repeated])


def _contains(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _without_repeats(id_name: str, text_name: str, window: int, rejoin_all: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def remove(documents: pa.Table, later: pa.Table) -> pa.Table:
        documents = documents.sort_by(id_name).drop_columns("chunk")
        words, first = _hashed_words(documents.column(text_name))
        starts, hashes = window_hashes(words, first, window)
        owner = np.searchsorted(first, starts, side="right") - 1
        # Rows with equal ids count as one document: each takes the number of the first of them.
        ids = documents.column(id_name).to_pylist()
        number = np.cumsum([i > 0 and a != ids[i - 1] for i, a in enumerate(ids)])
        _, earliest, same = np.unique(hashes, return_index=True, return_inverse=True)
        repeated = number[owner] > number[owner[earliest]][same] if len(starts) else np.zeros(0, dtype=bool)
        repeated |= _contains(np.sort(_unpacked(later, np.uint64)[2]), hashes)
        covered = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(covered, starts[repeated], 1)
        np.add.at(covered, starts[repeated] + window, -1)
        kept = np.cumsum(covered[:-1]) == 0
        total = np.concatenate(([0], np.cumsum(~kept)))
        removed = total[first[1:]] - total[first[:-1]]
        texts = _joined(documents.column(text_name), kept, None if rejoin_all else removed > 0)
        place = documents.schema.get_field_index(text_name)
        documents = documents.set_column(place, text_name, texts)
        return documents.append_column("n_words", pa.array(np.diff(first))).append_column("n_removed", pa.array(removed))

    return remove


def _joined(texts: pa.ChunkedArray, kept: np.ndarray, changed: np.ndarray | None) -> pa.ChunkedArray:
    """Each text's kept words joined by single spaces; with ``changed``, the other texts stay as they are."""
    parts, row, word = [], 0, 0
    for batch in pa.table({"text": texts}).to_batches():
        for part in text_slices(batch):
            data, offsets = text_bytes(part.column("text"))
            starts, ends, first = word_spans(data, offsets)
            own = kept[word : word + len(starts)]
            begin, end = starts[own], ends[own]
            owner = np.searchsorted(offsets, begin, side="right")
            marks = np.zeros(len(data) + 1, dtype=np.int8)
            marks[begin] += 1
            marks[end] -= 1
            inside = np.cumsum(marks[:-1], dtype=np.int8).astype(bool)
            # A kept word that is not its text's last one keeps one separator, made a plain space.
            spaces = end[:-1][owner[1:] == owner[:-1]]
            data = data.copy()
            data[spaces] = 0x20
            inside[spaces] = True
            bounds = np.concatenate(([0], np.cumsum(inside)))[offsets]
            joined = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[inside])])
            if changed is not None:
                joined = pc.if_else(pa.array(changed[row : row + part.num_rows]), joined, part.column("text").cast(pa.large_string()))
            parts.append(joined.cast(texts.type))
            row, word = row + part.num_rows, word + len(starts)
    return pa.chunked_array(parts, texts.type)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document when passages of 13 words or more survive only in the smallest ``doc_id``.

    One row per document: ``doc_id, n_words, n_removed, kept_sha256``, the last
    one of the remaining words joined by single spaces.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    kept = remove_repeats(documents, rejoin_all=True)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
