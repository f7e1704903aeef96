"""Near-duplicate documents by DartMinHash signatures, banded joining and exact verification.

A document is the set of its five-word shingles. Every shingle owns a region of
unit width (one region per occurrence when counts matter) that runs along a time
axis, and a hash throws darts into it at a constant rate, the same darts in every
document that holds the shingle. Each dart also hits one signature coordinate,
and a coordinate keeps its earliest dart. Two documents agree in a coordinate
with a probability equal to their Jaccard similarity. A long document needs only
a short stretch of time until all coordinates are hit, so the work per document
stays near constant instead of growing with shingles times coordinates.

Documents that agree in a whole band of coordinates are candidates. Documents
with the same set of shingles are first reduced to one. In each band group, members are
then compared with the group's centres: its best-connected member, its smallest
and its largest id. That joins most groups of copies with few comparisons. Where
the other members of a group still belong to different classes, they are all
compared with each other, large groups in blocks, each pair of blocks by a task
of its own. A pair counts only if its exact similarity reaches the threshold.
Chains of such pairs form a class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.textarrays import mix, ragged_positions, span_hashes, text_bytes, text_slices, window_hashes, word_spans
from linetally.operators.graph import components_of_links
from linetally.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# With 24 bands of 6 coordinates, a pair of similarity 0.8 meets in some band with probability 0.9993.
BANDS, BAND_WIDTH = 24, 6

ELEMENT_BITS = np.uint64(44)
# A block of a band group has about this many documents or bytes of shingle hashes at most.
BLOCK_DOCUMENTS, BLOCK_BYTES = 1000, 16_000_000
COLUMNS_TOGETHER = 4096


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS, counted: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``(elements, first)``: the sorted distinct shingle hashes of text ``i`` are ``elements[first[i]:first[i + 1]]``.

    A text with fewer words has one shingle of all its words; one without words
    has none. With ``counted``, every repetition is an element of its own, which
    turns the similarity into the weighted one of shingle counts.
    """
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    hashed = span_hashes(data, starts, ends)
    begins, values = window_hashes(hashed, first, words)
    for size in range(1, words):
        at, short = window_hashes(hashed, first, size, seed=size)
        whole = np.isin(at, first[:-1][np.diff(first) == size])
        begins, values = np.concatenate((begins, at[whole])), np.concatenate((values, short[whole]))
    owner = (np.searchsorted(first, begins, side="right") - 1).astype(np.uint64)
    keys = np.sort(owner << ELEMENT_BITS | values >> np.uint64(64) - ELEMENT_BITS)
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    if counted:
        runs = np.flatnonzero(new)
        copies = np.arange(len(keys)) - np.repeat(runs, np.diff(np.append(runs, len(keys))))
        owners = keys >> ELEMENT_BITS << ELEMENT_BITS
        keys = np.sort(np.where(copies > 0, owners | mix(keys - owners + mix(copies)) >> np.uint64(64) - ELEMENT_BITS, keys))
    else:
        keys = keys[new]
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << ELEMENT_BITS)
    return keys & (np.uint64(1) << ELEMENT_BITS) - np.uint64(1), bounds


def dart_signatures(elements: np.ndarray, first: np.ndarray, coordinates: int) -> np.ndarray:
    """One row of ``coordinates`` 32-bit values per set; a set without elements gets zeros."""
    sizes = np.diff(first)
    sets = np.repeat(np.arange(len(sizes)), sizes)
    # By this time, a coordinate is still free with a probability of 0.05 / coordinates.
    until = coordinates * (np.log(coordinates) + 3) / np.maximum(sizes, 1)
    earliest = np.full(len(sizes) * coordinates, np.uint64(2**64 - 1))
    start, stop, level = 0.0, 0.125, 0
    active = np.arange(len(elements))
    while len(active := active[until[sets[active]] > start]):
        # Stretches of time double, so each set looks at few of them; a stretch is taken whole.
        cells = mix(elements[active] ^ mix(np.array([level + 1])))
        counts = np.searchsorted(_poisson(stop - start), cells.astype(np.float64) / 2.0**64, side="right")
        number = ragged_positions(np.zeros(len(counts), dtype=np.int64), counts)
        darts = mix(np.repeat(cells, counts) + mix(number + 1))
        times = (start + (stop - start) * ((darts >> np.uint64(40)).astype(np.float64) / 2.0**24)).astype(np.float32)
        hit = mix(darts)
        place = np.repeat(sets[active], counts) * coordinates + (hit % np.uint64(coordinates)).astype(np.int64)
        # Positive floats order like their bits, so one minimum finds the earliest dart and carries its hash.
        np.minimum.at(earliest, place, times.view(np.uint32).astype(np.uint64) << np.uint64(32) | hit >> np.uint64(32))
        start, stop, level = stop, 1.0 if level == 0 else 2 * stop, level + 1
    earliest[earliest == np.uint64(2**64 - 1)] = 0
    return (earliest & np.uint64(0xFFFFFFFF)).astype("<u4").reshape(len(sizes), coordinates)


def _poisson(mean: float) -> np.ndarray:
    """The cumulative probabilities of a Poisson variable, up to where they reach one."""
    counts = np.arange(1, int(mean + 12 * np.sqrt(mean) + 20))
    logs = np.concatenate(([0.0], np.cumsum(np.log(mean) - np.log(counts))))
    return np.cumsum(np.exp(logs - mean))


def signatures(rows: DataFrame, id_column: str, text_column: str, coordinates: int, counted: bool = False) -> DataFrame:
    """``(id, signature, content)`` per row: little-endian 32-bit numbers, null for a text without words, and a 128-bit hash of the shingle set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                elements, first = shingle_sets(part.column("text"), counted=counted)
                found = dart_signatures(elements, first, coordinates)
                values = [row.tobytes() if size else None for row, size in zip(found, np.diff(first), strict=True)]
                contents = [blake2b(elements[a:b], digest_size=16).digest() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(values, pa.binary()), pa.array(contents, pa.binary())], names=["id", "signature", "content"])

    kind = rows.schema[id_column].dataType.simpleString()
    return rows.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(sign, f"id {kind}, signature binary, content binary")


def band_groups(signed: DataFrame, bands: int, width: int) -> tuple[DataFrame, DataFrame]:
    """``(id, band, members)`` of all documents that share a band, and the ``(band, centre)`` rows of these groups, from ``(id, signature)``."""
    band = lambda i: F.xxhash64(i, F.substring("signature", i * (4 * width) + 1, F.lit(4 * width)))
    placed = signed.select("id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), band)).alias("band"))
    shared = placed.groupBy("band").agg(F.count("*").alias("members")).where(F.col("members") > 1)
    met = materialize(placed.join(shared, "band"))
    # The member that meets most others over all bands is the likeliest centre of a group of edited copies.
    meetings = met.groupBy("id").agg(F.sum("members").alias("meetings"))
    centres = (
        met.join(meetings, "id")
        .groupBy("band")
        .agg(F.max(F.struct("meetings", "id")).alias("most"), F.min("id").alias("low"), F.max("id").alias("high"))
        .select("band", F.explode(F.array_distinct(F.array("most.id", "low", "high"))).alias("centre"))
    )
    return met, materialize(centres)


def centre_pairs(met: DataFrame, centres: DataFrame) -> DataFrame:
    """Distinct ``(a, b)`` ids of each member of a band group with each of the group's centres."""
    ends = [F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")]
    return met.join(centres, "band").where(F.col("id") != F.col("centre")).select(*ends).distinct()


def shingles_of(pairs: DataFrame, rows: DataFrame, id_column: str, text_column: str, counted: bool = False) -> DataFrame:
    """``(id, shingles)`` of the documents in ``pairs``, the sorted shingle hashes as 64-bit numbers."""
    kind = rows.schema[id_column].dataType.simpleString()

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                elements, first = shingle_sets(part.column("text"), counted=counted)
                values = [elements[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(values, pa.binary())], names=["id", "shingles"])

    involved = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = rows.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(involved, "id", "left_semi")
    return materialize(texts.mapInArrow(collect, f"id {kind}, shingles binary"))


def similar_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The ``(a, b)`` rows of ``pairs`` whose documents have an exact shingle similarity of ``threshold`` or more."""

    @F.arrow_udf("double")
    def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(left, right, strict=True):
            one, other = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
            both = np.sort(np.concatenate((one, other)))
            common = int((both[1:] == both[:-1]).sum())
            found.append(common / max(len(both) - common, 1))
        return pa.array(found, pa.float64())

    left, right = sets.toDF("a", "of_a"), sets.toDF("b", "of_b")
    return pairs.join(left, "a").join(right, "b").where(jaccard("of_a", "of_b") >= threshold).select("a", "b")


def links_between_classes(met: DataFrame, centres: DataFrame, classes: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``(a, b)`` classes to join, because similar members of a band group belong to them.

    ``classes`` has the ``(id, class)`` of every document. Centres are left out:
    they have been compared with their whole group.
    """
    others = met.where(F.col("members") > 3).select("band", "id").distinct()
    others = others.join(centres.withColumnRenamed("centre", "id"), ["band", "id"], "left_anti").join(classes, "id")
    sizes = sets.groupBy("id").agg(F.sum(F.octet_length("shingles")).alias("bytes"))
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("bytes") / BLOCK_BYTES)).alias("blocks")
    # Copies meet in many bands; groups of the same documents are compared once.
    same = F.struct(F.count("*"), F.bit_xor(F.xxhash64("id")), F.bit_xor(F.xxhash64(F.lit(1), "id"))).alias("same")
    split = others.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high").select("band")
    others = materialize(others.join(split, "band"))
    groups = others.join(sizes, "id").groupBy("band").agg(blocks, same).groupBy("same").agg(F.min(F.struct("band", "blocks")).alias("group")).select("group.*")
    placed = others.join(groups, "band").withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    placed = placed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    # A task compares all documents of its two blocks, so a block needs no task for itself unless it is the only one.
    placed = placed.where((F.col("blocks") == 1) | (F.col("own") != F.col("other")))
    met_in_blocks = placed.select("id", "class", "band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).join(sets, "id")
    kind = classes.schema["class"].dataType.simpleString()
    return met_in_blocks.groupBy("band", "low", "high").applyInArrow(_class_joiner(threshold), f"a {kind}, b {kind}")


def common_elements(elements: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """How many elements each of the ``chosen`` sets shares with each set; the sets stand in ``elements`` one after the other."""
    order = np.argsort(elements, kind="stable")
    owner, ordered = np.repeat(np.arange(len(sizes)), sizes)[order], elements[order]
    starts = np.flatnonzero(np.concatenate((np.ones(min(len(ordered), 1), dtype=bool), ordered[1:] != ordered[:-1])))
    holders = np.diff(np.append(starts, len(ordered)))
    starts, holders = starts[holders > 1], holders[holders > 1]
    # Elements that the same sets hold become one column, with their number as its weight.
    held = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(mix(owner.astype(np.uint64) + np.uint64(1)), dtype=np.uint64)))
    _, columns, weights = np.unique(held[starts + holders] - held[starts], return_index=True, return_counts=True)
    common = np.zeros((len(chosen), len(sizes)))
    for at in range(0, len(columns), COLUMNS_TOGETHER):
        part = columns[at : at + COLUMNS_TOGETHER]
        holds = np.zeros((len(sizes), len(part)), dtype=np.float32)
        holds[owner[ragged_positions(starts[part], holders[part])], np.repeat(np.arange(len(part)), holders[part])] = 1
        common += (holds[chosen] * weights[at : at + COLUMNS_TOGETHER].astype(np.float32)) @ holds.T
    return common


def _class_joiner(threshold: float) -> Callable[[pa.Table], pa.Table]:
    """Compares the documents of different classes; gives each class that is linked the first one it is connected with there."""

    def join(rows: pa.Table) -> pa.Table:
        names, own = np.unique(rows.column("class").to_numpy(zero_copy_only=False), return_inverse=True)
        sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in rows.column("shingles")]
        sizes = np.array([len(x) for x in sets])
        # Pairs inside the largest class need no comparison.
        chosen = np.flatnonzero(own != np.bincount(own).argmax())
        common = common_elements(np.concatenate(sets), sizes, chosen)
        one, other = np.nonzero(common / np.maximum(sizes[chosen][:, None] + sizes - common, 1) >= threshold)
        one, other = np.divmod(np.unique(own[chosen[one]] * len(names) + own[other]), len(names))
        root = np.arange(len(names))
        while True:
            lower = root.copy()
            np.minimum.at(lower, one, root[other])
            np.minimum.at(lower, other, root[one])
            if (lower == root).all():
                break
            root = lower
        joined = np.flatnonzero(root != np.arange(len(names)))
        kind = rows.column("class").type
        return pa.table({"a": pa.array(names[joined], kind), "b": pa.array(names[root[joined]], kind)})

    return join


def near_duplicate_classes(
    rows: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = THRESHOLD,
    bands: int = BANDS,
    band_width: int = BAND_WIDTH,
    counted: bool = False,
) -> DataFrame:
    """One row per row of ``rows``: ``(<id_column>, class_id, kept)``.

    ``class_id`` is the smallest id that the row reaches through pairs of similar
    texts, ``kept`` whether that is the row itself. A null text or one without
    words, and a row with a null id, are similar to nothing. Rows that share an
    id count as one document. An empty table gives no rows. With ``counted``, shingles
    weigh as often as they occur, so a text that repeats a passage many times differs
    from one that has it once; otherwise only the sets of shingles are compared.
    """
    signed = materialize(signatures(rows, id_column, text_column, bands * band_width, counted))
    known = signed.where(F.col("signature").isNotNull() & F.col("id").isNotNull())
    # Long texts that differ in a few words often have equal signatures, so only the whole set tells copies.
    firsts = materialize(known.groupBy("content").agg(F.min("id").alias("id"), F.any_value("signature").alias("signature"), F.count("*").alias("members")))
    repeated = firsts.where(F.col("members") > 1).select("content", F.col("id").alias("b"))
    copies = known.select("content", F.col("id").alias("a")).join(repeated, "content").where(F.col("a") != F.col("b")).select("a", "b")
    met, centres = band_groups(firsts.select("id", "signature"), bands, band_width)
    pairs = materialize(centre_pairs(met, centres))
    sets = shingles_of(pairs, rows, id_column, text_column, counted)
    links = similar_pairs(pairs, sets, threshold).unionByName(copies)
    linked = components_of_links(links, "a", "b").withColumnRenamed("node", "id")
    classes = signed.select("id").join(linked, "id", "left").select("id", F.coalesce("component", "id").alias("class"))
    further = links_between_classes(met, centres, classes.distinct(), sets, threshold)
    joined = components_of_links(further, "a", "b").toDF("class", "joined")
    class_id = F.coalesce("joined", "class")
    found = classes.join(joined, "class", "left")
    return found.select(F.col("id").alias(id_column), class_id.alias("class_id"), class_id.eqNullSafe(F.col("id")).alias("kept"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicate documents that each document belongs to.

    One row per document: ``doc_id, class_id, kept``.
    """
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
