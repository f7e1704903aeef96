"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors again and again at the median of a random
projection. Vectors close to a split go down both sides, so a near pair is
rarely separated, and hardly ever in all trees. Only vectors that share a leaf
are compared, exactly and in double precision. A group so tight that no split
can thin it stays one leaf, however large it is; large leaves are compared in
blocks, each pair of blocks by a task of its own.

The trees are grown on a bounded sample, which only decides where to split:
every vector is placed and compared. Leaves that are still too large then grow a
tree of their own, from a sample of their own vectors, until no large leaf can be
split any more; so leaves stay small however many vectors there are. Identical
vectors are compared once and counted as often as they occur.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.graph import components_of_links
from linetally.session import materialize

THRESHOLD = 0.95
TREES, LEAF_ROWS, BLOCK_ROWS = 5, 1000, 2000
# Half the width of the zone around a split that belongs to both sides, for vectors of length one.
OVERLAP = 0.025
SAMPLE_ROWS = 20_000
# A leaf needs this many sampled vectors, so that a split of them also halves the vectors they stand for.
LEAF_SAMPLE_ROWS = 40


class Forest:
    """Random splits as flat arrays; leaves are numbered across all trees."""

    def __init__(self, sample: np.ndarray, leaf_rows: float, trees: int = TREES, seed: int = 17):
        self.random, self.leaf_rows, self.leaves = np.random.default_rng(seed), max(leaf_rows, LEAF_SAMPLE_ROWS), 0
        self.roots = [self._grow(sample) for _ in range(trees)]

    def _grow(self, rows: np.ndarray) -> int | tuple:
        if len(rows) > self.leaf_rows:
            for _ in range(3):
                direction = self.random.standard_normal(rows.shape[1])
                direction /= np.linalg.norm(direction)
                heights = rows @ direction
                cut = float(np.median(heights))
                low, high = rows[heights < cut + OVERLAP], rows[heights >= cut - OVERLAP]
                if max(len(low), len(high)) < 0.85 * len(rows):
                    return direction, cut, self._grow(low), self._grow(high)
        self.leaves += 1
        return self.leaves - 1

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(rows, leaves)``: every leaf of every vector, sorted by row and leaf."""
        found, open_ = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))], [(root, np.arange(len(vectors))) for root in self.roots]
        while open_:
            node, rows = open_.pop()
            if isinstance(node, int):
                found.append((rows, np.full(len(rows), node)))
            elif len(rows):
                heights = vectors[rows] @ node[0]
                open_ += [(node[2], rows[heights < node[1] + OVERLAP]), (node[3], rows[heights >= node[1] - OVERLAP])]
        rows, leaves = (np.concatenate(part) for part in zip(*found, strict=True))
        order = np.lexsort((leaves, rows))
        return rows[order], leaves[order]


def unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors in double precision and scaled to length one, shorter ones filled up with zeros."""
    rows = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        values = vector.values.to_numpy(zero_copy_only=False)
        rows[i, : len(values)] = values
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def embedding_links(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = THRESHOLD, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per row of ``rows``: ``(<id_column>, n_links, component_id, kept)``.

    ``n_links`` counts the other vectors with a cosine of ``threshold`` or more,
    ``component_id`` is the smallest id reachable through such links. A vector
    that is null, empty or zero, or that holds a null or non-finite number, is
    linked with nothing. Ids are meant to be unique. An empty table gives no rows.
    """
    vectors = rows.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vector").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull()
    key = F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")).alias("key")
    keyed = vectors.where(F.coalesce(usable, F.lit(False))).select("id", "vector", key)
    distinct = materialize(keyed.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")))
    count, width = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    placed = in_leaves(distinct, count, width, sample_rows)
    sizes = placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    in_leaf = placed.select("*", F.explode("leaves").alias("leaf")).join(sizes, "leaf")
    in_block = in_leaf.withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    met = in_block.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    pairs = met.select("id", "copies", "vector", "leaves", "leaf", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    found = materialize(pairs.groupBy("leaf", "low", "high").applyInArrow(_comparer(width, threshold), "id long, root long, links long"))

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    copies = keyed.select("key", F.col("id").alias("member")).join(distinct.select("key", "id", "copies"), "key")
    components = components_of_links(found, "id", "root").withColumnRenamed("node", "id")
    known = copies.join(counts, "id", "left").join(components, "id", "left")
    known = known.select(F.col("member").alias("id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    result = vectors.select("id").join(known, "id", "left")
    component = F.coalesce("component_id", "id")
    return result.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def in_leaves(vectors: DataFrame, count: int, width: int, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``vectors`` (``key, id, vector, ...``) with ``leaves``, the sorted numbers of all leaves each vector lies in.

    A leaf holds about ``LEAF_ROWS`` vectors, and more than twice as many only if no split thins it.
    """
    sample = vectors.orderBy(F.xxhash64("key")).limit(sample_rows).select("vector").toArrow()
    forest = Forest(unit_vectors(sample.column(0), width), LEAF_ROWS * sample.num_rows / max(count, 1))
    placed = materialize(vectors.withColumn("leaves", F.arrow_udf(_placer(forest, width), "array<long>")("vector")))
    while True:
        sizes = placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.count("*").alias("size")).where(F.col("size") > 2 * LEAF_ROWS)
        large = placed.select("id", "vector", F.explode("leaves").alias("leaf")).join(sizes, "leaf")
        sampled = large.where(F.pmod(F.xxhash64("leaf", "id"), "size") < 50 * LEAF_SAMPLE_ROWS)
        trees = materialize(sampled.groupBy("leaf").applyInArrow(_grower(width, LEAF_ROWS), "leaf long, blocks int, tree binary"))
        if trees.isEmpty():
            return placed
        # A leaf may hold any share of the vectors, so its tree goes to each block of them.
        blocks = large.join(trees.select("leaf", "blocks"), "leaf").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        copies = trees.select("leaf", "tree", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
        split = blocks.select("leaf", "block", "id", "vector").groupBy("leaf", "block").cogroup(copies.groupBy("leaf", "block"))
        moved = split.applyInArrow(_splitter(width), "id long, leaf long, below array<long>")
        moved = moved.groupBy("id").agg(F.collect_list("leaf").alias("left"), F.flatten(F.collect_list("below")).alias("below"))
        leaves = F.when(F.col("left").isNull(), F.col("leaves")).otherwise(F.array_sort(F.array_union(F.array_except("leaves", "left"), "below")))
        placed = materialize(placed.join(moved, "id", "left").select(*vectors.columns, leaves.alias("leaves")))


def _grower(width: int, leaf_rows: int) -> Callable[[pa.Table], pa.Table]:
    """Grows a tree from the sampled vectors of a large leaf; gives nothing if they can't be split."""

    def grow(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        leaf, size = rows.column("leaf")[0].as_py(), rows.column("size")[0].as_py()
        tree = Forest(unit_vectors(rows.column("vector"), width), leaf_rows * rows.num_rows / size, trees=1, seed=leaf)
        found = [(leaf, -(-size // (5 * BLOCK_ROWS)), pickle.dumps(tree))] if tree.leaves > 1 else []
        leaves, blocks, trees = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"leaf": pa.array(leaves, pa.int64()), "blocks": pa.array(blocks, pa.int32()), "tree": pa.array(trees, pa.binary())})

    return grow


def _splitter(width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Moves a block of a large leaf's vectors into the leaves of its tree."""

    def split(rows: pa.Table, trees: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.table({"id": pa.array([], pa.int64()), "leaf": pa.array([], pa.int64()), "below": pa.array([], pa.list_(pa.int64()))})
        leaf, tree = rows.column("leaf")[0].as_py(), pickle.loads(trees.column("tree")[0].as_py())
        # New leaves are numbered from a number drawn for the old one; should two ever share a number, they are compared as one.
        first = int(np.random.default_rng([leaf, 1]).integers(2**32, 2**62))
        below = _leaf_lists(tree, unit_vectors(rows.column("vector"), width), first)
        return pa.table({"id": rows.column("id"), "leaf": rows.column("leaf"), "below": below})

    return split


def _leaf_lists(forest: Forest, vectors: np.ndarray, first: int = 0) -> pa.Array:
    rows, leaves = forest.place(vectors)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(len(vectors) + 1)), pa.int32()), pa.array(leaves + first, pa.int64()))


def _placer(forest: Forest, width: int) -> Callable[[pa.Array], pa.Array]:
    def place(vectors: pa.Array) -> pa.Array:
        return _leaf_lists(forest, unit_vectors(vectors, width))

    place.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    return place


def _comparer(width: int, threshold: float) -> Callable[[pa.Table], pa.Table]:
    """Compares two blocks of a leaf; gives each linked vector its links and the smallest vector it is connected with there."""

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, copies, own = (rows.column(c).to_numpy() for c in ("id", "copies", "own"))
        leaf, vectors = rows.column("leaf")[0].as_py(), unit_vectors(rows.column("vector"), width)
        linked = vectors @ vectors.T >= threshold
        if rows.column("low")[0].as_py() != rows.column("high")[0].as_py():
            linked &= own[:, None] != own
        np.fill_diagonal(linked, False)
        some = linked.any(axis=1)
        ids, copies, linked = ids[some], copies[some], linked[np.ix_(some, some)]
        # Two vectors may share several leaves; the link counts in the first of them.
        shared = [np.array(x, dtype=np.int64) for x in rows.column("leaves").filter(pa.array(some)).to_pylist()]
        earlier = np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *shared]))
        earlier = earlier[earlier < leaf]
        member = np.array([np.isin(earlier, x) for x in shared], dtype=np.float32).reshape(len(ids), len(earlier))
        links = (linked & (member @ member.T == 0)) @ copies
        root = np.arange(len(ids))
        while len(ids):
            lower = np.minimum(root, np.where(linked, root, len(ids)).min(axis=1))
            if (lower == root).all():
                break
            root = lower
        return pa.table({"id": ids, "root": ids[root], "links": links.astype(np.int64)})

    return compare


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The links and the component of every embedding, at a cosine of 0.95 or more.

    One row per vector: ``vec_id, n_links, component_id, kept``.
    """
    return embedding_links(spark.read.parquet(f"{folder}/embeddings.parquet"))
