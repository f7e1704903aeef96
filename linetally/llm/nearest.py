"""Approximate nearest neighbours by inner product: inverted lists, scanned a few dimensions at a time.

One extra component makes all vectors equally long, so that a larger inner
product means a smaller distance. Every row belongs to the list of its nearest
centre; a query looks into the lists whose centres are nearest to it. The
centres come from a bounded sample, and so does the number of lists a query
needs: the fewest that hold nearly all neighbours of sampled queries.

Within a list, vectors are turned by a random rotation and kept as blocks of
columns. After each block the distance so far is an estimate of the whole one,
and a hypothesis test abandons the rows that are very unlikely to come closer
than the neighbours already found. Survivors are scored exactly, on the original
vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.vectors import is_finite_vector, matrix
from linetally.session import materialize

NEIGHBOURS = 20
# Centres are fitted on at most this many rows; there is one for every LIST_ROWS rows, MOST_LISTS at most.
SAMPLE_ROWS, LIST_ROWS, MOST_LISTS, ROUNDS = 60_000, 4_000, 2_048, 8
# Sampled queries, and the share of their neighbours that the searched lists must hold.
TRIAL_QUERIES, WANTED_SHARE = 500, 0.98
BLOCK_ROWS, COLUMN_BLOCKS = 16_000, 4
# A row is abandoned when its distance so far is this many deviations above what a near enough row would show.
CERTAINTY = 3.3
# Rows scored first, as a multiple of the neighbours wanted.
FIRST_SCORED = 10


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """``vectors`` with one more component that makes them all ``longest`` long."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))])


def by_distance(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres, without the points' own lengths."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def squared_lengths(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


class Lists:
    """Centres of the lists, and how many of them a query has to search."""

    def __init__(self, sample: np.ndarray, wanted: int, neighbours: int, scale: float, longest: float, seed: int = 29):
        self.scale, self.longest, self.width = scale, longest, sample.shape[1]
        points, random = lifted(sample / scale, longest), np.random.default_rng(seed)
        count = int(np.clip(min(wanted, len(points) // 25), 1, MOST_LISTS))
        self.centres = points[random.permutation(len(points))[:count]]
        for _ in range(ROUNDS):
            home = self.nearest(points)
            sums = np.zeros_like(self.centres)
            np.add.at(sums, home, points)
            sizes = np.bincount(home, minlength=count)[:, None]
            self.centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), self.centres)
        self.searched = self._needed(points, self.nearest(points), neighbours)

    def nearest(self, points: np.ndarray) -> np.ndarray:
        return np.concatenate([by_distance(points[i : i + 10_000], self.centres).argmin(axis=1) for i in range(0, len(points), 10_000)] or [np.zeros(0, np.int64)])

    def _needed(self, points: np.ndarray, home: np.ndarray, neighbours: int) -> int:
        """The fewest lists that hold the wanted share of the neighbours that sampled queries have in the sample."""
        places = []
        for i in range(min(TRIAL_QUERIES, len(points))):
            query = self.as_queries(points[i : i + 1, :-1])
            scores = points @ query[0]
            scores[i] = -np.inf
            near = np.argpartition(-scores, min(neighbours, len(scores) - 1))[:neighbours]
            place = np.argsort(np.argsort(by_distance(query, self.centres)[0]))
            places.append(place[home[near]])
        places = np.sort(np.concatenate(places))
        return int(places[int(np.ceil(WANTED_SHARE * len(places))) - 1]) + 1

    def as_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Queries keep their direction only: their length changes no order. Their extra component is zero."""
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.column_stack([vectors / np.where(lengths > 0, lengths, 1) * self.longest, np.zeros(len(vectors))])

    def home_list(self) -> Callable[[pa.Array], pa.Array]:
        def find(vectors: pa.Array) -> pa.Array:
            return pa.array(self.nearest(lifted(matrix(vectors, self.width) / self.scale, self.longest)), pa.int32())

        find.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
        return find

    def searched_lists(self) -> Callable[[pa.Array], pa.Array]:
        def find(vectors: pa.Array) -> pa.Array:
            distances = by_distance(self.as_queries(matrix(vectors, self.width) / self.scale), self.centres)
            near = np.argsort(distances, axis=1, kind="stable")[:, : self.searched].astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(np.arange(len(near) + 1) * near.shape[1], pa.int32()), pa.array(near.ravel()))

        find.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
        return find


class ScannedList:
    """The rows of one list as blocks of rotated columns, each row's blocks adding up to its distance."""

    def __init__(self, vectors: np.ndarray, lists: Lists, seed: int = 31):
        width = vectors.shape[1]
        self.lists, self.vectors = lists, vectors
        self.rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))[0]
        points = lifted(vectors / lists.scale, lists.longest)
        turned = points[:, :-1] @ self.rotation
        edges = np.unique(np.linspace(0, width, COLUMN_BLOCKS + 1).astype(int))
        self.spans = [slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        self.columns = [np.ascontiguousarray(turned[:, span]) for span in self.spans]
        self.squares = [squared_lengths(columns) for columns in self.columns]
        self.extra = points[:, -1] ** 2

    def part(self, block: int, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """What a block of columns adds to the squared distances between a query and some rows."""
        part, columns = query[self.spans[block]], self.columns[block]
        products = (columns @ part)[rows] if 4 * len(rows) > len(columns) else columns[rows] @ part
        return self.squares[block][rows] + part @ part - 2 * products

    def near(self, query: np.ndarray, count: int) -> np.ndarray:
        """The rows that may be among the ``count`` nearest to a rotated query."""
        left, width = np.arange(len(self.vectors)), len(query)
        if len(left) <= count:
            return left
        sofar = self.part(0, query, left)
        # The rows that start out nearest give a distance that a neighbour must not exceed.
        first = np.argpartition(sofar + self.extra, min(FIRST_SCORED * count, len(left)) - 1)[: FIRST_SCORED * count]
        whole = self.extra[first] + sofar[first] + sum(self.part(block, query, first) for block in range(1, len(self.spans)))
        rounding = 1e-12 * width * self.lists.longest**2
        limit = np.partition(whole, count - 1)[count - 1] + rounding
        for block, span in enumerate(self.spans):
            if block:
                sofar = sofar + self.part(block, query, left)
            # Of a squared length r, the first d of w randomly turned components hold r * d / w on average.
            share = span.stop / width
            expected = min(1.0, share + CERTAINTY * np.sqrt(2 * share * (1 - share) / (width + 2)))
            keep = sofar <= (limit - self.extra[left]) * expected + rounding
            left, sofar = left[keep], sofar[keep]
        return left


def inner_products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products summed from the first component to the last, so equal vectors get equal scores."""
    return np.add.reduce(np.ascontiguousarray((rows * query).T), axis=0)


def _search(lists: Lists, count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if queries.num_rows and rows.num_rows:
            rows = rows.sort_by("id")
            ids, query_ids = rows.column("id").to_numpy(), queries.column("id").to_numpy()
            scanned = ScannedList(matrix(rows.column("vector"), lists.width), lists)
            originals = matrix(queries.column("vector"), lists.width)
            turned = lists.as_queries(originals / lists.scale)[:, :-1] @ scanned.rotation
            for query_id, original, query in zip(query_ids, originals, turned, strict=True):
                # One more than asked for, since the query itself may be among them.
                near = scanned.near(query, count + 1)
                near = near[ids[near] != query_id]
                scores = inner_products(scanned.vectors[near], original)
                best = np.argsort(-scores, kind="stable")[:count]
                found.append((np.full(len(best), query_id), ids[near[best]], scores[best]))
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return search


def nearest_by_inner_product(rows: DataFrame, is_query: Column, id_column: str = "vec_id", vector_column: str = "embedding", count: int = NEIGHBOURS, list_rows: int = LIST_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(query_id, rank, <id_column>, score)``: the ``count`` rows with the largest inner product found for each query.

    Queries are the rows for which ``is_query`` holds; a query is not its own
    neighbour. Ties go to the smaller id, and identical vectors in any number are
    complete: of each distinct vector, only the smallest ids can be among the
    nearest, and only those are searched. With fewer rows than asked for, all of
    those found are returned. Rows with a null id, or a vector that is null, zero or
    holds nulls or non-finite numbers, take no part; an empty table gives no rows.
    Ids are whole numbers and meant to be unique; vectors of different widths are filled up with zeros.
    """
    vector = F.col(vector_column).cast("array<double>")
    usable = is_finite_vector(F.col(vector_column)) & F.exists(vector, lambda x: x != 0) & F.col(id_column).isNotNull()
    vectors = rows.where(usable).select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("is_query"))
    of_copies = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    # A query and its `count` neighbours: no vector is needed more often.
    searched = materialize(vectors.withColumn("copy", F.row_number().over(of_copies)).where(F.col("copy") <= count + 1).select("id", "vector"))

    size = F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double"))))
    total, width, scale = searched.agg(F.count("*"), F.max(F.size("vector")), F.max(size)).first()
    if not total:
        return searched.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias(id_column), F.lit(0.0).alias("score"))
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + (x.cast("double") / scale) * (x.cast("double") / scale))
    longest = searched.agg(F.sqrt(F.max(squares))).first()[0]
    sample = searched.orderBy(F.xxhash64("id", F.lit("centres"))).limit(SAMPLE_ROWS).select("vector").toArrow()
    lists = Lists(matrix(sample.column(0), width), total // list_rows, count, scale, longest)

    placed = materialize(searched.withColumn("list", F.arrow_udf(lists.home_list(), "int")("vector")))
    # At most MOST_LISTS sizes; long lists are cut into blocks that tasks search on their own.
    blocks = placed.groupBy("list").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    dealt_rows = placed.join(F.broadcast(blocks), "list").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    queries = vectors.where("is_query").select("id", "vector", F.explode(F.arrow_udf(lists.searched_lists(), "array<int>")("vector")).alias("list"))
    met = queries.join(F.broadcast(blocks), "list").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = met.select("id", "vector", "list", "block").groupBy("list", "block").cogroup(dealt_rows.select(*[F.col(c).alias(c) for c in ("id", "vector", "list", "block")]).groupBy("list", "block"))
    found = pairs.applyInArrow(_search(lists, count), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one: ``query_id, rank, vec_id, score``."""
    return nearest_by_inner_product(spark.read.parquet(f"{folder}/embeddings.parquet"), is_query=F.col("vec_id") % 20 == 0)
