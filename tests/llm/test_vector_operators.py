"""Vector codes, hard negatives and nearest neighbours against brute-force versions, on small made-up vectors."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linetally.llm import hard_negatives, nearest, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, score string, id int, vector string"
WIDTH = 16


@pytest.fixture(scope="module")
def rows():
    """Clusters, a vector that a third of the rows repeat, different lengths, and rows that can't be used."""
    random = np.random.default_rng(3)
    centres = random.standard_normal((12, WIDTH))
    vectors = centres[random.integers(12, size=900)] + 0.4 * random.standard_normal((900, WIDTH))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) * random.uniform(0.8, 1.2, (900, 1))
    vectors[::3] = vectors[0]
    made = [(i, [float(x) for x in v], int(random.integers(10))) for i, v in enumerate(vectors.astype(np.float32))]
    made += [(1000, None, 1), (1050, [None] * WIDTH, 1), (1100, [math.nan] + [1.0] * (WIDTH - 1), 2), (1150, [math.inf] * WIDTH, 2), (1200, [0.0] * WIDTH, None)]
    return [(*row, "extra", 1, "extra") for row in made]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def finite(rows):
    return [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]


def lloyd(vectors, parts, entries, rounds):
    """Codebooks, codes and errors by full distance tables."""
    cut = np.split(vectors, parts, axis=1)
    books = [part[:entries].copy() for part in cut]
    for _ in range(rounds):
        for part, book in zip(cut, books, strict=True):
            nearest_entry = ((part[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
            for entry in set(nearest_entry):
                mine = part[nearest_entry == entry]
                book[entry] = mine.sum(axis=0) // len(mine)
    distances = [((part[:, None] - book) ** 2).sum(axis=2) for part, book in zip(cut, books, strict=True)]
    return np.array(books), np.array([d.argmin(axis=1) for d in distances]).T, sum(d.min(axis=1) for d in distances)


def test_codes_equal_full_distance_tables(table, rows):
    kept = finite(rows)
    books, codes, errors = lloyd(np.floor(4096 * np.array([r[1] for r in kept])).astype(np.int64), 4, 16, 6)
    found = vector_codes.learn_codebooks(table, parts=4)
    assert np.array_equal(found, books)
    coded = vector_codes.encode_vectors(table, found, keep=("vec_id", "score"))
    assert coded.columns == ["vec_id", "score", "code", "error"]
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in coded.collect()) == [(r[0], bytes(c.tolist()), e) for r, c, e in zip(kept, codes, errors, strict=True)]


def test_shared_distances_equal_separate_ones():
    random = np.random.default_rng(5)
    parts = random.integers(-3, 4, (500, 5))
    parts, entries = parts[np.lexsort(parts.T[::-1])], random.integers(-3, 4, (7, 5))
    separate = ((parts[:, None] - entries) ** 2).sum(axis=2)
    entry, distance = vector_codes.nearest_entries(parts, entries)
    assert entry.tolist() == separate.argmin(axis=1).tolist() and distance.tolist() == separate.min(axis=1).tolist()


def test_codes_of_few_uneven_and_large_vectors(spark):
    few = spark.createDataFrame([(None, [1.0, 2.0, 3.0], 1), (2, [-0.5], 1), (2, [-0.5], None), (4, [], 1)], "vec_id long, embedding array<double>, label int")
    books = vector_codes.learn_codebooks(few, parts=2)
    assert books.shape == (2, 4, 2)
    assert {r.error for r in vector_codes.encode_vectors(few, books).collect()} == {0}
    empty = few.limit(0)
    assert vector_codes.encode_vectors(empty, vector_codes.learn_codebooks(empty)).count() == 0
    with pytest.raises(Exception, match="too large for exact sums"):
        vector_codes.learn_codebooks(spark.createDataFrame([(1, [1e9])], "vec_id long, embedding array<double>"))


def mined(rows, every):
    """Hard negatives by full score tables."""
    kept = [r for r in finite(rows) if r[2] is not None]
    ids, labels = np.array([r[0] for r in kept]), np.array([r[2] for r in kept])
    vectors, found = np.floor(256 * np.array([r[1] for r in kept])).astype(np.int64), []
    for anchor in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[anchor]
        order = np.argsort(-scores, kind="stable")
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
            fitting = [i for i in order if labels[i] != labels[anchor] and 50 * scores[positive] <= 100 * scores[i] <= 95 * scores[positive]]
            found += [(ids[anchor], ids[positive], rank, ids[i], scores[positive], scores[i]) for rank, i in enumerate(fitting[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [10_000, 100])
def test_hard_negatives_equal_full_score_tables(table, rows, block_rows):
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 9 == 0, block_rows=block_rows)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == mined(rows, 9)


def test_segment_bounds_hold_every_score():
    import pyarrow as pa

    vectors = np.random.default_rng(7).integers(-256, 257, (60, WIDTH))
    block = hard_negatives.Block(pa.chunked_array([pa.array(vectors.tolist())]), WIDTH)
    scores, checked = vectors @ vectors.T, []

    def inside(low, high):
        checked.append(((low <= scores) & (scores <= high)).all())
        return low <= high

    left, exact = block.scores(slice(None), block, np.arange(60), inside)
    assert checked == [True, True] and len(left) == 60 and np.array_equal(exact, scores)


def test_hard_negatives_of_odd_tables(spark, table):
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 2 == 0).count() == 0
    one_label = table.where("label = 1")
    assert hard_negatives.hard_negatives(one_label, F.col("vec_id") % 2 == 0).count() == 0
    repeated = spark.createDataFrame([(2, [1.0], 1), (2, [1.0], 1), (3, [1.0], 1), (4, [0.9], 2)], "vec_id long, embedding array<double>, label int")
    assert [tuple(r) for r in hard_negatives.hard_negatives(repeated, F.col("vec_id") == 2).collect()] == [(2, 3, 1, 4, 65536, 58880)]


def neighbours(rows, every, count):
    """Nearest neighbours by full score tables, with scores summed from the first component to the last."""
    kept = [r for r in finite(rows) if any(r[1])]
    ids, columns, found = np.array([r[0] for r in kept]), np.array([r[1] for r in kept]).T.copy(), {}
    for query in np.flatnonzero(ids % every == 0):
        scores = sum(column * column[query] for column in columns)
        order = [i for i in np.argsort(-scores, kind="stable") if i != query][:count]
        found[int(ids[query])] = [(int(ids[i]), float(scores[i])) for i in order]
    return found


@pytest.mark.parametrize(("list_rows", "block_rows"), [(4_000, 16_000), (60, 40)])
def test_nearest_neighbours_are_found(table, rows, list_rows, block_rows):
    result = nearest.nearest_by_inner_product(table, F.col("vec_id") % 20 == 0, count=20, list_rows=list_rows, block_rows=block_rows)
    assert result.columns == ["query_id", "rank", "vec_id", "score"]
    found, wanted = {}, neighbours(rows, 20, 20)
    for query, rank, row, score in sorted(map(tuple, result.collect())):
        found.setdefault(query, []).append((row, score))
        assert rank == len(found[query])
    assert found.keys() == wanted.keys() and {len(x) for x in found.values()} == {20}
    shared = Counter(len({*found[query]} & {*wanted[query]}) for query in wanted)
    assert sum(n * times for n, times in shared.items()) >= 0.95 * 20 * len(wanted)


def test_neighbours_of_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5]), (3, [0.5]), (None, [1.0]), (4, [])], "vec_id long, embedding array<double>")
    found = nearest.nearest_by_inner_product(few, F.col("vec_id") < 3)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 0.5), (1, 2, 3, 0.5), (2, 1, 1, 0.5), (2, 2, 3, 0.25)]
    assert nearest.nearest_by_inner_product(few.limit(0), F.col("vec_id") < 3).count() == 0
