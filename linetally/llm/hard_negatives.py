"""Hard negatives: rows of another label that an anchor finds nearly as similar as its best rows of the same label.

Every anchor meets every row, in blocks of both that tasks compare on their own.
Most rows can't matter to an anchor, and summaries tell so before the full inner
product is taken: each block keeps the mean and the deviation (the length of
what remains after taking off the mean) of every segment of its vectors. Over a segment, the inner product lies
within the product of the deviations around its length times the product of the
means. Rows whose bounds rule them out are dropped, the segments are halved, and
so on; what is left gets exact scores. Bounds only save work: results are exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.vectors import block_count, in_blocks, is_finite_vector, matrix, whole_numbers
from linetally.session import materialize

POSITIVES, NEGATIVES, LOW_PERCENT, HIGH_PERCENT, SCALE = 5, 3, 50, 95, 256
BLOCK_ROWS, ANCHORS_AT_ONCE = 10_000, 32
# Segments per vector, coarse to fine.
SEGMENTS = (4, 16)
# Inner products stay exact in double precision, and bounds within half a unit, below this size of a component.
COMPONENT_LIMIT = 1 << 20


class Block:
    """Vectors with the mean and deviation of their segments at every level."""

    def __init__(self, vectors: pa.ChunkedArray, width: int):
        self.vectors = matrix(vectors, -(-width // SEGMENTS[-1]) * SEGMENTS[-1])
        self.summaries = []
        for segments in SEGMENTS:
            cut = self.vectors.reshape(len(self.vectors), segments, self.vectors.shape[1] // segments)
            means = cut.mean(axis=2)
            self.summaries.append((means, np.sqrt(((cut - means[:, :, None]) ** 2).sum(axis=2)), cut.shape[2]))

    def scores(self, own: slice, rows: Block, others: np.ndarray, needed: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """``(left, scores)``: the ``others`` that bounds don't rule out for all ``own`` vectors, and exact scores with them."""
        for (means, deviations, length), (row_means, row_deviations, _) in zip(self.summaries, rows.summaries, strict=True):
            middle = length * (means[own] @ row_means[others].T)
            spread = deviations[own] @ row_deviations[others].T + 0.5
            others = others[needed(middle - spread, middle + spread).any(axis=0)]
        return others, self.vectors[own] @ rows.vectors[others].T


def largest(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, column)`` of the ``count`` largest finite scores of each row; of equal ones the first columns stay."""
    if scores.shape[1] > count:
        least = np.partition(scores, scores.shape[1] - count, axis=1)[:, scores.shape[1] - count, None]
        row, column = np.nonzero((scores >= least) & np.isfinite(scores))
    else:
        row, column = np.nonzero(np.isfinite(scores))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < count], column[place < count]


def _same_label_runs(labels: np.ndarray) -> list[slice]:
    """Short runs of equal labels in sorted ``labels``."""
    edges = np.flatnonzero(np.r_[True, labels[1:] != labels[:-1], True])
    return [slice(i, min(i + ANCHORS_AT_ONCE, stop)) for start, stop in zip(edges[:-1], edges[1:], strict=True) for i in range(start, stop, ANCHORS_AT_ONCE)]


def _best_positives(width: int, count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if anchors.num_rows and rows.num_rows:
            anchors, rows = anchors.sort_by("label"), rows.sort_by("id")
            anchor_ids, ids, labels, row_labels = (t.column(c).to_numpy() for t, c in ((anchors, "id"), (rows, "id"), (anchors, "label"), (rows, "label")))
            anchor_block, row_block = Block(anchors.column("vector"), width), Block(rows.column("vector"), width)
            for run in _same_label_runs(labels):
                others = np.flatnonzero(row_labels == labels[run.start])

                def among_best(low: np.ndarray, high: np.ndarray) -> np.ndarray:
                    # One more than asked for, since the anchor itself may be among them.
                    kth = low.shape[1] - count - 1
                    return high >= np.partition(low, kth, axis=1)[:, kth, None] if kth > 0 else high == high

                others, scores = anchor_block.scores(run, row_block, others, among_best)
                scores[anchor_ids[run, None] == ids[others]] = -np.inf
                anchor, row = largest(scores, count)
                found.append((anchor_ids[run][anchor], ids[others][row], scores[anchor, row].astype(np.int64)))
        return pa.table(dict(zip(("anchor_id", "positive_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return compare


def _best_negatives(width: int, count: int, low_percent: int, high_percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 5]
        if anchors.num_rows and rows.num_rows:
            anchors, rows = anchors.sort_by("label"), rows.sort_by("id")
            anchor_ids, ids, labels, row_labels = (t.column(c).to_numpy() for t, c in ((anchors, "id"), (rows, "id"), (anchors, "label"), (rows, "label")))
            anchor_block, row_block = Block(anchors.column("vector"), width), Block(rows.column("vector"), width)
            positives = anchors.column("positives").combine_chunks()
            most = int(positives.value_lengths().to_numpy().max())
            positive_ids, positive_scores = (matrix(pa.ListArray.from_arrays(positives.offsets, positives.values.field(f)), most, np.int64) for f in ("id", "score"))
            known = np.arange(most) < positives.value_lengths().to_numpy()[:, None]
            for run in _same_label_runs(labels):
                least = np.where(known[run], low_percent * positive_scores[run], np.iinfo(np.int64).max)
                most_allowed = np.where(known[run], high_percent * positive_scores[run], np.iinfo(np.int64).min)

                def in_reach(low: np.ndarray, high: np.ndarray) -> np.ndarray:
                    return (100 * high >= least.min(axis=1)[:, None]) & (100 * low <= most_allowed.max(axis=1)[:, None])

                others, scores = anchor_block.scores(run, row_block, np.flatnonzero(row_labels != labels[run.start]), in_reach)
                for i in range(most):
                    fitting = np.where((100 * scores >= least[:, i, None]) & (100 * scores <= most_allowed[:, i, None]), scores, -np.inf)
                    anchor, row = largest(fitting, count)
                    found.append((anchor_ids[run][anchor], positive_ids[run][anchor, i], positive_scores[run][anchor, i], ids[others][row], scores[anchor, row].astype(np.int64)))
        columns = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pa.table(dict(zip(columns, map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return compare


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    low_percent: int = LOW_PERCENT,
    high_percent: int = HIGH_PERCENT,
    scale: int = SCALE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Scores are inner products of ``floor(scale * x)``. The positives of an anchor
    are its best ``positives`` other rows of the same label; the negatives of a
    positive are the best ``negatives`` rows of other labels whose score lies
    between ``low_percent`` and ``high_percent`` of the positive's. Ties go to the
    smaller id. Pairs without negatives give no row, nor does an empty table.

    Ids and labels are whole numbers. Rows with a null id or label, or a vector that is null or holds
    nulls or non-finite numbers, take no part. Ids are meant to be unique; rows
    with the anchor's id are never its positives, and of anchors with equal ids
    one is taken. Vectors of different widths are filled up with zeros.
    """
    usable = is_finite_vector(F.col(vector_column)) & F.col(id_column).isNotNull() & F.col(label_column).isNotNull()
    whole = whole_numbers(F.col(vector_column), scale, COMPONENT_LIMIT)
    vectors = materialize(
        rows.where(usable).select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("is_anchor"))
    )
    count, width, anchor_count = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count_if("is_anchor")).first()
    anchors = vectors.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = materialize(anchors.select("id", "row.label", "row.vector"))
    row_blocks, anchor_blocks = block_count(count, block_rows), block_count(anchor_count, block_rows)
    dealt_rows = in_blocks(vectors.select(*[F.col(c).alias(c) for c in ("id", "label", "vector")]), "id", "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy("anchor_block", "row_block")

    def meet(of: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        dealt = in_blocks(of, "id", "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy("anchor_block", "row_block")
        return dealt.cogroup(dealt_rows).applyInArrow(compare, schema)

    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    best = meet(anchors, _best_positives(width, positives), "anchor_id long, positive_id long, score long")
    best = best.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= positives)
    chosen = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), "score")).alias("positives"))

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = meet(anchors.join(chosen, "id"), _best_negatives(width, negatives, low_percent, high_percent), schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, among all embeddings.

    Where an id is divisible by 7, the next label (of ten) is taken, so that
    similar rows of other labels exist. Columns as in :func:`hard_negatives`.
    """
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", label), is_anchor=F.col("vec_id") % 50 == 0)
