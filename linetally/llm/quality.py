"""Text quality by a generalised additive model with pairwise interactions.

A text is described by a few plain measures: how often characters and words
repeat, how much of it is upper case, digits, marks, and so on. The model is a
sum of lookup tables, one per measure and one per chosen pair of measures. They
are learned by boosting: measures take turns, and in each turn a tree with a few
leaves over that one measure is fitted to what the tables so far get wrong, and
added to its table. Scoring is therefore one table lookup per measure, for whole
batches at once, and every table can be read on its own.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.recurrent import sigmoid
from linetally.llm.samples import balanced_sample, id_share
from linetally.llm.textarrays import span_hashes, text_bytes, text_slices, word_spans
from linetally.llm.toxicity import labelled_documents

MEASURES = (
    "log_words",
    "mean_word_bytes",
    "distinct_words",
    "repeated_neighbours",
    "upper_case",
    "digits",
    "marks",
    "marks_at_word_end",
    "words_of_marks",
    "most_marks_in_a_row",
    "line_ends",
)
BINS, PAIR_BINS = 32, 8
THRESHOLD = 0.3

_UPPER, _DIGIT, _LINE = (np.zeros(256, dtype=bool) for _ in range(3))
_UPPER[ord("A") : ord("Z") + 1] = True
_DIGIT[ord("0") : ord("9") + 1] = True
_LINE[ord("\n")] = True
_MARK = np.array([0x21 <= b < 0x7F and not chr(b).isalnum() for b in range(256)])


def measures(texts: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` per text; all are 0 for a text without words."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    words, sizes = np.maximum(np.diff(first), 1), np.maximum(np.diff(offsets), 1)
    hashes, owner = span_hashes(data, starts, ends), np.repeat(np.arange(len(texts)), np.diff(first))

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags)))
        return total[bounds[1:]] - total[bounds[:-1]]

    order = np.lexsort((hashes, owner))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (owner[order[1:]] != owner[order[:-1]])
    neighbours = np.zeros(len(hashes), dtype=bool)
    neighbours[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    marks = _MARK[data]
    marked = np.concatenate(([0], np.cumsum(marks)))
    in_word = marked[ends] - marked[starts]
    most = np.zeros(len(texts))
    np.maximum.at(most, owner, np.minimum(in_word, 8))
    columns = [
        np.log1p(np.diff(first)),
        per_text(~np.isin(data, (0x20, 0x0A)), offsets) / words,
        per_text(new, first) / words,
        per_text(neighbours, first) / words,
        per_text(_UPPER[data], offsets) / sizes,
        per_text(_DIGIT[data], offsets) / sizes,
        per_text(marks, offsets) / sizes,
        per_text(in_word >= 2, first) / words,
        per_text(in_word == ends - starts, first) / words,
        most,
        per_text(_LINE[data], offsets) / words,
    ]
    return np.stack(columns, axis=1) * (np.diff(first) > 0)[:, None]


class AdditiveModel:
    """Lookup tables over binned measures and pairs of them; their sum is the log odds of label 1."""

    def __init__(self, rounds: int = 150, rate: float = 0.1, pairs: int = 6):
        self.rounds, self.rate, self.pair_count = rounds, rate, pairs
        self.base, self.cuts, self.tables, self.pairs, self.pair_tables = 0.0, np.zeros((0, BINS - 1)), np.zeros((0, BINS)), [], np.zeros((0, PAIR_BINS**2))

    def fit(self, values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
        """Learns from one row of measures, a label 0 or 1 and a weight per text."""
        share = min(max(float(np.average(labels, weights=weights)), 0.01), 0.99)
        self.base = float(np.log(share / (1 - share)))
        self.cuts = np.quantile(values, np.arange(1, BINS) / BINS, axis=0).T
        self.tables = np.zeros((values.shape[1], BINS))
        bins, total = self._bins(values), np.full(len(labels), self.base)
        for _ in range(self.rounds):
            for i in range(values.shape[1]):
                total += self._boost(self.tables[i], bins[:, i], labels, weights, total, leaves=3)
        # Pairs are ranked by how much error a table over both would still remove.
        coarse = bins * PAIR_BINS // BINS
        codes = {pair: coarse[:, pair[0]] * PAIR_BINS + coarse[:, pair[1]] for pair in combinations(range(values.shape[1]), 2)}
        wrong, gain = weights * (labels - sigmoid(total)), {}
        for pair, code in codes.items():
            gain[pair] = (np.bincount(code, weights=wrong) ** 2 / (np.bincount(code, weights=weights) + 1)).sum()
        self.pairs = sorted(gain, key=gain.get, reverse=True)[: self.pair_count]
        self.pair_tables = np.zeros((len(self.pairs), PAIR_BINS**2))
        for _ in range(self.rounds // 3):
            for table, pair in zip(self.pair_tables, self.pairs, strict=True):
                total += self._boost(table, codes[pair], labels, weights, total, leaves=4)

    def _boost(self, table: np.ndarray, code: np.ndarray, labels: np.ndarray, weights: np.ndarray, total: np.ndarray, leaves: int) -> np.ndarray:
        """Adds one shallow tree over the bins to ``table`` and returns what it adds to each row."""
        chance = sigmoid(total)
        wrong = np.bincount(code, weights=weights * (labels - chance), minlength=len(table))
        curve = np.bincount(code, weights=weights * chance * (1 - chance), minlength=len(table))
        bounds = [0, len(table)]
        for _ in range(leaves - 1):
            best = (1e-9, 0)
            for low, high in zip(bounds[:-1], bounds[1:], strict=True):
                left, under = np.cumsum(wrong[low:high])[:-1], np.cumsum(curve[low:high])[:-1]
                if len(left):
                    rest, beside = wrong[low:high].sum() - left, curve[low:high].sum() - under
                    gains = left**2 / (under + 1) + rest**2 / (beside + 1) - (left + rest) ** 2 / (under + beside + 1)
                    best = max(best, (float(gains.max()), low + 1 + int(gains.argmax())))
            if best[1]:
                bounds = sorted({*bounds, best[1]})
        heads = np.array(bounds[:-1])
        leaf = self.rate * np.add.reduceat(wrong, heads) / (np.add.reduceat(curve, heads) + 1)
        added = np.repeat(leaf, np.diff(bounds))
        table += added
        return added[code]

    def _bins(self, values: np.ndarray) -> np.ndarray:
        columns = [np.searchsorted(cuts, column, side="left") for cuts, column in zip(self.cuts, values.T, strict=True)]
        return np.stack(columns, axis=1)

    def scores(self, values: np.ndarray) -> np.ndarray:
        """The probability of label 1 per row of measures."""
        total = np.full(len(values), self.base)
        if len(self.cuts):
            bins = self._bins(values)
            coarse = bins * PAIR_BINS // BINS
            for i, table in enumerate(self.tables):
                total += table[bins[:, i]]
            for table, (a, b) in zip(self.pair_tables, self.pairs, strict=True):
                total += table[coarse[:, a] * PAIR_BINS + coarse[:, b]]
        return sigmoid(total)


def train_quality_model(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", per_label: int = 10_000) -> AdditiveModel:
    """A model fitted on the measures of about ``per_label`` texts of each label, both labels weighing alike.

    Only measures reach the driver, never texts. Rows without a label teach
    nothing; without any, every text scores one half.
    """
    sample = balanced_sample(labelled.where(F.col(label_column).isin(0, 1)), label_column, id_column, per_label)
    rows = sample.select(F.arrow_udf(_measured, "array<double>")(text_column).alias("measures"), F.col(label_column).alias("label")).collect()
    model = AdditiveModel()
    if rows:
        labels = np.array([r.label for r in rows], dtype=np.float64)
        model.fit(np.array([r.measures for r in rows]), labels, len(labels) / 2 / np.maximum(np.bincount(labels.astype(int), minlength=2), 1)[labels.astype(int)])
    return model


def _measured(texts: pa.Array) -> pa.Array:
    parts = [measures(part.column(0)) for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]))]
    return pa.array(list(np.concatenate([np.zeros((0, len(MEASURES))), *parts])), pa.list_(pa.float64()))


_measured.__annotations__ = {"texts": pa.Array, "return": pa.Array}


def quality(text: Column | str, model: AdditiveModel) -> Column:
    """The quality of a whole text, 0 to 1; a null text counts as empty."""
    return F.arrow_udf(_scorer(model), "double")(text)


def _scorer(model: AdditiveModel) -> Callable[[pa.Array], pa.Array]:
    def score(texts: pa.Array) -> pa.Array:
        parts = text_slices(pa.RecordBatch.from_arrays([texts], ["text"]))
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(measures(part.column(0))) for part in parts)]))

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return score


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones.

    One row per document: ``doc_id, held_out, score, predicted``. ``held_out``
    marks the fifth that nothing was learned from.
    """
    held_out = id_share("doc_id", 5) == 0
    model = train_quality_model(labelled_documents(spark, folder, "quality", held_out=held_out))
    scored = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", held_out.alias("held_out"), quality("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
