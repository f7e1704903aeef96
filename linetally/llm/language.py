"""Language identification by a bidirectional recurrent network over bytes.

The network reads the UTF-8 bytes of a text in both directions and gives every
position its own language probabilities; the document takes their mean over all
positions. Texts are cut into segments that run side by side, so every byte of
a long text counts and memory stays the same.

The network is trained in numpy by backpropagation through time, on a few
passages of a bounded, per-language sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.recurrent import Adam, Trace, gate_table, initial, scan, softmax
from linetally.llm.samples import balanced_sample, id_share
from linetally.llm.textarrays import ragged_positions, text_bytes, text_slices

SEGMENT = 96
TOGETHER = 4096
UNDETERMINED = "und"


def segments(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(codes, owner, lengths)``: bytes of all texts as zero-padded columns of ``SEGMENT`` bytes, with the text and size of each."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    counts = -(-sizes // SEGMENT)
    owner = np.repeat(np.arange(len(sizes)), counts)
    begins = ragged_positions(np.zeros(len(counts), dtype=np.int64), counts) * SEGMENT
    lengths = np.minimum(sizes[owner] - begins, SEGMENT)
    places = np.arange(SEGMENT)[:, None]
    source = np.minimum(offsets[owner] + begins + places, max(len(data) - 1, 0))
    return np.where(places < lengths, data[source], 0) if len(data) else np.zeros((SEGMENT, 0), dtype=np.uint8), owner, lengths


class LanguageNetwork:
    """Byte inputs, two recurrent directions and a softmax over the languages at every position."""

    def __init__(self, languages: list[str], size: int = 12, seed: int = 7):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {f"{part}_{way}": initial(random, *shape) for way in ("ahead", "back") for part, shape in (("bytes", (256, 3 * size)), ("state", (3 * size, size)), ("out", (len(languages), size)))}
        self.weights["bias"] = np.zeros((len(languages), 1), dtype=np.float32)

    def fit(self, texts: list[str], labels: list[int], steps: int = 240, batch: int = 384, rate: float = 0.02, seed: int = 11) -> None:
        """Learns from every segment of ``texts``, drawn in random order."""
        codes, owner, lengths = segments(pa.array(texts, pa.string()))
        answers, random, optimizer = np.array(labels)[owner], np.random.default_rng(seed), Adam(self.weights, rate)
        for at in range(steps if len(owner) else 0):
            optimizer.rate = rate * (1 - at / steps) + 0.001
            rows = random.integers(0, len(owner), batch)
            optimizer.apply(self._gradients(codes[:, rows], lengths[rows], answers[rows]))

    def _gradients(self, codes: np.ndarray, lengths: np.ndarray, answers: np.ndarray) -> dict[str, np.ndarray]:
        w, traces, logits = self.weights, {}, self.weights["bias"]
        for way, order in (("ahead", 1), ("back", -1)):
            traces[way] = Trace(w[f"bytes_{way}"][codes[::order]].transpose(0, 2, 1), w[f"state_{way}"])
            logits = logits + w[f"out_{way}"] @ traces[way].outputs[::order]
        wrong = softmax(logits, axis=1)
        wrong[:, answers, np.arange(len(answers))] -= 1
        wrong *= (np.arange(SEGMENT)[:, None] < lengths)[:, None] / lengths.sum()
        found = {"bias": wrong.sum(axis=(0, 2))[:, None]}
        for way, order in (("ahead", 1), ("back", -1)):
            found[f"out_{way}"] = np.einsum("tcb,thb->ch", wrong[::order], traces[way].outputs)
            gates, found[f"state_{way}"] = traces[way].gradients(w[f"out_{way}"].T @ wrong[::order])
            inputs = np.zeros_like(w[f"bytes_{way}"])
            np.add.at(inputs, codes[::order].ravel(), gates.transpose(0, 2, 1).reshape(-1, gates.shape[1]))
            found[f"bytes_{way}"] = inputs
        return {k: v.astype(np.float32) for k, v in found.items()}

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One row of language probabilities per text, the mean over its bytes; an empty text gets equal ones."""
        codes, owner, lengths = segments(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(owner), TOGETHER):
            part = slice(start, start + TOGETHER)
            np.add.at(sums, owner[part], self._segment_sums(codes[:, part], lengths[part]))
        total = sums.sum(axis=1, keepdims=True)
        return np.where(total > 0, sums / np.maximum(total, 1e-9), 1 / len(self.languages))

    def _segment_sums(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        w, sums = self.weights, np.zeros((len(self.languages), codes.shape[1]), dtype=np.float32)
        ahead = [w["out_ahead"] @ state.T for state in scan(gate_table(w["bytes_ahead"]), w["state_ahead"], codes)]
        for state in scan(gate_table(w["bytes_back"]), w["state_back"], codes[::-1]):
            found = softmax(ahead.pop() + w["out_back"] @ state.T + w["bias"], axis=0)
            found *= len(ahead) < lengths
            sums += found
        return sums.T


def train_language_network(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", per_language: int = 600, passages: int = 4) -> LanguageNetwork:
    """A network for the languages of ``labelled``, from ``passages`` places of about ``per_language`` documents each.

    Rows without text or language teach nothing. Without any usable row the
    network knows no language.
    """
    usable = labelled.where(F.col(language_column).isNotNull() & (F.length(text_column) > 0))
    sample = balanced_sample(usable, language_column, id_column, per_language)
    size = 2 * SEGMENT
    last = F.greatest(F.length(text_column) - size, F.lit(0)) + 1
    places = [F.substring(text_column, (F.pmod(F.xxhash64(F.col(id_column), F.lit(i)), last) + 1).cast("int"), F.lit(size)) for i in range(passages)]
    rows = sample.select(F.col(language_column).alias("language"), F.explode(F.array(*places)).alias("passage")).collect()
    network = LanguageNetwork(sorted({r.language for r in rows}))
    network.fit([r.passage for r in rows], [network.languages.index(r.language) for r in rows])
    return network


def predicted_language(text: Column | str, network: LanguageNetwork) -> Column:
    """A struct ``(lang, score)``: the likeliest language of a whole text and its probability.

    A text that is null or has no letter is ``und`` with score 0.
    """
    column = F.col(text) if isinstance(text, str) else text
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not network.languages:
        return unknown
    return F.when(F.coalesce(column.rlike(r"\p{L}"), F.lit(False)), F.arrow_udf(_scorer(network), "lang string, score double")(column)).otherwise(unknown)


def _scorer(network: LanguageNetwork) -> Callable[[pa.Array], pa.Array]:
    def score(texts: pa.Array) -> pa.Array:
        found = [network.probabilities(part.column(0)) for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), limit=1_000_000)]
        table = np.concatenate([np.zeros((0, len(network.languages))), *found])
        best = table.argmax(axis=1)
        names = pa.array(network.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(table[np.arange(len(best)), best])], names=["lang", "score"])

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return score


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    One row per document: ``doc_id, held_out, lang_pred, score``. ``held_out``
    marks the quarter that nothing was learned from.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = id_share("doc_id", 4) == 2
    network = train_language_network(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), predicted_language("text", network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
