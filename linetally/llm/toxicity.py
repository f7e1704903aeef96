"""Toxicity scores by a bidirectional recurrent network with attention over character and word inputs.

A text is read in overlapping windows of words. Each word enters the network as
two learned vectors, one of the word and one of its character sequences, and as
the evidence that a bounded labelled sample holds for or against either of them.
Two recurrent directions run over the window, attention weighs its positions,
and the most toxic window decides for the text, so one insult in a long document
is enough. Training in numpy picks, again and again, each sample document's most
suspicious window: toxic ones must have one that stands out, clean ones none.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.recurrent import Adam, Trace, gate_table, initial, scan, sigmoid, softmax
from linetally.llm.samples import balanced_sample, id_share
from linetally.llm.textarrays import mix, ragged_positions, span_hashes, text_bytes, text_slices, word_spans

WINDOW, STRIDE = 32, 16
TOGETHER = 4096
# Bytes of text and distinct words handled at once; they bound temporary arrays, not what is found.
BYTES_TOGETHER, WORDS_TOGETHER = 500_000, 20_000
BUCKETS = 1 << 18
VECTORS = 1 << 12
# Character sequences of these byte lengths are looked at, at the start of a word and inside it.
SEQUENCES = (4, 5, 6)
THRESHOLD = 0.3


def character_sequences(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(owner, sequences)``: hashes of the character sequences of words that stand in ``data`` without gaps, word by word.

    A sequence at the start of a word counts a second time, under a hash of its own.
    """
    starts, owners, values = np.cumsum(lengths) - lengths, [], []
    for size in SEQUENCES:
        counts = np.maximum(lengths - size + 1, 0)
        begins = ragged_positions(starts, counts)
        hashes = span_hashes(data, begins, begins + size)
        owner = np.repeat(np.arange(len(starts), dtype=np.int32), counts)
        leading = begins == starts[owner]
        owners += [owner, owner[leading]]
        values += [hashes.astype(np.uint32), mix(hashes[leading]).astype(np.uint32)]
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return owner[order], np.concatenate(values)[order]


class HashedWords:
    """The distinct lower-cased words of some texts, where they stand, and the character sequences in each."""

    def __init__(self, texts: pa.Array):
        lowered = pa.RecordBatch.from_arrays([pc.utf8_lower(pc.fill_null(texts, ""))], ["text"])
        hashes, distinct, spelled, sizes, counts = [], [], [], [], [np.zeros(1, dtype=np.int64)]
        for part in text_slices(lowered, limit=BYTES_TOGETHER):
            data, offsets = text_bytes(part.column(0))
            starts, ends, first = word_spans(data, offsets)
            hashes.append(span_hashes(data, starts, ends))
            own, sample = np.unique(hashes[-1], return_index=True)
            distinct.append(own)
            sizes.append((ends - starts)[sample])
            spelled.append(data[ragged_positions(starts[sample], sizes[-1])])
            counts.append(np.diff(first))
        self.first = np.cumsum(np.concatenate(counts))
        none = np.zeros(0, dtype=np.uint64)
        self.words, sample = np.unique(np.concatenate([none, *distinct]), return_index=True)
        self.inverse = np.searchsorted(self.words, np.concatenate([none, *hashes]))
        lengths = np.concatenate([none.astype(np.int64), *sizes])
        self._find_sequences(np.concatenate([none.astype(np.uint8), *spelled]), (np.cumsum(lengths) - lengths)[sample], lengths[sample])

    def _find_sequences(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        parts = []
        for at in range(0, max(len(starts), 1), WORDS_TOGETHER):
            own = lengths[at : at + WORDS_TOGETHER]
            owner, values = character_sequences(data[ragged_positions(starts[at : at + WORDS_TOGETHER], own)], own)
            parts.append((owner + np.int32(at), values))
        self.owner, self.sequences = (np.concatenate(found) for found in zip(*parts))
        self.bounds = np.searchsorted(self.owner, np.arange(len(starts) + 1, dtype=np.int32))

    def sequences_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(sequences, counts)``: the character sequences of the given distinct words, one word after the other."""
        counts = self.bounds[words + 1] - self.bounds[words]
        return self.sequences[ragged_positions(self.bounds[words], counts)], counts

    def strongest(self, evidence: np.ndarray) -> np.ndarray:
        """For each distinct word, the highest evidence among its character sequences, 0 without any."""
        best = np.zeros(len(self.words), dtype=np.float32)
        np.maximum.at(best, self.owner, evidence[self.sequences % np.uint32(BUCKETS)])
        return best

    def means(self, vectors: np.ndarray, words: np.ndarray) -> np.ndarray:
        """For each of the given distinct words, the mean vector of its character sequences."""
        sequences, counts = self.sequences_of(words)
        total, some = np.zeros((len(words), vectors.shape[1]), dtype=np.float32), counts > 0
        if some.any():
            total[some] = np.add.reduceat(vectors[sequences % np.uint32(len(vectors))], (np.cumsum(counts) - counts)[some])
        return total / np.maximum(counts, 1)[:, None]


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(begins, lengths, owner)`` of the overlapping windows of every text; together they cover all its words."""
    sizes = np.diff(first)
    counts = np.where(sizes > 0, np.maximum(-(-(sizes - WINDOW) // STRIDE), 0) + 1, 0)
    owner = np.repeat(np.arange(len(sizes)), counts)
    inside = ragged_positions(np.zeros(len(counts), dtype=np.int64), counts) * STRIDE
    return first[owner] + inside, np.minimum(sizes[owner] - inside, WINDOW), owner


def tally(values: np.ndarray, documents: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Two rows of counts per hash bucket: the documents that hold it, and the toxic ones among them."""
    pairs = np.unique(documents.astype(np.uint64) * np.uint64(BUCKETS) + values % np.uint64(BUCKETS))
    buckets, toxic = (pairs % np.uint64(BUCKETS)).astype(np.int64), labels[(pairs // np.uint64(BUCKETS)).astype(np.int64)]
    return np.stack((np.bincount(buckets, minlength=BUCKETS), np.bincount(buckets, weights=toxic, minlength=BUCKETS)))


def evidence(counts: np.ndarray, share: float) -> np.ndarray:
    """For each hash bucket, how far its part of toxic documents lies beyond the usual ``share``, from -1 to 1.

    Values within three standard deviations count as chance and give 0, so a word
    that only one or two sample documents hold says nothing.
    """
    deviation = (counts[1] - share * counts[0]) / np.sqrt(share * (1 - share) * (counts[0] + 1))
    return (np.sign(deviation) * np.clip((np.abs(deviation) - 3) / 3, 0, 1)).astype(np.float32)


class ToxicityNetwork:
    """The trained tables, recurrent weights and attention, small enough to travel with every task.

    A network that has learned nothing finds nothing toxic: it scores every text 0.
    """

    def __init__(self, size: int = 8, vector: int = 4, seed: int = 5):
        random = np.random.default_rng(seed)
        self.words, self.sequences = (np.zeros(BUCKETS, dtype=np.float32) for _ in range(2))
        self.weights = {"word_vectors": 0.1 * initial(random, VECTORS, vector), "sequence_vectors": 0.1 * initial(random, VECTORS, vector)}
        for way in ("ahead", "back"):
            self.weights |= {f"in_{way}": initial(random, 3 * size, 2 * vector + 3), f"state_{way}": initial(random, 3 * size, size)}
            self.weights |= {f"attend_{way}": initial(random, 1, size), f"out_{way}": initial(random, 1, size)}
        self.weights["bias"] = np.zeros((1, 1), dtype=np.float32)
        self.trained = False

    def known(self, hashed: HashedWords) -> np.ndarray:
        """The evidence on each distinct word and on its character sequences, and a one."""
        places = hashed.words % np.uint64(BUCKETS)
        return np.stack((self.words[places], hashed.strongest(self.sequences), np.ones(len(places), dtype=np.float32)), axis=1)

    def inputs(self, hashed: HashedWords, known: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The input vectors of the given distinct words; the number after the last word gives zeros, for places beyond a text's end."""
        real = words[words < len(hashed.words)]
        learned = self.weights["word_vectors"][hashed.words[real] % np.uint64(VECTORS)], hashed.means(self.weights["sequence_vectors"], real)
        table = np.zeros((len(words), known.shape[1] + sum(v.shape[1] for v in learned)), dtype=np.float32)
        table[: len(real)] = np.concatenate((known[real], *learned), axis=1)
        return table

    def fit(self, texts: list[str], labels: list[int], rounds: int = 4, steps: int = 40, batch: int = 512, rate: float = 0.02) -> None:
        """Learns evidence from all texts, then the network from each one's most suspicious window of the moment.

        Without words in both toxic and clean texts there is nothing to learn.
        """
        answers, random, optimizer = np.array(labels, dtype=np.float64), np.random.default_rng(3), Adam(self.weights, rate)
        hashed = HashedWords(pa.array(texts, pa.large_string()))
        if len(np.unique(answers[np.diff(hashed.first) > 0])) < 2:
            return
        self.trained = True
        share = float(answers.mean())
        self.words, self.sequences = (evidence(counts, share) for counts in self._tallies(hashed, answers))
        known = self.known(hashed)
        begins, lengths, owner = windows(hashed.first)
        for turn in range(rounds):
            if turn == 0:
                gain = np.concatenate(([0], np.cumsum(known[hashed.inverse, :2].sum(axis=1))))
                scores = gain[begins + lengths] - gain[begins]
            else:
                scores = self._window_scores(hashed, known, begins, lengths)
            order = np.lexsort((-scores, owner))
            top = order[np.flatnonzero(np.diff(owner[order], prepend=-1))]
            clean = np.flatnonzero(answers[owner] == 0)
            for _ in range(steps):
                rows = np.concatenate((random.choice(top, batch), random.choice(clean, batch // 4)))
                optimizer.apply(self._gradients(hashed, known, begins[rows], lengths[rows], answers[owner[rows]]))
            optimizer.rate *= 0.7

    @staticmethod
    def _tallies(hashed: HashedWords, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the words and of the character sequences, some documents at a time so that memory stays small."""
        of_words, of_sequences = np.zeros((2, BUCKETS)), np.zeros((2, BUCKETS))
        for start in range(0, len(answers), 100):
            stop = min(start + 100, len(answers))
            words = hashed.inverse[hashed.first[start] : hashed.first[stop]]
            holder = np.repeat(np.arange(start, stop), np.diff(hashed.first[start : stop + 1]))
            of_words += tally(hashed.words[words], holder, answers)
            sequences, sizes = hashed.sequences_of(words)
            of_sequences += tally(sequences.astype(np.uint64), np.repeat(holder, sizes), answers)
        return of_words, of_sequences

    @staticmethod
    def _columns(hashed: HashedWords, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        places = np.arange(WINDOW)[:, None]
        source = np.minimum(begins + places, len(hashed.inverse) - 1)
        return np.where(places < lengths, hashed.inverse[source], len(hashed.words))

    def _gradients(self, hashed: HashedWords, known: np.ndarray, begins: np.ndarray, lengths: np.ndarray, answers: np.ndarray) -> dict[str, np.ndarray]:
        w, ways = self.weights, (("ahead", 1), ("back", -1))
        columns, inside = self._columns(hashed, begins, lengths), np.arange(WINDOW)[:, None] < lengths
        words, places = np.unique(columns, return_inverse=True)
        inputs = self.inputs(hashed, known, words)[places.reshape(columns.shape)].transpose(0, 2, 1)
        traces = {way: Trace(w[f"in_{way}"] @ inputs[::order], w[f"state_{way}"]) for way, order in ways}
        outputs = {way: traces[way].outputs[::order] for way, order in ways}
        attention = softmax(np.where(inside, sum((w[f"attend_{way}"] @ outputs[way])[:, 0] for way, _ in ways), -1e9), axis=0)
        values = sum((w[f"out_{way}"] @ outputs[way])[:, 0] for way, _ in ways)
        pooled = (attention * values).sum(axis=0)
        wrong = (sigmoid(pooled + w["bias"][0]) - answers) / len(answers)
        to_value, to_attention = attention * wrong, attention * (values - pooled) * wrong
        found, back = {"bias": np.array([[wrong.sum()]])}, np.zeros_like(inputs)
        for way, order in ways:
            found[f"out_{way}"] = np.einsum("tb,thb->h", to_value, outputs[way])[None]
            found[f"attend_{way}"] = np.einsum("tb,thb->h", to_attention, outputs[way])[None]
            reaching = w[f"out_{way}"].T * to_value[:, None] + w[f"attend_{way}"].T * to_attention[:, None]
            gates, found[f"state_{way}"] = traces[way].gradients(reaching[::order].astype(np.float32))
            found[f"in_{way}"] = (gates @ inputs[::order].transpose(0, 2, 1)).sum(axis=0)
            back += (w[f"in_{way}"].T @ gates)[::order]
        found["word_vectors"], found["sequence_vectors"] = self._vector_gradients(hashed, words, places.ravel(), back.transpose(0, 2, 1).reshape(-1, back.shape[1]))
        return {k: v.astype(np.float32) for k, v in found.items()}

    def _vector_gradients(self, hashed: HashedWords, words: np.ndarray, places: np.ndarray, gradients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        of_words, of_sequences = (np.zeros_like(self.weights[name]) for name in ("word_vectors", "sequence_vectors"))
        width, per_word = of_words.shape[1], np.stack([np.bincount(places, weights=g, minlength=len(words)) for g in gradients.T[3:]], axis=1)
        words = words[words < len(hashed.words)]
        per_word = per_word[: len(words)]
        sequences, counts = hashed.sequences_of(words)
        at_word, at_sequence = (hashed.words[words] % np.uint64(VECTORS)).astype(np.int64), (sequences % np.uint32(VECTORS)).astype(np.int64)
        for i in range(width):
            of_words[:, i] = np.bincount(at_word, weights=per_word[:, i], minlength=VECTORS)
            shares = np.repeat(per_word[:, width + i] / np.maximum(counts, 1), counts)
            of_sequences[:, i] = np.bincount(at_sequence, weights=shares, minlength=VECTORS)
        return of_words, of_sequences

    def _window_scores(self, hashed: HashedWords, known: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        w, scores = self.weights, np.zeros(len(begins))
        parts = np.array_split(np.arange(len(hashed.words) + 1), len(hashed.words) // 20_000 + 1)
        table = np.concatenate([self.inputs(hashed, known, part) for part in parts])
        tables = {way: gate_table(table @ w[f"in_{way}"].T) for way in ("ahead", "back")}
        for at in range(0, len(begins), TOGETHER):
            part = slice(at, at + TOGETHER)
            columns, inside = self._columns(hashed, begins[part], lengths[part]), np.arange(WINDOW)[:, None] < lengths[part]
            attention, values = np.where(inside, 0, -1e9), np.zeros(columns.shape)
            for way, order in (("ahead", range(WINDOW)), ("back", range(WINDOW - 1, -1, -1))):
                heads = np.concatenate((w[f"attend_{way}"], w[f"out_{way}"]))
                for t, state in zip(order, scan(tables[way], w[f"state_{way}"], columns[order])):
                    of_attention, of_value = heads @ state.T
                    attention[t] += of_attention
                    values[t] += of_value
            scores[part] = sigmoid((softmax(attention, axis=0) * values).sum(axis=0) + w["bias"][0])
        return scores

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The highest window score of each text; 0 for a text without words, and for all texts before training."""
        if not self.trained:
            return np.zeros(len(texts))
        hashed, best = HashedWords(texts), np.zeros(len(texts))
        begins, lengths, owner = windows(hashed.first)
        if len(owner):
            np.maximum.at(best, owner, self._window_scores(hashed, self.known(hashed), begins, lengths))
        return best


def train_toxicity_network(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", per_label: int = 2500, longest: int = 6_000) -> ToxicityNetwork:
    """A network fitted on about ``per_label`` toxic and as many clean texts of at most ``longest`` characters.

    Rows without text or label teach nothing. Without both toxic and clean texts
    among the usable ones, the network learns nothing and scores every text 0.
    """
    usable = labelled.where(F.col(label_column).isin(0, 1) & F.length(text_column).between(1, longest))
    sample = balanced_sample(usable, label_column, id_column, per_label, salt="training")
    rows = sample.select(F.col(text_column).alias("text"), F.col(label_column).alias("label")).collect()
    network = ToxicityNetwork()
    network.fit([r.text for r in rows], [r.label for r in rows])
    return network


def toxicity(text: Column | str, network: ToxicityNetwork) -> Column:
    """The toxicity of a whole text, 0 to 1; null and empty texts score 0."""
    return F.arrow_udf(_scorer(network), "double")(text)


def _scorer(network: ToxicityNetwork) -> Callable[[pa.Array], pa.Array]:
    def score(texts: pa.Array) -> pa.Array:
        parts = text_slices(pa.RecordBatch.from_arrays([texts], ["text"]))
        return pa.array(np.concatenate([np.zeros(0), *(network.scores(part.column(0)) for part in parts)]))

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return score


def labelled_documents(spark: SparkSession, folder: str, label: str, documents: DataFrame | None = None, per_label: int = 10_000, held_out: Column | None = None) -> DataFrame:
    """``(doc_id, text, <label>)`` of about ``per_label`` documents of each label value.

    Labels of rows for which ``held_out`` is true are left out before anything is
    counted or drawn, so they don't even influence which others are taken. The labels are sampled before they meet the texts, so they are few enough to
    broadcast and no text is shuffled.
    """
    source = spark.read.parquet(f"{folder}/documents.parquet") if documents is None else documents
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(F.col(label).isin(0, 1)).select("doc_id", label)
    if held_out is not None:
        labels = labels.where(~held_out)
    return source.select("doc_id", "text").join(F.broadcast(balanced_sample(labels, label, "doc_id", per_label)), "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones.

    One row per document: ``doc_id, held_out, score, predicted``. ``held_out``
    marks the quarter that nothing was learned from.
    """
    held_out = id_share("doc_id", 4) == 2
    network = train_toxicity_network(labelled_documents(spark, folder, "toxic", held_out=held_out))
    scored = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", held_out.alias("held_out"), toxicity("text", network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
