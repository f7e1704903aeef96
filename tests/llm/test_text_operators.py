"""The text-corpus operators against the tokenizer library and brute-force versions, on small made-up rows."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linetally.llm import embedding_neighbors, exact_dedup, language, minhash, packing, quality, substring_dedup, token_counts, toxicity, word_codec
from linetally.llm.bpe import EncodedSlice, load_merges
from linetally.llm.samples import balanced_sample, id_share
from linetally.llm.textarrays import text_pieces

WORDS = [f"word{i}" for i in range(4000)]
LONG = " ".join(WORDS)
PASSAGE = " ".join(f"shared{i}" for i in range(40))
# Made up: nulls, empty texts, copies, a near copy, a shared passage, odd characters and special-token strings.
TEXTS = [
    None,
    "",
    "  \n\t ",
    "one",
    "It's  a test,\nisn't it?  Été 2024 ½ 日本 \U0001f642 ''s  ",
    "ends <|endoftext|> early",
    "new ͸ letter ΣΑΣ",
    LONG,
    LONG,
    LONG.replace("word77 ", "changed "),
    f"first {PASSAGE} alone",
    f"second text {PASSAGE} and more   {PASSAGE}",
    "x" * 300,
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(i, text, "extra", 1) for i, text in enumerate(TEXTS)], "doc_id long, text string, kept string, n_words int").repartition(3)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_equals_the_library(name):
    from tokenizers import Tokenizer

    ids, first = EncodedSlice(load_merges(tokenizer_file(name)), pa.array(TEXTS)).ids()
    library = Tokenizer.from_file(tokenizer_file(name))
    for i, text in enumerate(TEXTS):
        assert ids[first[i] : first[i + 1]].tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_token_counts(rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    counted = rows.select("doc_id", token_counts.token_count("text", load_merges(tokenizer_file("byte_bpe_50k.json"))).alias("n"))
    assert dict(map(tuple, counted.collect())) == {i: len(library.encode(t or "").ids) for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("piece_bytes", [1, 60])
def test_long_texts_are_counted_in_pieces(piece_bytes):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    pieces, owner = text_pieces(pa.array([*TEXTS, "it's  two. Then (three)   4 x"]), piece_bytes)
    found = np.bincount(owner, EncodedSlice(load_merges(tokenizer_file("byte_bpe_50k.json")), pieces).counts())
    assert len(pieces) > 150
    assert found.tolist() == [len(library.encode(t or "", add_special_tokens=False).ids) for t in [*TEXTS, "it's  two. Then (three)   4 x"]]


def test_codec_round_trip(rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    coded = word_codec.encode_and_decode(rows, load_merges(tokenizer_file("word_bpe_49k.json")))
    for i, ids, decoded in coded.collect():
        expected = library.encode(TEXTS[i] or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert decoded == library.decode(expected, skip_special_tokens=False)


def test_exact_duplicates(rows):
    marked = {r.doc_id: r for r in exact_dedup.mark_duplicates(rows, keep="largest").collect()}
    assert {i: r.keep_id for i, r in marked.items() if not r.kept} == {0: 1, 7: 8}
    assert marked[7].group_size == 2 and marked[1].text_sha256 == hashlib.sha256(b"").hexdigest()
    kept = exact_dedup.drop_duplicates(rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(len(TEXTS)) if i not in (1, 8)]


def test_near_duplicates(rows):
    classes = {r.doc_id: r.class_id for r in minhash.near_duplicate_classes(rows).collect()}
    assert classes == {i: 7 if i in (8, 9) else i for i in range(len(TEXTS))}


def test_near_duplicates_among_pages_of_one_template(spark):
    # Made up: pages add a text of their own to a template; it is short enough for a similarity of 0.8 only in pages 300 and 301.
    template = " ".join(f"t{i}" for i in range(300))
    pages = [(n, " ".join([template, *(f"own{n}x{i}" for i in range(32 if n in (300, 301) else 65))])) for n in range(600)]
    classes = minhash.near_duplicate_classes(spark.createDataFrame(pages, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in classes} == {n: 300 if n == 301 else n for n in range(600)}


def test_near_duplicates_with_equal_signatures(spark):
    # Text 2 has just enough of text 1; text 0 differs from text 1 in one word, has the same signature and is too far from text 2.
    signature = lambda text: minhash.dart_signatures(*minhash.shingle_sets(pa.array([text])), minhash.BANDS * minhash.BAND_WIDTH).tobytes()
    edited = (LONG.replace(f"word{i} ", "changed ") for i in range(100, 3000, 50))
    texts = [next(text for text in edited if signature(text) == signature(LONG)), LONG, " ".join(WORDS[:3201])]
    classes = minhash.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in classes} == {0: 0, 1: 0, 2: 0}


@pytest.mark.parametrize("counted", [False, True])
def test_near_duplicates_equal_comparing_all_pairs(spark, counted):
    """Made-up texts with edited copies of all degrees, some of which repeat a passage; counts matter only when asked for."""
    random = np.random.default_rng(8)
    texts = []
    for base in range(40):
        words = [f"b{base}w{i}" for i in range(random.integers(30, 120))]
        for copy in range(6):
            edited = [w if random.random() > 0.012 * copy else f"e{base}c{copy}i{i}" for i, w in enumerate(words)]
            texts.append(" ".join(edited[:20] * (1 + 2 * (copy % 3 == 1)) + edited[20:]))
    shingles = [Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in map(str.split, texts)]
    if not counted:
        shingles = [Counter(set(s)) for s in shingles]
    expected = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a - a % 6, a):
            if (shingles[a] & shingles[b]).total() >= 0.8 * (shingles[a] | shingles[b]).total():
                low, high = sorted((expected[a], expected[b]))
                expected = [low if x == high else x for x in expected]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.class_id for r in minhash.near_duplicate_classes(table, counted=counted).collect()}
    assert 60 < len(set(expected)) < 200
    assert found == dict(enumerate(expected))


@pytest.mark.parametrize("together", [4096, 7])
def test_common_elements(monkeypatch, together):
    monkeypatch.setattr(minhash, "COLUMNS_TOGETHER", together)
    random = np.random.default_rng(4)
    sets = [random.choice(60, size, replace=False).astype(np.uint64) for size in (0, 1, 20, 40, 60, 30)]
    found = minhash.common_elements(np.concatenate(sets), np.array([len(x) for x in sets]), np.array([1, 3, 5]))
    assert found.tolist() == [[len(np.intersect1d(sets[i], x)) for x in sets] for i in (1, 3, 5)]


def test_signatures_estimate_the_similarity():
    texts = [" ".join(WORDS[:1000]), " ".join(WORDS[200:1200])]
    one, other = minhash.dart_signatures(*minhash.shingle_sets(pa.array(texts)), 4000)
    assert abs((one == other).mean() - 796 / 1196) < 0.04


def without_repeats(texts, window=13):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in enumerate(texts)}
    first = {}
    for i, own in words.items():
        for j in range(len(own) - window + 1):
            first.setdefault(tuple(own[j : j + window]), i)
    result = {}
    for i, own in words.items():
        gone = {k for j in range(len(own) - window + 1) if first[tuple(own[j : j + window])] < i for k in range(j, j + window)}
        result[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return result


@pytest.mark.parametrize("chunk_bytes", [4_000_000, 20_000])
def test_repeated_passages(rows, monkeypatch, chunk_bytes):
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(substring_dedup, "RANGE_BYTES", chunk_bytes)
    kept = substring_dedup.remove_repeats(rows, rejoin_all=True)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in kept.collect()} == without_repeats(TEXTS)


@pytest.mark.parametrize("chunk_bytes", [4_000_000, 20_000])
def test_repeated_passages_of_documents_with_text_ids(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(substring_dedup, "RANGE_BYTES", chunk_bytes)
    texts = [*TEXTS, *(f"{PASSAGE} {' '.join(WORDS[i::40])} {PASSAGE}" for i in range(40))]
    named = spark.createDataFrame([(f"doc-{i:03}", text) for i, text in enumerate(texts)], "doc_id string, text string").repartition(4)
    kept = substring_dedup.remove_repeats(named, rejoin_all=True)
    assert {int(r.doc_id[4:]): (r.n_words, r.n_removed, r.text) for r in kept.collect()} == without_repeats(texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_long_words_made_to_collide_get_their_own_ids(name):
    """Words of 1,024 letters, each the other with its letters swapped, in an order that cancels out in sums of powers."""
    from tokenizers import Tokenizer

    one = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    texts = [one, one.translate(str.maketrans("ab", "ba"))]
    ids, first = EncodedSlice(load_merges(tokenizer_file(name)), pa.array(texts)).ids()
    library = Tokenizer.from_file(tokenizer_file(name))
    assert [ids[first[i] : first[i + 1]].tolist() for i in range(2)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_the_codec_forgets_words_without_changing_ids(rows, monkeypatch):
    monkeypatch.setattr(word_codec, "KNOWN_WORDS", 10)
    test_codec_round_trip(rows)


def test_packing_fills_sequences_without_gaps(rows):
    merges = load_merges(tokenizer_file("byte_bpe_50k.json"))
    pieces = packing.pack(packing.token_pieces(rows, merges, 256, 1), 256).collect()
    ends = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == ends.get(piece.sequence_id, 0)
        ends[piece.sequence_id] = piece.offset + piece.length
    assert max(ends.values()) <= 256 and sorted(ends) == list(range(len(ends)))
    # Little padding: at most one sequence more than the tokens fill.
    assert len(ends) <= sum(ends.values()) // 256 + 2
    for i, text in enumerate(TEXTS):
        own = b"".join(p.ids for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start))
        assert np.frombuffer(own, "<u4").tolist() == [*merges.library_ids(text or ""), 1]


def test_embedding_links(spark):
    random = np.random.default_rng(1)
    base = random.standard_normal((60, 16))
    vectors = np.concatenate([base, base[:20] + 0.05 * random.standard_normal((20, 16)), np.tile(base[0], (30, 1))])
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15]
    table = spark.createDataFrame([(i, v) for i, v in enumerate([*vectors.tolist(), *odd])], "vec_id long, embedding array<float>")
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    found = {r.vec_id: r for r in embedding_neighbors.embedding_links(table).collect()}
    assert [found[i].n_links for i in range(len(vectors))] == (linked.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(vectors))] == [int(np.flatnonzero(row)[0]) for row in linked]
    assert all(found[len(vectors) + i].n_links == 0 and found[len(vectors) + i].kept for i in range(len(odd)))


@pytest.mark.parametrize("sample_rows", [20_000, 300])
def test_embedding_links_across_splits(spark, monkeypatch, sample_rows):
    """Leaves of 60 vectors and blocks of 25: most partners are told apart from thousands of others by splits.

    A sample of 300 is too small for such leaves, so they are split again.
    """
    monkeypatch.setattr(embedding_neighbors, "LEAF_ROWS", 60)
    monkeypatch.setattr(embedding_neighbors, "BLOCK_ROWS", 25)
    random = np.random.default_rng(5)
    vectors = random.standard_normal((1500, 32))
    vectors[750:] = vectors[:750] + 0.25 * random.standard_normal((750, 32))
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units @ units.T >= 0.95).sum(axis=1) - 1
    found = np.array([r.n_links for r in embedding_neighbors.embedding_links(table, sample_rows=sample_rows).orderBy("vec_id").collect()])
    assert links.sum() > 800 and (found <= links).all() and found.sum() >= 0.9 * links.sum()

    keyed = table.select(F.col("vec_id").alias("key"), F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    leaves = embedding_neighbors.in_leaves(keyed, 1500, 32, sample_rows)
    sizes = [r["count"] for r in leaves.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect()]
    assert leaves.count() == 1500 and max(sizes) <= 120


def test_a_leaf_of_near_copies_stays_whole(spark, monkeypatch):
    """No split thins 400 near copies; all their links are found, and the search for splits ends."""
    monkeypatch.setattr(embedding_neighbors, "LEAF_ROWS", 60)
    random = np.random.default_rng(6)
    vectors = np.concatenate([np.ones(16) + 0.01 * random.standard_normal((400, 16)), random.standard_normal((600, 16))])
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = embedding_neighbors.embedding_links(table, sample_rows=300).where("vec_id < 400").collect()
    assert {r.n_links for r in found} == {399} and {r.component_id for r in found} == {0}


def test_models_learn_what_labels_mark(spark):
    # Made up: an invented insult marks toxic texts, runs of marks mark poor ones, and two invented languages differ in letters.
    random = np.random.default_rng(2)
    data = []
    for i in range(400):
        letters = "aeiou" if i % 2 else "kstrm"
        words = ["".join(random.choice(list(letters), 5)) for _ in range(60)]
        toxic, poor = i % 5 == 0, i % 7 == 0
        if toxic:
            words[30] = "grumblewort"
        data.append((i, " ".join(w + "!!" * poor for w in words), letters, int(toxic), int(not poor)))
    table = spark.createDataFrame(data, "doc_id long, text string, lang string, toxic int, quality int")
    train, test = table.where("doc_id < 300"), table.where("doc_id >= 300")
    score = toxicity.toxicity("text", toxicity.train_toxicity_network(train)) >= 0.3
    good = quality.quality("text", quality.train_quality_model(train)) >= 0.3
    network = language.train_language_network(train)
    right = test.select((score == (F.col("toxic") == 1)).cast("int"), (good == (F.col("quality") == 1)).cast("int"), (language.predicted_language("text", network).lang == F.col("lang")).cast("int"))
    assert (np.array(right.collect()).mean(axis=0) >= 0.95).all()
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert [r[0].lang for r in odd.select(language.predicted_language("text", network)).collect()] == ["und"] * 3
    assert odd.select(toxicity.toxicity("text", toxicity.ToxicityNetwork()), quality.quality("text", quality.AdditiveModel())).count() == 3


def test_toxicity_training_sample_is_bounded(spark, monkeypatch):
    taught = []
    monkeypatch.setattr(toxicity.ToxicityNetwork, "fit", lambda self, texts, labels: taught.extend(labels))
    labelled = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    toxicity.train_toxicity_network(balanced_sample(labelled, "toxic", "doc_id", 4000), per_label=1000)
    assert all(850 < taught.count(label) < 1150 for label in (0, 1))


@pytest.mark.parametrize("labels", [[], [0, 0, 0], [1, 1, 1], [0, 0, 1]])
def test_nothing_is_toxic_without_toxic_and_clean_examples(spark, scratch, labels):
    # Text 2 has no words, so its label teaches nothing.
    docs = spark.createDataFrame([(0, "a plain text"), (1, LONG[:5000]), (2, "   ")], "doc_id long, text string")
    spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.without_toxic(spark, docs, scratch).count() == 3


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    merges = load_merges(tokenizer_file("word_bpe_49k.json"))
    results = [
        exact_dedup.mark_duplicates(none),
        exact_dedup.drop_duplicates(none),
        minhash.near_duplicate_classes(none),
        substring_dedup.remove_repeats(none),
        packing.pack(packing.token_pieces(none, merges, 64, 1), 64),
        word_codec.encode_and_decode(none, merges),
        embedding_neighbors.embedding_links(spark.createDataFrame([], "vec_id long, embedding array<float>")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_held_out_labels_do_not_change_which_texts_are_learned(spark, scratch):
    """More labels than are drawn: turning every held-out label around leaves the training texts as they are."""
    ids = spark.range(4000).select(F.col("id").alias("doc_id"))
    ids.select("doc_id", F.lit("text").alias("text")).write.parquet(f"{scratch}/a/documents.parquet")
    spark.read.parquet(f"{scratch}/a/documents.parquet").write.parquet(f"{scratch}/b/documents.parquet")
    held_out = id_share("doc_id", 4) == 2
    label = (F.col("doc_id") % 3 == 0).cast("int")
    ids.select("doc_id", label.alias("toxic")).write.parquet(f"{scratch}/a/labels.parquet")
    ids.select("doc_id", F.when(held_out, 1 - label).otherwise(label).alias("toxic")).write.parquet(f"{scratch}/b/labels.parquet")
    learned = [sorted(map(tuple, toxicity.labelled_documents(spark, f"{scratch}/{side}", "toxic", per_label=300, held_out=held_out).collect())) for side in "ab"]
    assert learned[0] == learned[1] and 500 < len(learned[0]) < 700
    assert not {i for i, *_ in learned[0]} & {r.doc_id for r in ids.where(held_out).collect()}
