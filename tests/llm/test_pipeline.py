"""The whole corpus pipeline on a made-up corpus with planted insults, copies, near copies and a shared passage."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline

PLAIN = [f"plain{i}" for i in range(300)]
# Made up for the test: words that only toxic texts hold.
INSULTS = [f"insult{i}" for i in range(15)]
PASSAGE = " ".join(f"shared{i}" for i in range(60))


def corpus():
    random.seed(9)
    text = lambda length: " ".join(random.choices(PLAIN, k=length))
    docs = {i: text(40) for i in range(400)}
    toxic = set(range(0, 400, 4))
    for i in toxic:
        docs[i] = " ".join(w if random.random() < 0.5 else random.choice(INSULTS) for w in docs[i].split())
    long = text(500)
    planted = {1001: long, 1002: long, 1003: long.replace(" ", " changed ", 1), 1004: f"{text(30)} {PASSAGE}", 1005: f"{PASSAGE} {text(30)}", 1006: "", 1007: None}
    return docs | planted, toxic


def test_the_pipeline_drops_what_it_should_and_packs_the_rest(spark, scratch):
    docs, toxic = corpus()
    rows = [(i, text, "en", "made up", len(text or "")) for i, text in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(4).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()

    tokenizer, texts, filled = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), {}, {}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = memoryview(bytes(piece.ids)).cast("I").tolist()
        assert len(ids) == piece.length and piece.start == len(texts.setdefault(piece.doc_id, []))
        texts[piece.doc_id] += ids
        filled[piece.sequence_id] = filled.get(piece.sequence_id, 0) + piece.length
    assert max(filled.values()) <= corpus_pipeline.SEQUENCE_TOKENS and len(filled) <= sum(filled.values()) // corpus_pipeline.SEQUENCE_TOKENS + 2
    texts = {i: tokenizer.decode(ids[:-1]) for i, ids in texts.items()}

    clean = set(range(400)) - toxic
    assert len(toxic & texts.keys()) <= 0.05 * len(toxic) and len(clean & texts.keys()) >= 0.95 * len(clean)
    assert len({1001, 1002, 1003} & texts.keys()) == 1
    assert PASSAGE in texts[1004] and "shared" not in texts[1005] and texts[1005] == docs[1005].removeprefix(f"{PASSAGE} ")
    assert all(texts[i] == docs[i] for i in clean & texts.keys())
