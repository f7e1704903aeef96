"""The saved search index against plain Python; lines are made up."""

import random

from linetally.plans import words


def test_index_grows_in_files_and_finds_lines(spark, scratch, monkeypatch):
    """One file for so many words, whatever the session's partitions; a long line, copies, blanks and nulls."""
    monkeypatch.setattr(words, "WORDS_PER_INDEX_FILE", 100)
    rnd = random.Random(8)
    texts = ["", "   ", None, " a  b a ", "Ä ä\t" * 3, " ".join(rnd.choice("abcdefgh") for _ in range(900))]
    texts += [" ".join(f"w{int(rnd.paretovariate(0.6)) % 300}" for _ in range(rnd.randint(1, 20))) for _ in range(150)]
    lines = [(f"f{i % 4}", i << 18, text) for i, text in enumerate(texts)]
    df = spark.createDataFrame([*lines, *lines[3:40]], "source_file string, byte_offset long, line string").repartition(3)
    expected, total = {}, 0
    for file, offset, text in lines:
        tokens = [] if text is None or text and not text.strip(" ") else text.rstrip(" ").split(" ")
        total += len(tokens)
        for place, word in enumerate(tokens, 1):
            expected.setdefault((word, file, offset), []).append(place)

    index = f"{scratch}/index"
    words.save_search_index(df, index)
    saved = spark.read.parquet(index)
    rows = saved.collect()
    assert len(rows) == len(expected) and {(r.word, r.source_file, r.byte_offset): r.positions for r in rows} == expected
    assert len(saved.inputFiles()) > total / 200 > 8
    both = {key[1:] for key in expected if key[0] == "w1"} & {key[1:] for key in expected if key[0] == "w2"}
    assert both and {tuple(r) for r in words.lines_with_all_words(spark, index, ["w2", "w1"]).collect()} == both


def test_index_of_no_lines(spark, scratch):
    words.save_search_index(spark.createDataFrame([], "source_file string, byte_offset long, line string"), f"{scratch}/index")
    assert spark.read.parquet(f"{scratch}/index").count() == 0
