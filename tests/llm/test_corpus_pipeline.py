"""The whole preparation of a corpus, from a small table of documents made up for the test."""

import random

import corpus_pipeline


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rnd = random.Random(12)
    vocabulary = ["".join(rnd.choices("abcdefghijklmnoprstuvw", k=rnd.randrange(2, 9))) for _ in range(4000)]
    prose = lambda n: " ".join(rnd.choice(vocabulary) + rnd.choice(["", "", "", ",", "."]) for _ in range(n)).capitalize() + "."
    junk = lambda: " ".join(rnd.choice(["$$$", "###", "BUY", "!!!", "@@"]) for _ in range(60))
    texts = {i: prose(3000 if i % 20 == 0 else rnd.randrange(60, 200)) for i in range(300)} | {i: junk() for i in range(300, 400)}
    item = " ".join(rnd.choice(vocabulary) for _ in range(40))
    texts[500] = f"{prose(80)} {item} {prose(80)}"
    texts[501] = texts[7].replace(".", " .") + " end"
    repeated = prose(12)
    texts[502], texts[503] = f"{repeated}\n{prose(90)}", f"{prose(90)}\n{repeated}"

    docs = [(i, t, "en", "made up", len(t)) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 300), 0) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in pieces}
    assert not kept & set(range(300, 400)), "documents of poor quality"
    assert 500 not in kept, "a benchmark item"
    assert sum(r.length for r in pieces if r.doc_id == 501) <= 1, "a near copy, of which no line is left"
    assert len(kept & set(range(300))) >= 298 and {502, 503} <= kept
    places = {}
    for r in pieces:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len([r for r in pieces if r.doc_id == 20]) > 1
