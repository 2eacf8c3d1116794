"""Token counts, packing and the two classifiers. All texts are made up for the tests."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm.languages import codewords, identify
from quarry.llm.packing import Limits, pack, plan_sequences, token_pieces
from quarry.llm.quality import drop_low_quality, quality_scores
from quarry.llm.token_lengths import document_lengths, length_quantile, length_table, truncated_total
from quarry.llm.tokens import default_tokenizer

TEXTS = [None, "", "Hello, World! it's 42%", "ÉCOLE  déjà\tvu\x1cx", "<|endoftext|> and <|ENDOFTEXT|>.", "áb Ḵ,x—, --.",
         "word " * 5000, "Hello, World! it's 42%", "x" * 3000]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int, sequence_id int")


def ids(text):
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids


def test_pieces_hold_the_tokenizers_ids_and_pack_without_gaps(spark):
    placed = pack(token_pieces(documents(spark, TEXTS), 2048)).collect()
    by_sequence = {}
    for r in placed:
        whole = ids(TEXTS[r.doc_id]) + [0]
        part = np.array(whole[2048 * r.piece: 2048 * (r.piece + 1)], "<u4")
        assert (r.start, r.length, r.ids_crc32, bytes(r.ids)) == (2048 * r.piece, len(part), zlib.crc32(part.tobytes()), part.tobytes())
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert len(placed) == sum(-(-(len(ids(t)) + 1) // 2048) for t in TEXTS)
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048


def test_the_packed_corpus_holds_its_token_ids(spark):
    rows = corpus_pipeline.packed(spark, documents(spark, ["One text.", "Another one"]), "").collect()
    assert len(rows) == 2 and all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in rows)


@pytest.mark.parametrize("by", ["norm", "dot"])
def test_every_limit_holds_and_few_sequences_are_used(by):
    rnd = random.Random(2)
    counts = Counter(min(100, int(rnd.expovariate(0.04)) + 1) for _ in range(3000))
    limits = Limits(100, documents=6, attention=6000) if by == "dot" else Limits(100)
    if by == "dot":
        counts = Counter({n: c for n, c in counts.items() if n * n <= 6000})
    held, placed = {}, Counter()
    plan = plan_sequences(counts, limits, by)
    for i, (length, first, sequence, each, offset) in enumerate(plan):
        following = [r[1] for r in plan[i + 1:i + 2] if r[0] == length]
        for number in range(first, following[0] if following else counts[length]):
            held.setdefault(sequence + (number - first) // each, []).append(length)
            placed[length] += 1
    assert placed == counts
    most = limits.vector()
    for parts in held.values():
        assert sum(parts) <= most[0] and len(parts) <= most[1] and sum(p * p for p in parts) <= most[2]
    if by == "norm":
        assert len(held) <= 1.02 * sum(n * c for n, c in counts.items()) / 100 + 1


def test_length_table_answers_every_limit(spark):
    lengths = [len(ids(t)) for t in TEXTS]
    table = length_table(document_lengths(documents(spark, TEXTS))).cache()
    for r in table.collect():
        assert r.documents == lengths.count(r.length)
        assert r.tokens_from == sum(n for n in lengths if n >= r.length)
        assert r.truncated_tokens == sum(min(n, r.length) for n in lengths)
    for limit in (0, 1, 5, 100, 10**6):
        assert truncated_total(table, limit) == sum(min(n, limit) for n in lengths)
    assert length_quantile(table, 0.5) == sorted(lengths)[(len(lengths) - 1) // 2]
    assert length_table(document_lengths(documents(spark, []))).count() == 0


def test_quality_is_learned_from_labels(spark):
    rnd = random.Random(4)
    good = [" ".join(rnd.choice(["apple", "runs", "quietly", "under", "green"]) + rnd.choice(["", ",", "s"]) for _ in range(60)) for _ in range(120)]
    bad = [" ".join(rnd.choice(["BUY", "NOW", "$$$"]) + "!!" for _ in range(60)) for _ in range(120)]
    docs = documents(spark, [t for pair in zip(good, bad) for t in pair] + [None, "", "x " * 100000])
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(240)] + [(0, None, 0)], "doc_id long, quality int, toxic int")
    rows = quality_scores(docs, labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 240]
    assert len(held) > 30 and all(r.predicted == 1 - r.doc_id % 2 for r in held)
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == 243
    assert rows[240].score == rows[241].score
    assert drop_low_quality(docs, labels).where("doc_id < 240").count() == 120
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_languages_are_learned_from_text(spark):
    rnd = random.Random(6)
    sounds = {"aa": ["ka", "ro", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["é", "aux", "ou"], "dd": ["th", "ing", "wh"]}
    rows = [(i, " ".join("".join(rnd.choices(sounds[lang], k=3)) for _ in range(20)), lang)
            for i, lang in enumerate(rnd.choices(sorted(sounds), k=200))]
    rows += [(900, None, "aa"), (901, "12 %", "bb"), (902, "", None)]
    out = {r.doc_id: r for r in identify(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(out[i].lang_pred == lang for i, _, lang in rows[:200])
    assert all((out[i].lang_pred, out[i].score) == ("und", 0.0) for i in (900, 901, 902))
    unlabelled = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert identify(unlabelled).first().lang_pred == "und"


@pytest.mark.parametrize("languages", [1, 2, 4, 9, 40])
def test_codewords_differ(languages):
    assert len({tuple(c) for c in codewords(languages)}) == languages
