"""Infilling, repetition rules and conversation trees against plain versions. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from quarry.llm import conversation_trie as tries
from quarry.llm.fill_in_middle import fill_in_middle, restored
from quarry.llm.radix_tree import RadixTree
from quarry.llm.repetition import repetition_rules

WORD = r"[^\x20\x09-\x0D]+"
ODD_TEXTS = [None, "", " ", "\n \n", "one", " one", "one ", "é ü\x1f😀 x\ty\n", "has <S> inside", "a " * 40_000, "😀" * 5000]


def made_up_texts(count):
    rnd = random.Random(5)
    phrase = [f"w{k}" for k in range(7)]
    return ODD_TEXTS + [
        "".join(rnd.choice([" ", "\n", "  "]) + w for _ in range(rnd.randrange(1, 30))
                for w in (phrase if rnd.random() < rnd.choice([0.05, 0.5]) else [rnd.choice("ab#é") + str(rnd.randrange(99))]))
        for _ in range(count)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, form string, n int")


def test_infilling_cuts_at_the_drawn_units_and_can_be_undone(spark):
    texts = made_up_texts(150)
    rows = fill_in_middle(documents(spark, texts)).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        units = re.findall(rf"[\x20\x09-\x0D]*{WORD}|[\x20\x09-\x0D]+", text)
        draw = [int(hashlib.sha256(f"42:{r.doc_id}".encode()).hexdigest()[8 * k:8 * k + 8], 16) for k in range(4)]
        low, high = sorted(d % (len(units) + 1) for d in draw[:2])
        prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        form = "plain" if not text or re.search("<[PSM]>", text) or draw[2] % 100 >= 50 else "spm" if draw[3] % 100 < 80 else "psm"
        want = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        lengths = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (len(units), form, *lengths)
        assert r.output == want and r.back == text
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle(documents(spark, texts).limit(0)).count() == 0


def test_repetition_counts_match_a_plain_version(spark):
    texts = made_up_texts(150) + ["\n".join(f"x{i}\nhome page" for i in range(90)),
                                  "\n".join(["same line here"] * 3 + [f"x{i}" for i in range(90)])]
    rows = repetition_rules(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        words = re.findall(WORD, text)
        lines = [line for line in text.split("\n") if re.search(WORD, line)]

        def places(size, later):
            seen, inside = Counter(tuple(words[i:i + size]) for i in range(len(words) - size + 1)), set()
            before = set()
            for i in range(len(words) - size + 1):
                gram = tuple(words[i:i + size])
                if gram in before if later else seen[gram] > 1:
                    inside.update(range(i, i + size))
                before.add(gram)
            return inside

        total = sum(map(len, words))
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), total, len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(places(5, False)))
        for size, share in enumerate(r.gram_shares, 5):
            assert abs(share * max(1, total) - sum(len(words[i]) for i in places(size, True))) < 1e-6 * max(1, total)
        assert r.base_failed == (len(words) < 10 or 5 * r.n_repeat_words > len(words)) and r.kept <= (not r.base_failed)
    assert rows[-1].kept and not rows[-2].kept and not rows[-2].base_failed


def test_radix_tree_keeps_every_key_and_prefix():
    rnd = random.Random(1)
    tree, keys = RadixTree(), {}
    for _ in range(4000):
        key = bytes(rnd.choice([rnd.randrange(256), 7]) for _ in range(2 * rnd.randrange(4)))
        tree[key] = keys[key] = rnd.randrange(1, 9)
    found, order = {}, []
    for parent, last, value in tree.prefixes(2):
        order.append((order[parent] if parent >= 0 else b"") + last)
        found[order[-1]] = value
    assert order == sorted({key[:end] for key in keys for end in range(0, len(key) + 1, 2)})
    assert {key: value for key, value in found.items() if value} == keys


def plain_trie(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, messages in conversations:
        turns = tuple((role or "", text or "") for role, text in messages or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    least = {node: min((c for c in ids if c is not None), default=None) for node, ids in members.items()}
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
    digest = lambda node: hashlib.sha256(",".join(str(c) for c in sorted(c for c in ends[node] if c is not None)).encode()).hexdigest()
    return Counter((least[n], len(n), least[n[:-1]] if n else None, len(ids), children[n], leaves[n], saved[n], digest(n))
                   for n, ids in members.items())


def test_conversation_tree_matches_a_plain_version(spark):
    rnd = random.Random(2)
    turn = lambda: (rnd.choice(["user", None, ""]), rnd.choice(["hi", "é", "", None, "go on"]))
    made_up = [(i, [turn() for _ in range(rnd.randrange(6))]) for i in range(1500)]
    made_up += [(i, [("user", "same")] * 3) for i in range(1500, 2500)] + [(7, [("user", "same")]), (None, [("user", "same")] * 3), (2600, None)]
    made_up += [(3000 + i, [("user", str(k)) for k in range(300 - i)]) for i in range(3)]
    table = spark.createDataFrame([(c, m, 1) for c, m in made_up], "conv_id long, messages array<struct<role: string, text: string>>, depth int")
    want = plain_trie(made_up)
    assert Counter(map(tuple, tries.conversation_trie(table.repartition(5)).collect())) == want
    assert tries.conversation_trie(table.limit(0)).count() == 0


def test_trees_of_any_size_give_the_same_nodes():
    """Small trees share most of their nodes with the next one; each finished node still comes once."""
    import pyarrow as pa

    rnd = random.Random(3)
    keys = sorted({bytes(15) + bytes([a]) + (bytes(15) + bytes([b])) * c for a in range(9) for b in range(9) for c in range(3)})
    rows = [pa.RecordBatch.from_arrays([pa.array([k], pa.binary()), pa.array([rnd.randrange(99)]), pa.array(["1"]), pa.array([1])],
                                       ["key", "conv_id", "ids", "n"]) for k in keys]
    sizes, nodes = tries.TREE_SIZE, []
    try:
        for tries.TREE_SIZE in (4, 10_000):
            table = pa.Table.from_batches(tries._grow(iter(rows)))
            ends = [e for e in table.column("ends_sha256").to_pylist() if e]
            nodes.append((len(ends), sum(n or 0 for n, i in zip(table.column("n_convs").to_pylist(), table.column("depth").to_pylist()) if i == 0)))
    finally:
        tries.TREE_SIZE = sizes
    assert nodes == [(len(keys), len(keys))] * 2
