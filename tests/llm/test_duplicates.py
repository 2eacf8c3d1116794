"""Exact, near and line duplicates against brute force. All texts are made up for the tests."""

import hashlib
import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm.exact_duplicates import exact_duplicates
from quarry.llm.graph import connected_components
from quarry.llm.near_duplicates import close_fingerprints, drop_near_duplicates, near_duplicate_groups
from quarry.llm.words import simhash

SCHEMA = "doc_id long, text string, row string, digest int, key int"


def table(spark, texts, ids=None):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in zip(ids or range(len(texts)), texts)], SCHEMA)


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_chain_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(1, 1), (None, 3), (8, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 30)}


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rnd = random.Random(3)
    base = [rnd.choice(["ab", "Cd", "efg", "É", "x1"]) + str(rnd.randrange(40)) for _ in range(400)]
    texts = [None, "", " \n", "one", "ONE", "one two", *[" ".join(base[:380] + [f"end{i}"]) for i in range(12)], " ".join(base), " ".join(base)]
    prints = [plain_simhash(t) for t in texts]
    linked = [(a, b) for a, b in combinations(range(len(texts)), 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    want = smallest_reachable(range(len(texts)), linked)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(table(spark, texts)).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in range(len(texts))}
    kept = drop_near_duplicates(table(spark, texts))
    assert kept.columns == ["doc_id", "text", "row", "digest", "key"]
    assert {r.doc_id for r in kept.collect()} == set(want.values())


def test_every_close_pair_of_fingerprints_is_found(spark):
    rnd = random.Random(5)
    values = {rnd.getrandbits(64) for _ in range(60)}
    for v in list(values):
        for bits in (1, 2, 3):
            values.add(v ^ sum(1 << b for b in rnd.sample(range(64), bits)))
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    want = {(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    got = close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    assert {tuple(r) for r in got.collect()} == want


@pytest.mark.parametrize("filter_bytes", [1 << 13, 1 << 26])
def test_exact_duplicates(spark, filter_bytes):
    texts = ["a", "b", "a", None, "", "A", "long " * 50000, "a", "long " * 50000]
    rows = exact_duplicates(table(spark, texts), filter_bytes).collect()
    plain = [t or "" for t in texts]
    for r in rows:
        same = [i for i, t in enumerate(plain) if t == plain[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()
    assert len(rows) == len(texts)


def test_one_of_two_equal_rows_stays(spark):
    rows = exact_duplicates(table(spark, ["a", "a"], [5, 5])).collect()
    assert sorted(r.kept for r in rows) == [False, True]


def test_native_simhash_counts_every_bit(spark):
    rnd = random.Random(1)
    data = [([rnd.randrange(-2**63, 2**63) for _ in range(n)],) for n in (0, 1, 2, 126, 127, 128, 500)]
    for hashes, found in spark.createDataFrame(data, "h array<bigint>").select("h", simhash(F.col("h"))).collect():
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found & (1 << 64) - 1 == want
