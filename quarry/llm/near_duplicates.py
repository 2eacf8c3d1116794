"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared through an inverted index over byte positions. Two
fingerprints that differ in at most ``d`` bits differ in at most ``d`` of their
eight bytes, so at least ``8 - d`` positional bytes agree. A posting of the index
is a set of agreeing positional bytes; each pair that meets in a posting has its
shared bytes tallied, pairs below the guaranteed minimum are dropped, and the rest
are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.graph import connected_components
from quarry.llm.sides import small_side
from quarry.session import stored

#: Shingles hashed before their bits are added up, so that long texts need little memory.
BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles as a signed integer; 0 without any word.

    Only A-Z are lower-cased and only ASCII white space separates words. A text with
    fewer words than a shingle is one shingle. A bit is set if it is set in more than
    half of the shingles' XXH64 values (seed 42), repeated shingles counting each time.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    count = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], ends[: count - 1] + 1)).tolist()
    ends = ends[-count:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, count, BLOCK):
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42)
                              for a, b in zip(starts[at: at + BLOCK], ends[at: at + BLOCK])), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > count, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (long) of every row of ``docs``; other columns are ignored."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            prints = [simhash(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _postings(max_bits: int) -> list[int]:
    """Byte masks such that fingerprints within ``max_bits`` agree under at least one of them.

    Of the first seven bytes at most ``max_bits`` differ, so some ``7 - max_bits`` of them agree.
    """
    masks = [sum(0xFF << 8 * i for i in kept) for kept in combinations(range(7), 7 - max_bits)]
    return masks


def _shared_bytes(differing: Column) -> Column:
    return sum((F.shiftrightunsigned(differing, 8 * i).bitwiseAND(F.lit(255)) == 0).cast("int") for i in range(8))


def close_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """All pairs ``a < b`` of distinct values in ``prints.fingerprint`` that differ in at most ``max_bits`` bits."""
    index = prints.select("fingerprint").distinct().select(
        "fingerprint",
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in _postings(max_bits)))).alias("posting", "bytes"),
    )
    a, b = index.alias("a"), index.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    return a.join(
        b,
        (F.col("a.posting") == F.col("b.posting")) & (F.col("a.bytes") == F.col("b.bytes"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (_shared_bytes(differing) >= 8 - max_bits) & (F.bit_count(differing) <= max_bits),
    ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's
    own included. ``fingerprint`` is 16 lower-case hex digits. Texts without a word
    (null, empty, white space) share fingerprint zero. A null ``doc_id`` stays null and
    is never a component's id unless the whole component has none. Repeated rows give
    repeated rows; an empty table gives an empty result; other columns are ignored.
    Documents with one fingerprint are one node of the graph, so large groups of
    copies never become pairs.
    """
    prints = stored(fingerprints(docs, shingle_words))
    member = connected_components(close_fingerprints(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    nodes = first.join(member, "fingerprint", "left")
    linked = nodes.where("component is not null").groupBy("component").agg(F.min("first_id").alias("linked_id"))
    heads = nodes.join(linked, "component", "left").select(
        "fingerprint", F.coalesce("linked_id", "first_id").alias("component_id")
    )
    return prints.join(heads, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each near-duplicate group; columns unchanged.

    Rows without a ``doc_id`` cannot be told apart and stay; rows that repeat an id count as one document.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    gone = groups.where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(small_side(gone), "doc_id", "left_anti").select(docs.columns)
