"""Exact duplicates by two passes over a Bloom filter of text hashes.

The first pass marks the filter slots that more than one hash falls into. The
second pass tests every row against those slots: only rows whose slots are all
marked can have a copy, and only they are shuffled. The filter's size follows the
number of rows up to a fixed limit; beyond it more rows are shuffled in vain, but
the result stays exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored

#: Slots per stored piece of the filter; a slot's place in its piece fits 16 bits.
PIECE = 1 << 16
HASHES = 2
#: Parts that the copies of one text are dealt into, so that no task holds a large group.
PARTS = 61


def _slots(digests: pa.Array, slots: int) -> np.ndarray:
    """The filter slots of each 32-byte digest, one column per hash function."""
    flat = np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 4)
    return (flat[:, :HASHES] % np.uint64(slots)).astype(np.int64)


def _crowded_slots(hashed: DataFrame, slots: int) -> np.ndarray:
    """Bit array of the slots that at least two rows of ``hashed`` fall into."""

    def fill(batches):
        for batch in batches:
            found, times = np.unique(_slots(batch.column(0), slots), return_counts=True)
            pieces = found // PIECE
            cuts = np.flatnonzero(np.diff(pieces)) + 1
            places, again = (found % PIECE).astype("<u2"), times > 1
            yield pa.RecordBatch.from_arrays([
                pa.array(pieces[np.concatenate(([0], cuts))] if len(found) else [], pa.int64()),
                pa.array([p.tobytes() for p in np.split(places, cuts)] if len(found) else [], pa.binary()),
                pa.array([p[a].tobytes() for p, a in zip(np.split(places, cuts), np.split(again, cuts))]
                         if len(found) else [], pa.binary()),
            ], ["piece", "seen", "again"])

    def merge(table: pa.Table) -> pa.Table:
        times = np.zeros(PIECE, np.int64)
        for name in ("seen", "again"):
            for places in table.column(name):
                times[np.frombuffer(places.as_py(), "<u2")] += 1
        return pa.table({"piece": table.column("piece")[:1], "bits": pa.array([np.packbits(times > 1).tobytes()], pa.binary())})

    marked = (hashed.select("digest").mapInArrow(fill, "piece long, seen binary, again binary")
              .groupBy("piece").applyInArrow(merge, "piece long, bits binary"))
    bits = np.zeros(slots // 8, np.uint8)
    for row in marked.toLocalIterator():
        bits[row.piece * PIECE // 8: (row.piece + 1) * PIECE // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def exact_duplicates(docs: DataFrame, max_filter_bytes: int = 1 << 26) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): which document of its equal texts stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are equal when they
    are identical; null counts as empty. Of equal texts the largest ``doc_id`` stays; of
    rows that repeat that id, one. Null ids come last. An empty table gives an empty
    result; other columns are ignored. ``max_filter_bytes`` bounds the filter that is
    gathered on the driver and sent to the executors.
    """
    hashed = stored(docs.select(
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"), "doc_id",
        F.monotonically_increasing_id().alias("row"),
    ))
    slots = min(max(PIECE, 1 << (16 * hashed.count()).bit_length()), 8 * max_filter_bytes)
    crowded = docs.sparkSession.sparkContext.broadcast(_crowded_slots(hashed, slots))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def test(batches):
        for batch in batches:
            at = _slots(batch.column(0), slots)
            hit = (crowded.value[at // 8] >> (7 - at % 8)) & 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hit.all(axis=1))],
                                             ["digest", "doc_id", "row", "repeated"])

    tested = stored(hashed.mapInArrow(test, f"digest binary, doc_id {kind}, row long, repeated boolean"))
    repeated = tested.where("repeated").withColumn("part", F.col("row") % PARTS)
    parts = repeated.groupBy("digest", "part").agg(F.max(F.struct("doc_id", "row")).alias("best"), F.count("*").alias("n"))
    best = parts.groupBy("digest").agg(
        F.max("best").alias("best"), F.sum("n").alias("group_size"), F.explode(F.collect_list("part")).alias("part"))
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return repeated.join(best, ["digest", "part"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), digest,
    ).unionByName(tested.where("not repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), digest,
    ))
