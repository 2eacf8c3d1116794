"""Packing documents into training sequences by vector best-fit.

A piece's demands - tokens, one document, attention cost - follow from its length
alone, so pieces of one length are interchangeable. Best-fit therefore runs over the
histogram of lengths, which is no larger than the token limit, and places whole runs
of equal pieces into runs of equal sequences. Spark numbers the pieces within each
length and looks up where each number goes.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import default_tokenizer, word_ids
from quarry.session import stored

#: Pieces that a worker hands on at a time, so that its memory doesn't depend on the size of its input batches.
HANDED_ON = 1024


@dataclass(frozen=True)
class Limits:
    """Capacities of one sequence. Attention cost is the sum of squared piece lengths.

    Unset limits are those that the token limit implies. ``weights`` weigh tokens,
    documents and attention cost when sequences are compared.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3)

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.int64)


def token_pieces(docs: DataFrame, max_tokens: int = 2048, tokenizer_file: str | None = None, end_id: int = 0,
                 with_ids: bool = True) -> DataFrame:
    """Token ids of every row's whole text and ``end_id``, cut only where longer than ``max_tokens``.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, unless ``with_ids`` is off,
    ``ids``: the piece's little-endian unsigned 32-bit ids, which the checksum covers.
    A null text counts as empty and has ``end_id`` alone.
    """
    path = tokenizer_file or default_tokenizer()
    kind = docs.schema["doc_id"].dataType.simpleString()
    end, step = np.array([end_id], "<u4").tobytes(), 4 * max_tokens
    names = ["row", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def cut(texts):
        words = word_ids(path)
        for row, text in enumerate(texts):
            ids = words.text(text.as_py()) + end
            for at in range(0, len(ids), step):
                part = ids[at: at + step]
                yield (row, at // step, at // 4, len(part) // 4, zlib.crc32(part), part)[:len(names)]

    def run(batches):
        for batch, rows in ((batch, rows) for batch in batches for rows in batched(cut(batch.column(1)), HANDED_ON)):
            columns = dict(zip(names, zip(*rows)))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(columns["row"], pa.int64())), pa.array(columns["piece"], pa.int32()),
                *(pa.array(columns[n], pa.int64()) for n in names[2:5]),
                *(pa.array(columns[n], pa.binary()) for n in names[5:]),
            ], ["doc_id", *names[1:]])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


def plan_sequences(counts: dict[int, int], limits: Limits = Limits(), by: str = "norm") -> np.ndarray:
    """Where the pieces of each length go, longest first, given ``counts`` of pieces by length.

    Each row ``(length, first, sequence, each, offset)`` sends the pieces of that length
    numbered from ``first`` on to sequences from ``sequence`` on, ``each`` per sequence,
    side by side from ``offset``. Among the sequences that can take a piece under every
    limit, the one with the smallest weighted residual norm (``by="norm"``) or the smallest
    weighted dot product of residual and demand (``by="dot"``) is filled.
    """
    most = limits.vector()
    weights = np.array(limits.weights)
    free = np.empty((0, 3), np.int64)  # what is left in each run of equal sequences
    runs = np.empty((0, 2), np.int64)  # its first sequence and its number of sequences
    rules, made = [], 0
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length], np.int64)
        if (need > most).any():
            raise ValueError(f"a piece of {length} tokens exceeds the limits of a sequence")
        left, first = counts[length], 0
        while left:
            fits = np.flatnonzero((free >= need).all(axis=1))
            if len(fits):
                gap = (free[fits] - need) / most if by == "norm" else free[fits] / most * (need / most)
                at = fits[np.argmin((gap * gap if by == "norm" else gap) @ weights)]
                room, (start, wide) = free[at], runs[at]
                keep = np.arange(len(free)) != at
                free, runs = free[keep], runs[keep]
            else:
                room, start = most, made
                wide = -(-left // int((most // need).min()))
                made += wide
            each = int(min((room // need).min(), left))
            used = int(min(wide, left // each))
            rules.append((length, first, start, each, most[0] - room[0]))
            first, left = first + used * each, left - used * each
            free = np.vstack([free, room - each * need, room])
            runs = np.vstack([runs, (start, used), (start + used, wide - used)])
            open_ = (runs[:, 1] > 0) & (free > 0).all(axis=1)
            free, runs = free[open_], runs[open_]
    return np.array(rules, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, limits: Limits = Limits(), by: str = "norm") -> DataFrame:
    """``pieces`` (doc_id, piece, length and any other columns) with ``sequence_id`` and ``offset``.

    Every piece gets a place; the pieces of a sequence lie side by side from 0 and keep all
    limits. Pieces longer than the limits allow raise an error. Columns named ``sequence_id``
    or ``offset`` are replaced. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions")))).alias("_salt")
    salted = stored(pieces.select("*", salt))
    counts = stored(salted.groupBy("length", "_salt").agg(F.count("*").alias("_n")))
    rules = plan_sequences({r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("_n")).collect()}, limits, by)
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    order = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")
    numbered = salted.withColumn("_number", F.row_number().over(order)).join(bases, ["length", "_salt"]).select(
        *(F.col(f"`{n}`") for n in names), (F.col("_number") - 1 + F.col("_base")).alias("_number")
    )
    sent = spark.sparkContext.broadcast(rules[np.lexsort((rules[:, 1], rules[:, 0]))])
    length_at = names.index("length")

    def place(batches):
        table = sent.value
        keys = (table[:, 0] << 40) + table[:, 1]
        for batch in batches:
            length = batch.column(length_at).to_numpy(zero_copy_only=False)
            number = batch.column(len(names)).to_numpy(zero_copy_only=False)
            rule = table[np.searchsorted(keys, (length << 40) + number, "right") - 1] if len(length) else table[:0]
            within = number - rule[:, 1]
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:-1], pa.array(rule[:, 2] + within // rule[:, 3], pa.int64()),
                pa.array(rule[:, 4] + within % rule[:, 3] * length, pa.int64()),
            ], [*names, "sequence_id", "offset"])

    schema = pieces.select(*names, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return numbered.mapInArrow(place, schema)
