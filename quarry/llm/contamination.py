"""Benchmark passages inside documents.

Only stretches of a text that share a shingle with a benchmark item can resemble it,
so windows of the item's size are laid where one does. Windows and items meet through
a multi-index over SimHash blocks, which finds every fingerprint within the radius,
and the weighted similarity of their shingles decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.sides import small_side
from quarry.llm.words import shingle_hashes, simhash, words_or_characters
from quarry.session import stored

#: Fingerprints are looked up by four blocks of 16 bits.
BLOCKS = 4


def _blocks(fingerprint: Column) -> list[Column]:
    return [F.shiftrightunsigned(fingerprint, 16 * k).bitwiseAND(F.lit(0xFFFF)) for k in range(BLOCKS)]


def short_passages(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5) -> DataFrame | None:
    """``doc_id, item_id, start, similarity`` where documents hold all words of an item shorter than a shingle.

    None if there is no such item.
    """
    short = stored(
        benchmark.select("item_id", words_or_characters(F.col("text")).alias("w"))
        .where(F.size("w").between(1, shingle_words - 1))
        .groupBy(F.size("w").alias("size"), F.xxhash64("w").alias("hash")).agg(F.min("item_id").alias("item_id")))
    sizes = sorted(r[0] for r in short.select("size").distinct().collect())
    if not sizes:
        return None
    texts = docs.select("doc_id", words_or_characters(F.col("text")).alias("w"))

    def runs(size: int) -> Column:
        return F.transform(shingle_hashes(F.col("w"), size), lambda h, i: F.struct(
            F.lit(size).alias("size"), h.alias("hash"), i.alias("start")))

    return texts.select("doc_id", F.explode(F.concat(*map(runs, sizes))).alias("run")).select("doc_id", "run.*").join(
        small_side(short), ["size", "hash"]).groupBy("doc_id", "item_id").agg(
        F.min("start").alias("start")).withColumn("similarity", F.lit(1.0))


def benchmark_items(benchmark: DataFrame, shingle_words: int = 5) -> DataFrame:
    """``item_id, size, shingles, weight, fingerprint`` of every different item with a whole shingle.

    Items of equal words are one item under their smallest ``item_id``. A shingle weighs one
    over the number of items that hold it; ``weight`` is an item's total. Shingles that only the
    document has weigh as much as the item's do on average, so shared passages are found as well.
    """
    hashed = benchmark.select("item_id", words_or_characters(F.col("text")).alias("w")).where(F.size("w") >= shingle_words).select(
        "item_id", shingle_hashes(F.col("w"), shingle_words).alias("hashes"))
    items = stored(hashed.groupBy("hashes").agg(F.min("item_id").alias("item_id")))
    each = items.select("item_id", F.explode(F.array_distinct("hashes")).alias("hash"))
    weights = each.groupBy("hash").agg((1 / F.count("*")).alias("weight"))
    weighted = each.join(weights, "hash").groupBy("item_id").agg(
        F.collect_list(F.struct("hash", "weight")).alias("shingles"), F.sum("weight").alias("weight"))
    return stored(items.join(weighted, "item_id").select(
        "item_id", "hashes", F.size("hashes").alias("size"), "shingles", "weight", simhash(F.col("hashes")).alias("fingerprint")))


def contaminated(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8,
                 radius: int = 19) -> DataFrame:
    """``doc_id, item_id, start, similarity``: each document's best window for each item it holds.

    ``start`` is the window's first shingle in the text, from 0. Texts are compared by their
    lower-cased letters and digits, in scripts without spaces by single characters. An item
    shorter than a shingle is found wherever all its words follow each other. ``radius`` bounds
    the differing fingerprint bits. Null and empty texts match nothing; rows without a ``doc_id``
    are reported with a null id; repeated rows count once.
    """
    items = benchmark_items(benchmark, shingle_words)
    places = small_side(items.select("size", F.posexplode("hashes").alias("place", "hash")).distinct())
    texts = docs.select("doc_id", F.xxhash64("text").alias("row"), words_or_characters(F.col("text")).alias("w")).select(
        "doc_id", "row", shingle_hashes(F.col("w"), shingle_words).alias("hashes"))
    windows = (
        texts.select("doc_id", "row", F.posexplode_outer("hashes").alias("at", "hash")).join(places, "hash")
        .select("doc_id", "row", F.struct(F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start"), "size").alias("window"))
        .distinct().groupBy(F.col("doc_id").alias("_doc"), F.col("row").alias("_row")).agg(F.collect_list("window").alias("windows"))
    )
    cut = (
        docs.select("doc_id", F.xxhash64("text").alias("row"), "text")
        .join(small_side(windows, "1 + size(windows)"), F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("row") == F.col("_row")))
        .select("doc_id", "windows", words_or_characters(F.col("text")).alias("w"))
        .select("doc_id", "windows", shingle_hashes(F.col("w"), shingle_words).alias("hashes"))
        .select("doc_id", "hashes", F.explode("windows").alias("window"))
        .select("doc_id", "window.start", F.slice("hashes", F.col("window.start") + 1, F.col("window.size")).alias("part"))
    )
    probes = stored(cut.select("doc_id", "start", "part", simhash(F.col("part")).alias("print")))
    near = F.filter(F.sequence(F.lit(0), F.lit(0xFFFF)), lambda m: F.bit_count(m) <= radius // BLOCKS)
    index = items.select("item_id", "fingerprint", F.posexplode(F.array(*_blocks(F.col("fingerprint")))).alias("block", "bits")).select(
        F.struct("item_id", "fingerprint").alias("item"), "block", F.explode(F.transform(near, lambda m: m.bitwiseXOR(F.col("bits")))).alias("bits")
    ).groupBy("block", "bits").agg(F.collect_list("item").alias("held"))
    close = F.filter("held", lambda item: F.bit_count(F.col("print").bitwiseXOR(item["fingerprint"])) <= radius)
    found = probes.select("*", F.posexplode(F.array(*_blocks(F.col("print")))).alias("block", "bits")).join(
        small_side(index, "1 + size(held) / 4"), ["block", "bits"]
    ).select("doc_id", "start", "part", F.explode(close).alias("item")).select("doc_id", "start", "part", "item.item_id").distinct()
    shared = F.filter("shingles", lambda s: F.array_contains("part", s["hash"]))
    scored = found.join(items.select("item_id", "shingles", "weight"), "item_id").select(
        "doc_id", "item_id", "start", "weight", (F.col("weight") / F.size("shingles")).alias("mean"), shared.alias("shared"), F.size(F.array_distinct("part")).alias("different")
    ).select("doc_id", "item_id", "start", (
        F.aggregate("shared", F.lit(0.0), lambda total, s: total + s["weight"])
        / (F.col("weight") + (F.col("different") - F.size("shared")) * F.col("mean"))).alias("similarity"))
    best = scored.where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(
        F.max_by("start", F.struct("similarity", -F.col("start"))).alias("start"), F.max("similarity").alias("similarity"))
    short = short_passages(docs, benchmark, shingle_words)
    return best if short is None else best.unionByName(short)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = 5) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without a ``doc_id`` stay.

    Items of fewer than ``min_words`` words (characters in scripts without spaces) remove nothing:
    ordinary texts hold such words by chance. ``contaminated`` reports them all the same.
    """
    telling = benchmark.where(F.size(words_or_characters(F.col("text"))) >= min_words)
    found = small_side(contaminated(docs, telling).select("doc_id").distinct())
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
