"""Exact distribution of encoded document lengths, answering every context limit.

Documents are reduced to one count per encoded length. Suffix sums over that
histogram say for each length how many documents and tokens lie at or above it,
which is all that totals, quantiles and truncated totals need.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import default_tokenizer, word_ids
from quarry.session import stored

#: Neighbouring lengths whose suffix sums are worked out in one task.
SPAN = 4096


def document_lengths(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``length`` (token ids) of every row's whole text; null and empty texts have 0."""
    path = tokenizer_file or default_tokenizer()

    def run(batches):
        for batch in batches:
            ids = word_ids(path)
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(ids.text(t)) // 4 for t in batch.column(0).to_pylist()], pa.int64())], ["length"])

    return docs.select("text").mapInArrow(run, "length long")


def length_table(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``length``, taken as a context limit.

    ``documents`` have exactly this length; ``documents_from`` and ``tokens_from`` count
    the documents at least as long and their tokens; ``truncated_tokens`` is what remains
    of the corpus when every document is cut to this length; ``share_within`` is the share
    of documents that fit whole. An empty table gives an empty result.
    """
    counts = stored(lengths.groupBy("length").agg(F.count("*").alias("documents"))
                    .withColumn("span", F.floor(F.col("length") / SPAN)))
    tokens = F.sum(F.col("length") * F.col("documents"))
    later = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = (
        counts.groupBy("span").agg(F.sum("documents").alias("d"), tokens.alias("t"))
        .select("span", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("d_later"),
                F.coalesce(F.sum("t").over(later), F.lit(0)).alias("t_later"))
    )
    whole = counts.agg(F.sum("documents").alias("d_all"), tokens.alias("t_all"))
    within = Window.partitionBy("span").orderBy(F.desc("length"))
    d_all, t_all = whole.first() or (0, 0)
    from_here = counts.join(spans, "span").select(
        "length", "documents",
        (F.sum("documents").over(within) + F.col("d_later")).alias("documents_from"),
        (F.sum(F.col("length") * F.col("documents")).over(within) + F.col("t_later")).alias("tokens_from"),
    )
    return from_here.select(
        "*",
        (F.lit(t_all) - F.col("tokens_from") + F.col("length") * F.col("documents_from")).cast("long").alias("truncated_tokens"),
        ((F.lit(d_all) - F.col("documents_from") + F.col("documents")) / F.lit(d_all)).alias("share_within"),
    )


def truncated_total(table: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut to ``limit``, for any limit."""
    shorter = F.when(F.col("length") < limit, F.col("length") * F.col("documents"))
    longer = F.when(F.col("length") >= limit, F.col("documents") * limit)
    return table.agg(F.coalesce(F.sum(F.coalesce(shorter, longer)), F.lit(0))).first()[0]


def length_quantile(table: DataFrame, share: float) -> int | None:
    """Smallest length that at least ``share`` of the documents do not exceed."""
    return table.where(F.col("share_within") >= share).agg(F.min("length")).first()[0]
