"""Rearranges texts so that a model learns to fill in their middle.

A text is a list of units, each a word with the white space before it. Two ranks drawn
from the document's id cut it into prefix, middle and suffix. Ranks are turned into
character positions by an indexable skip list: every link of its lanes carries how many
units and how many code points it spans, and a search sums the links it follows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Links of a lane that one link of the next higher lane spans.
SPAN = 16
#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"


def unit_widths(text: str) -> np.ndarray:
    """Code points of each unit; white space after the last word is a unit of its own."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    white = (points == 0x20) | ((points >= 0x09) & (points <= 0x0D))
    last = np.flatnonzero(~white & np.append(white[1:], True)) + 1
    ends = np.append(last, len(points)) if len(points) and white[-1] else last
    return np.diff(ends, prepend=0)


class SkipList:
    """Positions of a text's units; ``lanes[0]`` has a link for each, higher lanes have fewer and wider ones."""

    def __init__(self, widths: np.ndarray):
        lanes = [(np.ones(len(widths), np.int64), widths.astype(np.int64))]
        while len(lanes[-1][0]) > SPAN:
            starts = np.arange(0, len(lanes[-1][0]), SPAN)
            lanes.append(tuple(np.add.reduceat(width, starts) for width in lanes[-1]))
        self.lanes = lanes

    def position(self, rank: int) -> int:
        """Code points in the first ``rank`` units."""
        link = units = points = 0
        for unit_lane, point_lane in reversed(self.lanes):
            while link < len(unit_lane) and units + unit_lane[link] <= rank:
                units += unit_lane[link]
                points += point_lane[link]
                link += 1
            link *= SPAN
        return int(points)


def _cuts(text: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
    """Units of each text and the code points before its two cuts, at ranks ``a`` and ``b`` modulo units plus one."""
    found = []
    for one, *draws in zip(text, a, b):
        widths = unit_widths(one.as_py())
        places = SkipList(widths)
        ranks = sorted(draw.as_py() % (len(widths) + 1) for draw in draws)
        found.append((len(widths), *map(places.position, ranks)))
    columns = zip(*found) if found else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n", "first", "second"])


def fill_in_middle(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs`` (doc_id, text).

    ``n`` counts the units of the whole text. ``rate`` percent of the texts are rearranged,
    ``suffix_first`` percent of those with the suffix before the prefix (form ``spm``), the
    others as ``psm``; the rest, empty texts and texts that already hold a mark are ``plain``
    and stay as they are, with null lengths. All draws depend on ``seed`` and ``doc_id`` alone,
    so rows that repeat an id are cut at the same ranks. Null texts count as empty and a null id as an
    empty one. An empty table gives an empty result; other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *draws)
    plain = (F.col("text") == "") | F.col("text").rlike(_MARKS) | (F.col("h3") % 100 >= rate)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm")
    cuts = F.arrow_udf(_cuts, "struct<n: long, first: long, second: long>")
    cut = rows.select("doc_id", "text", form.alias("form"), cuts("text", "h1", "h2").alias("cut"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substr("text", F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substr("text", first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substr("text", second + 1))
    moved = F.col("form") != "plain"
    return cut.select(
        "doc_id", "cut.n", "form",
        F.when(moved, F.col("cut.first")).alias("prefix_chars"),
        F.when(moved, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).otherwise(F.col("text")).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of."""
    part = F.split(output, _MARKS)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
