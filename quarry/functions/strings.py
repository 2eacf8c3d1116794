"""Text helpers as Column expressions: search offsets, counts, regex groups and splits.

Offsets are 0-based and -1 on a miss; patterns are Java regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.columns import col


def find(c: str | Column, needle: str) -> Column:
    """0-based offset of the first occurrence of a literal, -1 when absent."""
    return F.instr(col(c), needle) - 1


def count_literal(c: str | Column, needle: str) -> Column:
    """Non-overlapping occurrences of a literal."""
    return F.regexp_count(col(c), F.lit(_quote(needle)))


def split_strip(c: str | Column, sep: str) -> Column:
    """Split on a literal separator and trim white space from each part."""
    return F.transform(F.split(col(c), _quote(sep)), lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))


def regex_groups(c: str | Column, pattern: str, groups: int) -> list[Column]:
    """Capture groups of the first match as columns; all NULL when there is no match."""
    c = col(c)
    hit = c.rlike(pattern)
    return [F.when(hit, F.regexp_extract(c, pattern, i)) for i in range(1, groups + 1)]


def regex_findall(c: str | Column, pattern: str, group: int = 0, ignore_case: bool = False) -> Column:
    """All matches (or one group of every match) as an array."""
    p = ("(?i)" if ignore_case else "") + pattern
    return F.regexp_extract_all(col(c), F.lit(p), group)


def regex_search(c: str | Column, pattern: str) -> tuple[Column, Column, Column]:
    """First match, its 0-based start and end (-1 and -1 when absent)."""
    c = col(c)
    m = F.regexp_substr(c, F.lit(pattern))
    start = F.regexp_instr(c, F.lit(pattern)) - 1
    end = F.when(m.isNotNull(), start + F.length(m)).otherwise(F.lit(-1))
    return m, start, end


def regex_match_start(c: str | Column, pattern: str) -> Column:
    """True when the pattern matches at the start of the text."""
    return col(c).rlike("^(?:" + pattern + ")")


def _quote(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in s)
