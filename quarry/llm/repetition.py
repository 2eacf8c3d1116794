"""Rules that reject texts which repeat themselves.

For several n-gram lengths, rolling hashes find the n-grams that occur more than once in
a text, and the share of characters inside them is measured; the same is done for lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest share of a text's characters inside n-grams that occurred before, by n; limits published for the MassiveText corpus.
GRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's characters inside lines that occurred before, from the same source.
LINE_LIMIT = 0.20
#: Length of the windows whose words are counted.
WINDOW = 5

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.arange(256)
_WHITE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
#: Bytes that begin a character which isn't white space.
_LETTER = ~_WHITE & (_BYTES & 0xC0 != 0x80)


def _repeats(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where n-grams stand whose hash occurs again later, and where those that occurred before."""
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    return order[:-1][same], order[1:][same]


def _covered(starts: np.ndarray, size: int, words: int) -> np.ndarray:
    """Which of a text's words lie inside the n-grams of ``size`` words that begin at ``starts``."""
    steps = np.zeros(words + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + size, -1)
    return np.cumsum(steps[:-1]) > 0


def measure(text: str | None) -> tuple:
    """Counts and repeated shares of one whole text, in the order of ``MEASURES``; zeros for null and empty."""
    raw = (text or "").encode()
    words = raw.split()
    points = np.frombuffer(raw, np.uint8)
    letters = _LETTER[points]
    total = int(letters.sum())
    earlier, dup_lines, dup_chars = set(), 0, 0
    for line in raw.split(b"\n"):
        if line in earlier:
            dup_lines += 1
            dup_chars += len(b"".join(line.split()).decode())
        elif line.strip():
            earlier.add(line)

    repeat_words, shares = 0, []
    if len(words) >= min(WINDOW, *GRAM_LIMITS):
        white = _WHITE[points]
        starts = np.flatnonzero(~white & np.append(True, white[:-1]))
        chars = np.add.reduceat(letters, starts, dtype=np.int64)
        values = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        grams = values
        for size in range(2, min(len(words), max(WINDOW, *GRAM_LIMITS)) + 1):
            grams = grams[:-1] * _MULTIPLIER + values[size - 1:]
            if size == WINDOW or size in GRAM_LIMITS:
                first, again = _repeats(grams)
                if size == WINDOW:
                    repeat_words = int(_covered(np.union1d(first, again), size, len(words)).sum())
                if size in GRAM_LIMITS:
                    shares.append(float(chars[_covered(again, size, len(words))].sum() / total))
    shares += [0.0] * (len(GRAM_LIMITS) - len(shares))
    return len(words), total, int(_SYMBOL[points].sum()), dup_lines, repeat_words, dup_chars / max(1, total), shares


MEASURES = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "line_share": "double", "gram_shares": "array<double>",
}


def _measures(texts: pa.Array) -> pa.Array:
    kinds = {"long": pa.int64(), "double": pa.float64(), "array<double>": pa.list_(pa.float64())}
    columns = list(zip(*(measure(t.as_py()) for t in texts))) or [()] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, kinds[k]) for c, k in zip(columns, MEASURES.values())], list(MEASURES))


def repetition_rules(docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its measures, ``base_failed`` and ``kept``.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts the words inside
    five-word windows that occur more than once, ``n_dup_lines`` the lines with a word that equal
    an earlier one. ``line_share`` and ``gram_shares`` (one for each n of ``GRAM_LIMITS``) are the shares of
    the characters in words that lie inside repeats of earlier lines and n-grams, overlaps counted once. ``base_failed`` texts have fewer
    than ``min_words`` words or more than ``max_repeat_percent`` percent repeated ones; ``kept`` texts
    pass that and every limit. A null text counts as empty and fails. Repeated rows are judged
    alike; an empty table gives an empty result; other columns are ignored.
    """
    within = F.col("line_share") <= LINE_LIMIT
    for place, limit in enumerate(GRAM_LIMITS.values()):
        within &= F.col("gram_shares")[place] <= limit
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measures = F.arrow_udf(_measures, f"struct<{', '.join(f'{name}: {kind}' for name, kind in MEASURES.items())}>")
    return docs.select("doc_id", measures("text").alias("m")).select("doc_id", "m.*").select(
        "*", failed.alias("base_failed"), (~failed & within).alias("kept"))
