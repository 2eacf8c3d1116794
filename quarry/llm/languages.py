"""Language identification by error-correcting output codes.

Each language has a codeword, and one binary classifier over character n-grams
predicts each bit. A text gets the language whose codeword loses least against the
classifiers' margins, so a few wrong bits do not change the answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.split import held_out

#: Hashed trigrams of UTF-8 bytes.
GRAMS = 1 << 16
#: Bytes looked at in one go, so that long texts need little memory.
BLOCK = 1 << 20
UNKNOWN = "und"
#: Log-odds are worth this many trigrams of evidence.
EVIDENCE = 12.0

_LETTER = regex.compile(r"\p{L}")
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigrams(text: str) -> np.ndarray:
    """Hashed byte trigrams of the lower-cased text; ASCII characters other than letters are blanks."""
    raw = np.frombuffer(b" " + text.lower().encode().translate(_LETTERS_ONLY) + b" ", np.uint8).astype(np.uint32)
    return ((raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761)) >> 16


def codewords(languages: int, seed: int = 11) -> np.ndarray:
    """One row of -1 and 1 per language: every split of up to six languages, else random ones far apart."""
    if languages <= 6:
        splits = np.arange(1, 1 << max(0, languages - 1))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1, -1)
    draw, bits = np.random.default_rng(seed), 10 * int(np.ceil(np.log2(languages)))
    found = [draw.choice([-1, 1], (languages, bits)) for _ in range(50)]
    return max(found, key=lambda code: (bits - code @ code.T + 4 * bits * np.eye(languages, dtype=int)).min())


def trigram_counts(labelled: DataFrame) -> DataFrame:
    """``lang, gram, n`` over the whole texts of all rows of ``labelled`` (lang, text)."""

    def run(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total = totals.setdefault(lang, np.zeros(GRAMS, np.int64))
                for at in range(0, len(text), BLOCK):
                    np.add.at(total, trigrams(text[at: at + BLOCK]), 1)
        for lang, total in totals.items():
            gram = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(gram), pa.string()), pa.array(gram, pa.int32()), pa.array(total[gram])],
                ["lang", "gram", "n"])

    return labelled.select("lang", "text").mapInArrow(run, "lang string, gram int, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))


def bit_weights(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Log-odds of each trigram for each bit; languages on one side of a bit count equally."""
    share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    sides = [np.stack([share[column == side].mean(axis=0) for column in code.T]) for side in (1, -1)]
    return np.log(sides[0] / sides[1]).T.astype(np.float32)


def decode(margins: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Chance of each language: softmax of the logistic losses of its codeword."""
    loss = np.logaddexp(0, -EVIDENCE * margins[:, None, :] * code[None, :, :]).sum(axis=2)
    chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
    return chance / chance.sum(axis=1, keepdims=True)


def identify(docs: DataFrame, ambiguous_below: float = 0.6) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, ambiguous`` of every row of ``docs`` (doc_id, text, lang).

    Learns from the texts of all rows with a language that are not held out; a prediction
    depends on the text alone. ``lang_pred`` is ``und`` (score 0) for texts without a
    letter, null and empty ones included, and for all texts if no language was learned.
    ``ambiguous`` marks scores under ``ambiguous_below``. Repeated rows are treated alike;
    an empty table gives an empty result.
    """
    rows = trigram_counts(docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())).collect()
    names = sorted({r.lang for r in rows})
    place = {name: i for i, name in enumerate(names)}
    counts = np.zeros((len(names), GRAMS))
    for r in rows:
        counts[place[r.lang], r.gram] = r.n
    code = codewords(len(names))
    weights = bit_weights(counts, code) if code.size else np.zeros((GRAMS, 0), np.float32)
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def margin(text: str) -> np.ndarray:
        sums = [model.value[trigrams(text[at: at + BLOCK])].sum(axis=0) for at in range(0, len(text), BLOCK)]
        return np.sum(sums, axis=0) / len(text)

    def run(batches):
        for batch in batches:
            texts = batch.column(2).to_pylist()
            known = np.array([bool(names) and t is not None and _LETTER.search(t) is not None for t in texts], bool)
            best, score = np.zeros(len(texts), int), np.zeros(len(texts))
            if known.any():
                chance = decode(np.stack([margin(t) for t, k in zip(texts, known) if k]), code)
                best[known], score[known] = chance.argmax(axis=1), chance.max(axis=1)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1),
                pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()), pa.array(score),
            ], ["doc_id", "held_out", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        run, f"doc_id {kind}, held_out boolean, lang_pred string, score double"
    ).withColumn("ambiguous", F.col("score") < ambiguous_below)
