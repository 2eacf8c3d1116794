"""Quality scores for documents, learned from labelled ones.

Every text is reduced to a few statistics. Random Fourier features of them
approximate a Gaussian kernel, so kernel ridge regression becomes a linear fit whose
normal equations are sums over rows: tasks add up their own and Spark adds up the
tasks'. Isotonic regression then turns raw scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.sides import small_side
from quarry.llm.split import held_out
from quarry.session import stored

STATISTICS = 14
#: Tasks whose normal equations are added up; labelled rows are few numbers each.
FIT_TASKS = 256
#: Raw scores are rounded to this many steps per unit before calibration.
STEPS = 1000

_BYTES = np.arange(256)
_CLASSES = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57), _BYTES >= 128,
    np.isin(_BYTES, list(b".,;:'\"-")), np.isin(_BYTES, list(b"!?")),
    np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~")), _BYTES == 10,
]).astype(np.float64).T


def text_statistics(text: str | None) -> list[float]:
    """Size, character classes and repetitiveness of a whole text; the same numbers for null and empty."""
    text = text or ""
    raw = np.frombuffer(text.encode(), np.uint8)
    shares = np.bincount(raw, minlength=256) @ _CLASSES / max(1, len(raw))
    words = text.split()
    count, different = len(words), len(set(words))
    return [
        np.log1p(len(text)), np.log1p(count), min(len(text) / max(1, count), 50.0), *shares,
        np.log1p(different) / np.log1p(count) if count else 1.0,
        different / max(1, count),
        sum(map(eq, words, words[1:])) / max(1, count),
        float(count == 0),
    ]


@dataclass(frozen=True)
class KernelRidge:
    """Ridge weights on random Fourier features of standardised statistics, with calibration points."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    calibrated: np.ndarray | None = None
    features: int = 256
    seed: int = 7

    def map(self, stats: np.ndarray) -> np.ndarray:
        draw = np.random.default_rng(self.seed)
        directions = draw.standard_normal((STATISTICS, self.features)) / np.sqrt(STATISTICS)
        shifts = draw.uniform(0, 2 * np.pi, self.features)
        waves = np.cos((stats - self.centre) / self.spread @ directions + shifts) * np.sqrt(2 / self.features)
        return np.hstack([waves, np.ones((len(stats), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return self.map(stats) @ self.weights

    def probability(self, stats: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(stats), 0.5)
        return np.interp(self.score(stats), self.raw, self.calibrated)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, stats`` of every row."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            stats = pa.array([text_statistics(t) for t in batch.column(2).to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), stats], ["doc_id", "held_out", "stats"])

    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        run, f"doc_id {kind}, held_out boolean, stats array<double>")


def fit(labelled: DataFrame, ridge: float = 1e-3) -> KernelRidge:
    """Fit ``label`` (0 to 1) on ``stats``; without rows the model scores 0.5 throughout."""
    labelled = stored(labelled.select("stats", F.col("label").cast("double").alias("label")))
    moments = labelled.select(*(
        f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)
    )).first()
    if moments[0] is None:
        return KernelRidge(np.zeros(STATISTICS), np.ones(STATISTICS))
    spread = np.array(moments[STATISTICS:])
    start = KernelRidge(np.array(moments[:STATISTICS]), np.where(spread > 1e-9, spread, 1.0))

    def add(batches):
        size = start.features + 1
        total = np.zeros((size, size + 1))
        for batch in batches:
            mapped = start.map(_matrix(batch.column(0)))
            total += mapped.T @ np.hstack([mapped, batch.column(1).to_numpy(zero_copy_only=False)[:, None]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(size), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], ["row", "sums"])

    def merge(table: pa.Table) -> pa.Table:
        sums = np.sum(table.column("sums").to_pylist(), axis=0)
        return pa.table({"row": table.column("row")[:1], "sums": pa.array([sums.tolist()], pa.list_(pa.float64()))})

    schema = "row int, sums array<double>"
    rows = labelled.coalesce(FIT_TASKS).mapInArrow(add, schema).groupBy("row").applyInArrow(merge, schema).collect()
    equations = np.array([r.sums for r in sorted(rows, key=lambda r: r.row)])
    left, right = equations[:, :-1], equations[:, -1]
    weights = np.linalg.solve(left + ridge * left[-1, -1] / start.features * np.eye(len(left)), right)
    model = KernelRidge(start.centre, start.spread, weights)

    def rate(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.round(model.score(_matrix(batch.column(0))) * STEPS) / STEPS), batch.column(1)], ["raw", "label"])

    steps = labelled.mapInArrow(rate, "raw double, label double").groupBy("raw").agg(
        F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    curve = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="weight").fit(steps)
    return KernelRidge(start.centre, start.spread, weights, curve.boundaries.toArray(),
                       np.clip(curve.predictions.toArray(), 0, 1))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row of ``docs`` (doc_id, text).

    Learns from the rows of ``labels`` (doc_id, quality) whose document is not held out;
    several labels of a document are averaged, null ones ignored. ``score`` is the chance
    of label 1 and depends on the text alone; ``predicted`` is 1 from ``threshold`` on.
    Null and empty texts are scored alike. Repeated rows are scored alike; an empty table
    gives an empty result.
    """
    stats = stored(statistics(docs))
    truth = labels.groupBy("doc_id").agg(F.avg("quality").alias("label")).where("label is not null")
    model = docs.sparkSession.sparkContext.broadcast(fit(stats.where("not held_out").join(truth, "doc_id")))

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(model.value.probability(_matrix(batch.column(2))))],
                ["doc_id", "held_out", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return stats.mapInArrow(score, f"doc_id {kind}, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the documents scored below ``threshold``; rows without a ``doc_id`` stay."""
    rejected = quality_scores(docs, labels, threshold).where("predicted = 0").select("doc_id").distinct()
    return docs.join(small_side(rejected), "doc_id", "left_anti").select(docs.columns)
