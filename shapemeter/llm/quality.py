"""Score texts for quality by a ranking learned from preferred and rejected texts.

Every text gets a strength, and a text of strength a is preferred to one of
strength b with the odds exp(a - b) (the Bradley-Terry model). The strength is
a sum of one smooth curve per measure of the text, such as the share of capital
letters or of repeated words, learned from pairs of a good and a poor text.
Every labelled text is in a pair. Where good texts begin is a quantile of the
strengths of all labelled texts: the share of poor ones among them.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapemeter.llm.batches import letters_of, sums_by_text, text_slices, words
from shapemeter.llm.columns import running_total, text_of
from shapemeter.session import temporary_tables, write_table

PAIRS = 40_000  # fewer texts than this meet several opponents each
MEASURES = "text_measures"
GOOD = 0.7  # score at the strength where good texts begin
_KNOTS = 9
_TASK_PAIRS = 20_000
_DIGITS = 4  # of the values that quantiles are taken of; few distinct ones take little memory
_RIDGE = 1e-3
_KINDS = ("blank", "lower", "upper", "digit", "mark", "symbol")


@functools.cache
def _character_kinds() -> np.ndarray:
    """The place in ``_KINDS`` of every character."""
    def kind(c):
        category = unicodedata.category(c)
        if c.isspace():
            return 0
        if category[0] in "LM":
            return 2 if category == "Lu" else 1
        return 3 if category[0] == "N" else 4 if c in ".,;:!?'\"()-" else 5

    return np.array([kind(chr(c)) for c in range(0x110000)], np.uint8)


def measures(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text, computed over the whole text; null texts count as empty."""
    strings = [t or "" for t in texts.to_pylist()]
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    kinds = _character_kinds()[np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), "<u4")]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    shares = np.stack([sums_by_text(kinds == k, ends) for k in range(len(_KINDS))], 1)
    shares /= np.maximum(sizes, 1)[:, None]

    codes, offsets, distinct = words(texts)
    n = np.diff(offsets)
    owner = np.repeat(np.arange(len(n)), n)
    letters = np.array([len(w) for w in letters_of(distinct)] or [0])
    capital = np.array([w.isupper() for w in distinct] or [False])
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    pairs, met = np.unique(owner * np.int64(len(distinct) + 1) + codes, return_counts=True)
    of = pairs // (len(distinct) + 1)
    most = np.zeros(len(n))
    np.maximum.at(most, of, met)
    some = np.maximum(n, 1)
    return np.column_stack([
        shares,
        np.log1p(n),
        np.log1p(np.bincount(of, minlength=len(n))) - np.log1p(n),
        most / some,
        sums_by_text(again, offsets) / some,
        sums_by_text(letters[codes], offsets) / some,
        sums_by_text(letters[codes] == 0, offsets) / some,
        sums_by_text(capital[codes], offsets) / some,
        np.array([s.count("\n") for s in strings]) / some,
    ])


@dataclass
class QualityModel:
    knots: np.ndarray  # rising values of every measure
    weights: np.ndarray
    threshold: float  # strength where good texts begin

    @staticmethod
    def curves(values: np.ndarray, knots: np.ndarray) -> np.ndarray:
        """Each measure as its weights between the two knots next to it."""
        parts = []
        for column, at in zip(values.T, knots):
            place = np.interp(column, at, np.arange(len(at)))
            parts.append(np.maximum(0, 1 - np.abs(place[:, None] - np.arange(len(at)))))
        return np.concatenate(parts, 1)

    def scores(self, values: np.ndarray) -> np.ndarray:
        strength = self.curves(values, self.knots) @ self.weights
        return 1 / (1 + np.exp(np.clip(self.threshold - strength, -30, 30) - np.log(GOOD / (1 - GOOD))))


def loss_sums(differences: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number of pairs, slope and bend of their logistic loss, as one row that can be added up."""
    doubt = 1 / (1 + np.exp(np.clip(differences @ weights, -30, 30)))
    bend = (differences.T * (doubt * (1 - doubt))) @ differences
    return np.concatenate([[len(differences)], -differences.T @ doubt, bend.ravel()])


def least_loss(sums: Callable[[np.ndarray], np.ndarray], size: int, steps: int = 25) -> np.ndarray:
    """The ``size`` weights with the least loss, whose ``loss_sums`` over all pairs ``sums`` gives.

    Newton's method; a small penalty keeps weights finite where the pairs can be told apart fully.
    """
    weights = np.zeros(size)
    for _ in range(steps):
        pairs, slope, bend = np.split(sums(weights), [1, 1 + size])
        step = np.linalg.solve(bend.reshape(size, size) / pairs + _RIDGE * np.eye(size),
                               slope / pairs + _RIDGE * weights)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_preferences(differences: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weights with the least logistic loss on ``differences`` (preferred minus rejected)."""
    return least_loss(lambda weights: loss_sums(differences, weights), differences.shape[1], steps)


def measure_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, text_measures) for every row.

    ``learn`` and ``score_quality`` take such a table in place of the texts, so
    that each text is measured once for both.
    """
    if MEASURES in docs.columns:
        return docs

    def measure(batches):
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), _lists(measures(batch.column("text")))], ["doc_id", MEASURES])

    kind = docs.select(id_column).schema[0].dataType.simpleString()
    return (docs.select(docs[id_column].alias("doc_id"), text_of(docs, text_column).alias("text"))
            .mapInArrow(measure, f"doc_id {kind}, {MEASURES} array<double>"))


def _lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, values.ravel())


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def pair_texts(labelled: DataFrame, n_good: int, n_poor: int) -> DataFrame:
    """(better, worse): the measures of good and poor texts, every text in at least one pair.

    Both classes are lined up by a hash of the id. The texts of the larger one
    meet those at the same place of the other, which starts again at its end.
    """
    larger, fewer = int(n_good >= n_poor), min(n_good, n_poor)
    opponents = min(fewer, -(-PAIRS // max(n_good, n_poor)))
    order = F.xxhash64("doc_id")
    lined = running_total(
        labelled.withColumn("hash", order).withColumn("part", F.shiftright("hash", 52)).withColumn("one", F.lit(1)),
        ["good"], "part", ["hash", "doc_id", MEASURES], "one", "place")
    many = lined.where(F.col("good") == larger).select(
        F.col(MEASURES).alias("mine"),
        F.explode(F.sequence(F.col("place"), F.col("place") + opponents - 1)).alias("meets"))
    few = lined.where(F.col("good") != larger).select(F.col(MEASURES).alias("other"), "place")
    pairs = many.join(few, F.col("meets") % fewer == F.col("place"))
    better, worse = ("mine", "other") if larger else ("other", "mine")
    tasks = 1 + max(n_good, n_poor) * opponents // _TASK_PAIRS
    return pairs.repartition(tasks, "meets").select(F.col(better).alias("better"), F.col(worse).alias("worse"))


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "quality") -> QualityModel | None:
    """A model learned from all labelled texts (1 good, 0 poor).

    Only sums over the texts' measures leave the executors. Null ids and other
    labels are not used. The result is None if either class has no text.
    """
    measured = measure_texts(docs, id_column, text_column)
    marks = (labels.select(labels[id_column].alias("__labelled"), labels[label_column].cast("int").alias("good"))
             .where(F.col("good").isin(0, 1)))
    with temporary_tables(docs.sparkSession):
        labelled = write_table(measured.join(marks, F.col("doc_id") == F.col("__labelled"))
                               .select("doc_id", "good", MEASURES), "labelled_measures")
        return _fit(labelled)


def _fit(labelled: DataFrame) -> QualityModel | None:
    counts = {r.good: r["count"] for r in labelled.groupBy("good").count().collect()}
    if len(counts) < 2:
        return None
    steps = np.linspace(0, 1, _KNOTS)
    width = len(labelled.first()[MEASURES])
    found = labelled.agg(*[F.percentile(F.round(F.col(MEASURES)[i], _DIGITS), steps.tolist()).alias(f"m{i}")
                           for i in range(width)]).first()
    # Equal quantiles are moved apart a little, as knots have to rise.
    knots = np.array(list(found)) + steps * 1e-9
    curves = QualityModel.curves
    pairs = write_table(pair_texts(labelled, counts[1], counts[0]), "text_pairs")

    def sums(weights):
        def add_up(batches):
            total = np.zeros(1 + len(weights) + len(weights) ** 2)
            for batch in batches:
                better, worse = (curves(_matrix(batch.column(c)), knots) for c in ("better", "worse"))
                total += loss_sums(better - worse, weights)
            yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

        return sum(np.frombuffer(r.sums) for r in pairs.mapInArrow(add_up, "sums binary").collect())

    weights = least_loss(sums, knots.size)

    def strengths(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"strength": curves(_matrix(batch.column(MEASURES)), knots) @ weights})

    poor = counts[0] / (counts[0] + counts[1])
    threshold = (labelled.select(MEASURES).mapInArrow(strengths, "strength double")
                 .agg(F.percentile(F.round("strength", _DIGITS), poor)).first()[0])
    return QualityModel(knots, weights, threshold)


def score_quality(docs: DataFrame, model: QualityModel | None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """(doc_id, score) for every row: 0 to 1, from ``GOOD`` on for good texts.

    Null and empty texts are measured like any other. Under no model nothing
    speaks against a text and all score 1. Repeated rows and null ids pass
    through, an empty table gives no rows, and other columns are never read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            values = batch.column(MEASURES)
            scores = shared.value.scores(_matrix(values)) if shared.value else np.ones(len(values))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": scores})

    measured = measure_texts(docs, id_column, text_column)
    return (measured.select(F.col("doc_id").cast("long").alias("doc_id"), MEASURES)
            .mapInArrow(score, "doc_id long, score double"))
