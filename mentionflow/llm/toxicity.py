"""Scoring toxic passages by maximum-scoring segments.

Each word has a weight: the log-odds of toxic against other labelled texts,
with a Dirichlet prior from all of them, less its uncertainty. A passage is a
stretch of words whose weights add up to more than any longer or shorter one;
all of them are found in one pass. The best three passages of a text are
compared with what clean texts of its length reach by chance (an extreme-value law), and a
logistic curve turns that into a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.tables import read_corpus, saved, without
from mentionflow.llm.words import PUNCTUATION, pieces, text_bytes, word_hashes, word_starts
from mentionflow.llm.workers import begin_task

#: Labelled texts that the model is fitted on at most, which also bounds its words.
FIT_ROWS = 20_000
#: Taken from every weight, so that long texts don't add up small ones.
DRIFT = 1.0


@dataclass(frozen=True)
class WordWeights:
    """Weights by the sorted 64-bit hashes of the words; the last weight is that of all other words."""

    words: np.ndarray
    weights: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.words, hashes)
        known = np.append(self.words, np.uint64(0))[at] == hashes
        return self.weights[np.where(known, at, len(self.words))]


@dataclass(frozen=True)
class Model:
    weights: WordWeights
    scale: float
    chance: float
    slope: float
    offset: float

    def excess(self, best: np.ndarray, words: np.ndarray) -> np.ndarray:
        """How far the best passage exceeds what chance gives in a clean text of this length."""
        return self.scale * best - np.log(self.chance * np.maximum(words, 1))

    def score(self, best: np.ndarray, words: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.excess(best, words) + self.offset, -30, 30)))


def plain_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word without its case, and the number of words before each text."""
    data, rows = text_bytes(column)
    starts, before = word_starts(data, rows, PUNCTUATION)
    return word_hashes(data, starts, lower=True, blanks=PUNCTUATION), before


def all_segments(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments: first word, last word, sum of weights.

    Linear time: only words of positive weight are visited, and each candidate
    knows the last one before it that starts from a lower sum, so a search
    passes over those in between at once.
    """
    kept: list[tuple[int, int, float, float, int]] = []
    good = np.flatnonzero(weights > 0)
    if not len(good):
        return []
    total = np.cumsum(weights, dtype=np.float64)
    for place, right, weight in zip(good.tolist(), total[good].tolist(), weights[good].tolist()):
        first, left = place, right - weight
        while True:
            at = len(kept) - 1
            while at >= 0 and kept[at][2] >= left:
                at = kept[at][4]
            if at < 0 or kept[at][3] >= right:
                break
            first, left = kept[at][0], kept[at][2]
            del kept[at:]
        kept.append((first, place, left, right, at))
    return [(a, b, right - left) for a, b, left, right, _ in kept]


def best_segments(weights: np.ndarray) -> float:
    """The sum of the three best segments, or 0."""
    return sum(sorted((s for _, _, s in all_segments(weights)), reverse=True)[:3])


def word_weights(labelled: DataFrame, prior: float = 0.05) -> WordWeights:
    """Log-odds of each word from rows of ``text`` and ``toxic``, less 1.6 standard errors.

    A word that always follows the same words comes from copies of one text.
    So a count is lowered to the number of different words before it, which
    a 64-bit mask estimates as long as it is small.
    """

    def count(batches):
        begin_task()
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, before = plain_hashes(piece.column("text"))
                toxic = np.repeat(piece.column("toxic").to_numpy(), np.diff(before)) == 1
                mark = np.uint64(1) << np.append(np.uint64(0), hashes[:-1] % np.uint64(64))[:len(hashes)]
                words, at = np.unique(hashes, return_inverse=True)
                seen, marks = [], np.zeros((2, len(words)), dtype=np.uint64)
                for k, mask in enumerate((~toxic, toxic)):
                    seen.append(np.bincount(at[mask], minlength=len(words)))
                    np.bitwise_or.at(marks[k], at[mask], mark[mask])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v) for v in (words.view(np.int64), *seen, *marks.view(np.int64))],
                    names=["word", "clean", "toxic", "clean_marks", "toxic_marks"])

    sums = (labelled.mapInArrow(count, "word LONG, clean LONG, toxic LONG, clean_marks LONG, toxic_marks LONG")
            .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"),
                                 *(F.bit_count(F.bit_or(c)).alias(c) for c in ("clean_marks", "toxic_marks")))
            .toArrow())  # one row for each word of the labelled texts
    words = sums.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    clean, toxic = np.zeros(len(words) + 1), np.zeros(len(words) + 1)  # the last is for all other words
    for out, name in ((clean, "clean"), (toxic, "toxic")):
        marks = sums.column(f"{name}_marks").to_numpy()
        different = np.where(marks < 60, -64 * np.log1p(-np.minimum(marks, 60) / 64), np.inf)
        out[:-1] = np.minimum(sums.column(name).to_numpy(), different)[order]
    a = prior * (clean + toxic) + 0.05
    n_clean, n_toxic = clean.sum() + a.sum(), toxic.sum() + a.sum()
    odds = (np.log((toxic + a) / (n_toxic - toxic - a + 1)) - np.log((clean + a) / (n_clean - clean - a + 1)))
    weights = odds - 1.6 * np.sqrt(1 / (toxic + a) + 1 / (clean + a)) - DRIFT
    return WordWeights(words[order], weights.astype(np.float32))


def best_passages(texts: DataFrame, weights: WordWeights, keep: list[str]) -> DataFrame:
    """The columns ``keep``, the number of words, and the sum of the best passages of each text."""

    def run(batches):
        begin_task()
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, before = plain_hashes(piece.column("text"))
                w = weights.of(hashes)
                best = [best_segments(w[a:b]) for a, b in zip(before[:-1].tolist(), before[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [*(piece.column(c) for c in keep), pa.array(np.diff(before)), pa.array(best, pa.float64())],
                    names=[*keep, "words", "best"])

    schema = texts.select(*keep, F.lit(0).cast("long").alias("words"), F.lit(0.0).alias("best")).schema
    return texts.select(*keep, "text").mapInArrow(run, schema)


def calibrated(weights: WordWeights, words: np.ndarray, best: np.ndarray, toxic: np.ndarray) -> Model:
    """Fit the chance law on clean texts, then the curve on all by Newton steps with a small ridge."""
    clean = best[toxic == 0] if (toxic == 0).any() else np.zeros(1)
    scale = float(np.clip(np.pi / np.sqrt(6) / max(clean.std(), 1e-6), 0.05, 2.0))
    length = np.log(np.maximum(words[toxic == 0], 1)) if (toxic == 0).any() else np.zeros(1)
    chance = float(np.exp(np.clip((scale * clean - length).mean() - 0.5772, -30, 30)))
    model = Model(weights, scale, chance, 1.0, 0.0)
    x = np.stack([model.excess(best, words), np.ones(len(best))], axis=1)
    part = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ part, -30, 30)))
        slope = x.T @ (toxic - p) - 0.01 * part
        bend = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 0.01 * np.eye(2)
        part = part + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return Model(weights, scale, chance, max(float(part[0]), 0.0), float(part[1]))


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Model:
    """Train on the texts of at most ``rows`` labelled documents, chosen by a hash of doc_id.

    Labels are 0 or 1; others and nulls are left out. Two thirds of the texts
    give the weights, the others the calibration, which thus sees new texts.
    """
    chosen = (labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .withColumn("_h", F.xxhash64("doc_id")).orderBy("_h", "doc_id").limit(rows))
    known = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    weights = word_weights(known.where("pmod(_h, 3) > 0").select("text", "toxic"))
    seen = best_passages(known.where("pmod(_h, 3) = 0"), weights, ["toxic"]).toArrow()  # at most ``rows`` numbers
    return calibrated(weights, *(seen.column(c).to_numpy() for c in ("words", "best", "toxic")))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) by the text alone; null and empty texts have no words and a low score."""
    excess = F.col("best") * model.scale - F.log(F.greatest("words", F.lit(1)) * model.chance)
    x = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), excess * model.slope + model.offset))
    return best_passages(docs, model.weights, ["doc_id"]).select("doc_id", (1 / (1 + F.exp(-x))).alias("score"))


def toxic_passages(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, first_word, last_word, score) of the passages of toxic texts that exceed chance.

    ``score`` is the sum of the words' weights.
    """

    def run(batches):
        begin_task()
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, before = plain_hashes(piece.column("text"))
                weights = model.weights.of(hashes)
                rows = []
                for doc, a, b in zip(piece.column("doc_id").to_pylist(), before[:-1].tolist(), before[1:].tolist()):
                    w = weights[a:b]
                    if model.score(best_segments(w), b - a) >= 0.5:
                        rows += [(doc, x, y, s) for x, y, s in all_segments(w) if model.excess(s, b - a) > 0]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("doc_id", "first_word", "last_word", "score"), r)) for r in rows],
                    schema=pa.schema([("doc_id", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                                      ("score", pa.float64())]))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id LONG, first_word LONG, last_word LONG, score DOUBLE")


def held_out() -> Column:
    """Documents whose labels are kept for measuring."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below one half, with all their columns."""
    model = fit(docs, labels.where(~held_out()))
    return without(docs, scored(docs, model).where("score >= 0.5"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score of every document, trained without the labels of a fifth of them."""
    docs, labels = (read_corpus(spark, tables_dir, t) for t in ("documents", "labels"))
    model = fit(docs, labels.where(~held_out()))
    return scored(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                      (F.col("score") >= 0.5).cast("int").alias("predicted"))
