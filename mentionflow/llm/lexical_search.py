"""The documents that best match each of many queries by their words.

An index stores how often each document holds each of its terms. To search it,
the weights of a document's terms, its impacts, are folded into a sketch: term
hashes choose the slots, and a slot keeps the largest impact. Looking up a
query's terms there gives a score that the document cannot exceed. Documents
are scored exactly in descending order of these bounds, until the next bound is
below the scores already found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionflow.llm.tables import read_corpus, saved
from mentionflow.llm.words import PUNCTUATION, pieces, text_bytes, word_hashes, word_starts
from mentionflow.llm.workers import begin_task

INDEX_SCHEMA = ("documents LONG, terms LONG, doc_ids BINARY, lengths BINARY, distinct BINARY, hashes BINARY, "
                "occurrences BINARY")
#: Slots of a document's sketch.
SLOTS = 2048
#: Documents of an index block at most; the sketches of one block are in memory together.
BLOCK_DOCS = 1000
#: Queries that are searched for in one pass over the index.
TOGETHER = 1000
#: Documents that are scored exactly before the bounds are looked at again.
STEP = 256


def term_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text its number of terms and of distinct ones; then all distinct terms' hashes and their occurrences.

    A term is a run of letters A to Z in either case, digits and characters
    beyond ASCII. The hashes of a text ascend. A null text has no terms.
    """
    data, rows = text_bytes(column)
    starts, before = word_starts(data, rows, PUNCTUATION)
    hashes = word_hashes(data, starts, lower=True, blanks=PUNCTUATION)
    lengths = np.diff(before)
    doc = np.repeat(np.arange(len(lengths)), lengths)
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1]))[:len(hashes)])
    return (lengths, np.bincount(doc[first], minlength=len(lengths)), hashes[first],
            np.diff(np.append(first, len(hashes))))


def index_terms(docs: DataFrame, key: str = "doc_id", text: str = "text", block_bytes: int = 1 << 20) -> DataFrame:
    """Store every document's terms, in blocks of documents; returns the stored index."""
    def blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batch, text, block_bytes):
            for at in range(0, piece.num_rows, BLOCK_DOCS):
                yield piece.slice(at, BLOCK_DOCS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin_task()
        for batch in batches:
            for piece in blocks(batch):
                lengths, distinct, hashes, occurrences = term_counts(piece.column(text))
                keys = piece.column(key).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_pydict({
                    "documents": pa.array([np.count_nonzero(lengths)], pa.int64()), "terms": pa.array([lengths.sum()], pa.int64()),
                    "doc_ids": [keys.astype("<i8").tobytes()], "lengths": [lengths.astype("<i8").tobytes()],
                    "distinct": [distinct.astype("<i8").tobytes()], "hashes": [hashes.astype("<u8").tobytes()],
                    "occurrences": [occurrences.astype("<u4").tobytes()]})

    return saved(docs.select(key, text).mapInArrow(count, INDEX_SCHEMA), "terms")


@dataclass
class Queries:
    """Some queries' distinct terms, one query after the other, and what the whole corpus says about them."""

    #: Distinct terms of all queries, ascending, and the weight of each.
    vocabulary: np.ndarray
    weights: np.ndarray
    #: For each query the places of its terms in the vocabulary.
    terms: list[np.ndarray]
    documents: int
    corpus_terms: int


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of the corpus' documents hold: rare terms weigh more."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Best:
    """The ``k`` best documents of one query so far: highest score, then lowest id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def least(self) -> int:
        """A document needs this score to be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores[scores > 0]), np.append(self.ids, ids[scores > 0])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def search_block(row: dict, queries: Queries, best: list[Best]) -> int:
    """Update each query's best documents with those of one block; returns how many were scored exactly."""
    ids, lengths = np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["lengths"], "<i8")
    hashes, occurrences = np.frombuffer(row["hashes"], "<u8"), np.frombuffer(row["occurrences"], "<u4").astype(np.int64)
    doc = np.repeat(np.arange(len(ids)), np.frombuffer(row["distinct"], "<i8"))
    # Terms of a document longer than the average count for less.
    norm = 100 - 50 + 50 * lengths * queries.documents // queries.corpus_terms
    impacts = 1_000_000_000 * occurrences // (1000 * occurrences + 20 * norm[doc])
    sketch = np.zeros((SLOTS, len(ids)), dtype=np.int64)
    np.maximum.at(sketch.reshape(-1), (hashes % np.uint64(SLOTS)).astype(np.int64) * len(ids) + doc, impacts)

    # The exact impacts of the queries' terms, found by document and term.
    place = np.minimum(np.searchsorted(queries.vocabulary, hashes), len(queries.vocabulary) - 1)
    asked = queries.vocabulary[place] == hashes
    known, known_impacts = doc[asked] * len(queries.vocabulary) + place[asked], impacts[asked]
    slots = (queries.vocabulary % np.uint64(SLOTS)).astype(np.int64)
    scored = 0
    for terms, found in zip(queries.terms, best):
        weights = queries.weights[terms]
        bounds = weights @ sketch[slots[terms]]
        left = np.flatnonzero(bounds >= found.least())
        left = left[np.argsort(-bounds[left], kind="stable")]
        while len(left) and bounds[left[0]] >= found.least():
            now, left = left[:STEP], left[STEP:]
            wanted = now[:, None] * len(queries.vocabulary) + terms
            at = np.minimum(np.searchsorted(known, wanted), max(len(known) - 1, 0))
            exact = np.where(known[at] == wanted, known_impacts[at], 0) @ weights if len(known) else np.zeros(len(now), np.int64)
            found.add(exact, ids[now])
            scored += len(now)
    return scored


def prepare(index: DataFrame, texts: list[str | None], documents: int, corpus_terms: int) -> Queries:
    """The terms of some query texts, weighed by how many documents of the index hold them."""
    _, distinct, hashes, _ = term_counts(pa.array(texts, pa.string()))
    vocabulary, place = np.unique(hashes, return_inverse=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for data in batch.column("hashes"):
                held = np.frombuffer(data.as_buffer(), "<u8")
                at = np.minimum(np.searchsorted(vocabulary, held), len(vocabulary) - 1)
                holding += np.bincount(at[vocabulary[at] == held], minlength=len(vocabulary))
        some = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"term": pa.array(some, pa.int32()), "holding": pa.array(holding[some])})

    holding = np.zeros(len(vocabulary), dtype=np.int64)
    if len(vocabulary):
        counted = index.select("hashes").mapInArrow(count, "term INT, holding LONG").groupBy("term").agg(F.sum("holding"))
        for term, n in counted.collect():  # one row per term of these queries
            holding[term] = n
    weights = np.array([term_weight(documents, int(n)) for n in holding], dtype=np.int64)
    return Queries(vocabulary, weights, np.split(place, np.cumsum(distinct)[:-1]), documents, corpus_terms)


def search(index: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of each item, fewer if fewer share a term with it.

    ``items`` has ``item_id`` and ``text``. Rows that are equal in both are one
    item; two texts under one id are ranked apart. Items without terms, and an
    index without any, give no rows. Equal scores go by ascending ``doc_id``.

    Items are taken in sets of about ``TOGETHER``, one search through the whole
    index for each set, so the driver and the tasks hold one set at a time.
    """
    spark = index.sparkSession
    documents, corpus_terms = index.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    asked = saved(items.select("item_id", "text").where(F.col("text").isNotNull()).distinct(), "items")
    sets = math.ceil(asked.count() / TOGETHER) if documents else 0
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, rank INT, doc_id LONG, score LONG"
    result = spark.createDataFrame([], schema)
    for number in range(sets):
        mine = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(sets)) == number).collect()
        if mine:
            result = result.unionByName(search_set(index, mine, documents, corpus_terms, k, schema))
    return result


def search_set(index: DataFrame, items: list, documents: int, corpus_terms: int, k: int, schema: str) -> DataFrame:
    """The best documents of one set of items."""
    from pyspark import TaskContext

    queries = prepare(index, [i["text"] for i in items], documents, corpus_terms)

    def best_of_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries.terms]
        for batch in batches:
            for at in range(batch.num_rows if len(queries.vocabulary) else 0):
                search_block(batch.slice(at, 1).to_pylist()[0], queries, best)
        sizes = [len(b.ids) for b in best]
        yield pa.RecordBatch.from_pydict({
            "item": pa.array(np.repeat(np.arange(len(best), dtype=np.int32), sizes)),
            "part": pa.array(np.full(sum(sizes), TaskContext.get().partitionId() % 256, dtype=np.int32)),
            "doc_id": pa.array(np.concatenate([b.ids for b in best])), "score": pa.array(np.concatenate([b.scores for b in best]))})

    found = index.select("doc_ids", "lengths", "distinct", "hashes", "occurrences").mapInArrow(
        best_of_part, "item INT, part INT, doc_id LONG, score LONG")
    # First among the parts of the index that share a number, then among those, so no task ranks all parts' rows.
    order = [F.desc("score"), F.asc("doc_id")]
    some = (found.withColumn("rank", F.row_number().over(Window.partitionBy("item", "part").orderBy(*order)))
            .where(F.col("rank") <= k))
    ranked = (some.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order)))
              .where(F.col("rank") <= k))
    names = index.sparkSession.createDataFrame([(n, i["item_id"]) for n, i in enumerate(items)],
                                               f"item INT, {schema.split(',')[0]}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    return search(index_terms(read_corpus(spark, tables_dir, "documents")), read_corpus(spark, tables_dir, "benchmark"))
