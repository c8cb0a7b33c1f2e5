"""Removing passages that an earlier document already holds.

Every run of 13 words is hashed. The hashes are dealt into ranges, each with
the documents they come from, and a range finds those that a document with a
smaller id holds too. What it sends back are the repeated hashes of each
document, with which the document's own task cuts the words they cover.
Neighbouring repeated runs join into maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.hash_ranges import DEALT_SCHEMA, WIDTH, deal, gathered, narrow, range_count, widen
from mentionflow.llm.tables import read_corpus
from mentionflow.llm.words import pieces, text_bytes, window_hashes, word_hashes, word_starts


def window_rows(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of ``length`` words within one text, and how many each text has."""
    data, rows = text_bytes(column)
    starts, before = word_starts(data, rows)
    counts = np.maximum(np.diff(before) - length + 1, 0)
    hashes = window_hashes(word_hashes(data, starts), length)
    ends = np.cumsum(counts)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(before[:-1] - (ends - counts), counts)
    return hashes[places], counts


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, part, hashes): the runs of each document that a smaller doc_id holds too, by range."""
    ranges = range_count(docs)

    def send(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, counts = window_rows(piece.column("text"), length)
                if len(hashes):
                    yield deal(piece.column("doc_id").to_numpy(), counts, hashes, ranges)

    def find(key, table):
        ids, hashes, first, times = gathered(table)
        late = np.flatnonzero(ids > np.repeat(np.minimum.reduceat(ids, first), times))
        late = late[np.argsort(ids[late], kind="stable")]
        who, at = np.unique(ids[late], return_index=True)
        cut = np.append(at, len(late))
        out = [narrow(np.unique(hashes[late[a:b]])) for a, b in zip(cut[:-1], cut[1:])]
        return pa.table({"doc_id": pa.array(who, pa.int64()), "hashes": pa.array(out, pa.binary())})

    return (docs.select("doc_id", "text").mapInArrow(send, DEALT_SCHEMA)
            .groupBy("part").applyInArrow(find, "doc_id LONG, hashes BINARY"))


def cut_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each text without the words that repeat an earlier document.

    A word goes if a run of ``length`` words that covers it also starts in a
    document with a smaller doc_id; runs are judged on the texts as given.
    Repeats within one document stay, as do shorter texts. A null text has no
    words. ``kept`` holds the other words, joined by single spaces.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = repeated_windows(docs, length).groupBy("doc_id").agg(F.collect_list("hashes").alias("hashes"))

    def cut(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, counts = window_rows(piece.column("text"), length)
                low = hashes & np.uint64((1 << 8 * WIDTH) - 1)
                rows = []
                begin = 0
                for doc, text, n, repeated in zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist(),
                                                  counts.tolist(), piece.column("hashes").to_pylist()):
                    words = (text or "").encode().split()
                    kept = words
                    if repeated:
                        late = np.flatnonzero(np.isin(low[begin:begin + n], widen(b"".join(repeated))))
                        steps = np.zeros(len(words) + 1, dtype=np.int64)
                        np.add.at(steps, late, 1)
                        np.add.at(steps, late + length, -1)
                        kept = [words[k] for k in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]
                    begin += n
                    rows.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                    names=["doc_id", "n_words", "n_removed", "kept"])

    return docs.join(found, "doc_id", "left").mapInArrow(
        cut, "doc_id LONG, n_words LONG, n_removed LONG, kept STRING")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document after repeated passages are cut: word counts and a SHA-256 of the rest."""
    return cut_repeats(read_corpus(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
