"""Linking documents whose word shingles overlap, by a join of parity sketches.

A document's shingles are dealt into parts by their hashes, and each part is
sketched as the exclusive-or of its hashes. Two sets that differ in at most d
shingles differ in at most d parts, so with more than d parts some sketches are
equal, a rare one among them. The number of parts follows from the size band.
Documents that reach each other by equal rare sketches form a cluster. Within one, bit sketches whose Hamming
distance is never above the number of differing shingles rule out most pairs,
and the rest are compared exactly. Large clusters are compared block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionflow.llm.components import components
from mentionflow.llm.hash_ranges import DEALT_SCHEMA, deal, gathered, range_count
from mentionflow.llm.tables import read_corpus, saved, sent_if_small, without
from mentionflow.llm.words import mix, pieces, text_bytes, window_hashes, word_hashes, word_starts
from mentionflow.llm.workers import begin_task, release

#: Most documents, and most shingles, that a block of a cluster holds on average.
BLOCK_DOCS = 512
BLOCK_SHINGLES = 1 << 20


def shingle_sets(column: pa.Array, length: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles, ignoring the case of A to Z.

    A text of fewer words has one shingle of all of them; one without words has none.
    """
    out = []
    for part in pieces(pa.RecordBatch.from_arrays([column], names=["text"]), "text", 1 << 20):
        data, rows = text_bytes(part.column("text"))
        starts, before = word_starts(data, rows)
        words = word_hashes(data, starts, lower=True)
        hashes = window_hashes(words, length)
        for begin, end in zip(before[:-1].tolist(), before[1:].tolist()):
            k = min(end - begin, length)
            full = hashes[begin:end - k + 1] if k == length else window_hashes(words[begin:end], k, seed=length - k)
            out.append(np.unique(full) if k else np.zeros(0, dtype=np.uint64))
    return out


class Bands:
    """Size bands, each a factor of the square root of two wide, and the parts that each needs.

    Of a band's parts, similar sets differ in at most ``d`` and so agree in all
    others, a third. Hence they also agree in one of the ``d + 1`` parts whose
    sketches are rarest in each of them. The common sketches, which come from
    passages that many texts quote, can thus be left out without losing a pair.
    """

    def __init__(self, percent: int):
        self.percent = percent
        #: A power of two, at least the number of bands that the partners of one set can be in.
        self.kinds = 1 << (int(2 * math.log2(100 / percent)) + 1).bit_length()

    def differ(self, band: int) -> int:
        """In how many shingles, and so parts, two similar sets of a band differ at most."""
        return 2 * math.ceil(2 ** ((band + 1) / 2)) * (100 - self.percent) // (100 + self.percent)

    def parts(self, hashes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For the bands of all possible partners' sizes: band, number of parts, parts in use, where each begins."""
        size = len(hashes)
        low, high = (int(2 * math.log2(n) + 1e-9) if n else 0 for n in (size, size * 100 // self.percent))
        for band in range(low, high + 1) if size else ():
            parts = self.differ(band) * 3 // 2 + 1
            # The hashes are sorted, so each part is one stretch of them.
            part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            yield band, parts, part[first], first

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """The sketches of the parts, as keys to join on; the lowest bits tell the bands apart.

        Empty parts count as the most common ones and get keys only where too few others are left.
        """
        out = [np.zeros(0, dtype=np.uint64)]
        for band, parts, used, first in self.parts(hashes):
            none = np.setdiff1d(np.arange(parts, dtype=np.uint64), used)[:max(self.differ(band) + 1 - len(used), 0)]
            keys = np.concatenate([mix(np.bitwise_xor.reduceat(hashes, first) ^ mix(used + np.uint64(band << 40))),
                                   mix(mix(none + np.uint64((band << 40) + (1 << 39))))])
            out.append(keys & ~np.uint64(self.kinds - 1) | np.uint64(band % self.kinds))
        return np.concatenate(out)

    def spare(self, hashes: np.ndarray) -> list[int]:
        """How many of the most common keys can be left out, by the lowest bits of the band."""
        out = [0] * self.kinds
        for band, _, used, _ in self.parts(hashes):
            out[band % self.kinds] = max(len(used) - self.differ(band) - 1, 0)
        return out


def set_sums(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, two checksums that are equal for equal sets, and the keys to spare in each band."""
    bands = Bands(percent)

    def run(batches):
        begin_task()
        for batch in batches:
            for piece in pieces(batch, "text"):
                sets = shingle_sets(piece.column("text"), length)
                sums = [(np.bitwise_xor.reduce(s), mix(s).sum()) if len(s) else (0, 0) for s in sets]
                spare = [bands.spare(s) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                     *(pa.array(np.array([s[k] for s in sums], np.uint64).view(np.int64)) for k in (0, 1)),
                     pa.array(spare, pa.list_(pa.int32()))],
                    names=["doc_id", "n_shingles", "sum_a", "sum_b", "spare"])

    return docs.mapInArrow(run, "doc_id LONG, n_shingles LONG, sum_a LONG, sum_b LONG, spare ARRAY<INT>")


def sketch_links(docs: DataFrame, sums: DataFrame, length: int, percent: int) -> DataFrame:
    """(a, b): each document with the first one (a) that shares one of its rarer sketches."""
    bands, ranges = Bands(percent), range_count(docs)

    def send(batches):
        begin_task()
        for batch in batches:
            for piece in pieces(batch, "text"):
                keys = [bands.keys(s) for s in shingle_sets(piece.column("text"), length)]
                yield deal(piece.column("doc_id").to_numpy(), np.array([len(k) for k in keys]), np.concatenate(keys), ranges)

    def shared(table):
        ids, hashes, _, times = gathered(table)
        times = np.repeat(times, times)
        return pa.table({"doc_id": ids[times > 1], "sketch": hashes[times > 1].view(np.int64), "times": times[times > 1]})

    found = docs.mapInArrow(send, DEALT_SCHEMA).groupBy("part").applyInArrow(shared, "doc_id LONG, sketch LONG, times LONG")
    kind = (F.col("sketch") % bands.kinds).cast("int")
    common = Window.partitionBy("doc_id", kind).orderBy(F.desc("times"), "sketch")
    rare = saved(found.join(sums.select("doc_id", "spare"), "doc_id")
                 .withColumn("place", F.row_number().over(common))
                 .where(F.col("place") > F.get("spare", kind))
                 .select("doc_id", "sketch"), "rare-sketches")
    first = rare.groupBy("sketch").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return rare.join(first, "sketch").where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()


def bit_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bits per set: each hash flips one, so two rows differ in no more bits than the sets in hashes."""
    sizes = np.array([len(s) for s in sets])
    width = 1 << min(max(int(np.median(sizes)).bit_length() + 1, 8), 12)
    at = (np.concatenate(sets) & np.uint64(width - 1)).astype(np.int64)
    flips = np.bincount(np.repeat(np.arange(len(sets)), sizes) * width + at, minlength=len(sets) * width)
    return np.packbits((flips & 1).astype(bool).reshape(len(sets), width), axis=1).view(np.uint64)


def spanning_links(ids: np.ndarray, blocks: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Enough of the links among these sets to join all that reach each other.

    If the sets come from two blocks, only links between the blocks are sought.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, blocks, sets = ids[order], blocks[order], [sets[k] for k in order]
    sizes, bits = np.array([len(s) for s in sets]), bit_sketches(sets)
    across, group, out = blocks.min() != blocks.max(), np.arange(len(sets)), []
    ends = np.searchsorted(sizes * percent, sizes * 100, side="right")
    for i, end in enumerate(ends):
        near = np.arange(i + 1, end)
        near = near[group[i + 1:end] != group[i]]
        if across:
            near = near[blocks[near] != blocks[i]]
        if not len(near):
            continue
        differ = np.bitwise_count(bits[near] ^ bits[i]).sum(axis=1, dtype=np.int64)
        for j in near[differ * (100 + percent) <= (sizes[near] + sizes[i]) * (100 - percent)]:
            if group[j] == group[i]:
                continue
            both = np.concatenate([sets[i], sets[j]])
            both.sort(kind="stable")
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            if 100 * shared >= percent * (len(both) - shared):
                out.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return out


def links_in_clusters(docs: DataFrame, clusters: DataFrame, length: int, percent: int) -> DataFrame:
    """(a, b): links between documents of one cluster, enough to join all that reach each other.

    ``clusters`` has doc_id, cluster and n_shingles. A cluster is cut into blocks
    of bounded size, and each pair of blocks is compared on its own.
    """
    blocks = (clusters.groupBy("cluster").agg(F.greatest(F.count(F.lit(1)) / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)
                                              .alias("full")).select("cluster", F.ceil("full").cast("int").alias("blocks")))
    placed = saved(clusters.join(blocks, "cluster").withColumn("block", F.expr("pmod(xxhash64(doc_id), blocks)").cast("int")), "clusters")
    sent = placed.agg(F.sum(F.col("n_shingles") * F.col("blocks"))).first()[0] or 0
    tasks = max(64, math.ceil(sent / BLOCK_SHINGLES))

    def sets(batches):
        begin_task()
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes = pa.array([s.tobytes() for s in shingle_sets(piece.column("text"), length)], pa.binary())
                yield piece.drop_columns(["text"]).append_column("hashes", hashes)

    def compare(table):
        keys = [table.column(c).to_numpy() for c in ("other", "one", "cluster")]
        order = np.lexsort(keys)
        new = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
        ids, block, hashes = table.column("doc_id").to_numpy(), table.column("block").to_numpy(), table.column("hashes").combine_chunks()
        found = []
        for rows in np.split(order, np.flatnonzero(new) + 1):
            if len(rows) > 1:
                found += spanning_links(ids[rows], block[rows], [np.frombuffer(hashes[k].as_buffer(), np.uint64) for k in rows], percent)
        del keys, order, new, ids, block, hashes
        release()  # the next steps need this memory
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    columns = "doc_id LONG, cluster LONG, blocks INT, block INT"
    few = sent_if_small(placed.select("doc_id", "cluster", "blocks", "block"))
    return (docs.join(few, "doc_id").select("doc_id", "cluster", "blocks", "block", "text").mapInArrow(sets, columns + ", hashes BINARY")
            .withColumn("with", F.explode(F.expr("sequence(0, blocks - 1)")))
            .select("cluster", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"), "block", "doc_id", "hashes")
            .groupBy(F.expr(f"pmod(xxhash64(cluster, one, other), {tasks})").alias("task")).applyInArrow(compare, "a LONG, b LONG"))


def similar_groups(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents that reach each other by links share a component.

    Two documents link when their sets of ``length``-word shingles share at
    least ``percent`` of their union. ``component_id`` is the smallest doc_id
    of the group. Documents without words (null, empty, blank) link with
    nothing. Of documents with equal sets, one is compared for all.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sums = saved(set_sums(docs, length, percent), "set-sums")
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = saved(sums.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first")), "classes")
    firsts = docs.join(sent_if_small(classes.select(F.col("first").alias("doc_id"))), "doc_id", "left_semi")
    reached = components(sketch_links(firsts, sums, length, percent))
    reached = reached.union(reached.select("component", "component").distinct())
    clusters = reached.toDF("first", "cluster").join(classes, "first").select(F.col("first").alias("doc_id"), "cluster", "n_shingles")
    found = components(links_in_clusters(firsts, clusters, length, percent))
    named = (classes.join(found.withColumnRenamed("node", "first"), "first", "left")
             .select(*same, F.coalesce("component", "first").alias("component_id")))
    return (sums.join(named, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_first_of_similar(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of similar ones: that with the smallest doc_id."""
    groups = similar_groups(docs, length, percent)
    return without(docs, groups.where("component_id <> doc_id"))


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_groups(read_corpus(spark, tables_dir, "documents"), length=4, percent=85)
