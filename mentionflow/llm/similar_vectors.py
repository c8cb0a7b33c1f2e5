"""Linking vectors of high cosine by ranges in low-dimensional blocks.

Vectors are scaled to length one and rotated, so that a small distance spreads
evenly over all dimensions. The dimensions are cut into blocks. If two vectors
are close, their distance in at least one block is within that block's share
of the squared distance. Cells over the first dimensions of a block bring such
pairs together, and every pair is verified in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.components import components
from mentionflow.llm.tables import read_corpus, saved

BLOCKS = 8
CELL_DIMS = 6
#: Vectors of one cell that are compared at once with as many others; larger cells are cut.
CHUNK = 512


def rotation(dims: int) -> np.ndarray:
    """A fixed random rotation."""
    q, r = np.linalg.qr(np.random.default_rng(11).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def cell_radius(limit: float, dims: int) -> float:
    """How far apart two close vectors are at most in one of their blocks; not so small that cells outgrow a byte."""
    return max(float(np.sqrt(limit * -(-dims // min(BLOCKS, dims)) / dims)), 0.01)


def cell_rows(vectors: np.ndarray, radius: float) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each block: which vectors, the lowest cell of each, and the cell.

    A vector lies in every cell that its range of half the radius touches, so
    two vectors within the radius meet in at least one cell.
    """
    out, width = [], 4 * radius
    dims = vectors.shape[1]
    for block, columns in enumerate(np.array_split(np.arange(dims), min(BLOCKS, dims))):
        part = vectors[:, columns[:CELL_DIMS]]
        low = np.floor((part - radius / 2 - 1e-9) / width).astype(np.int8)
        high = np.floor((part + radius / 2 + 1e-9) / width).astype(np.int8)
        who, cells = np.arange(len(vectors)), low
        for d in range(part.shape[1]):
            more = np.flatnonzero(high[who, d] > low[who, d])
            extra = cells[more].copy()
            extra[:, d] += 1
            who, cells = np.concatenate([who, who[more]]), np.concatenate([cells, extra])
        out.append((np.full(len(who), block), who, cells))
    return out


def first_shared(x: np.ndarray, y: np.ndarray, block: int, cell: np.ndarray, limit: float, radius: float) -> np.ndarray:
    """Whether this block and cell are the first in which two close vectors meet, for all pairs of x and y."""
    dims = x.shape[1]
    blocks = np.array_split(np.arange(dims), min(BLOCKS, dims))
    ok = np.ones((len(x), len(y)), dtype=bool)
    for number in range(block + 1):
        c = blocks[number]
        apart = (x[:, c] ** 2).sum(1)[:, None] + (y[:, c] ** 2).sum(1)[None] - 2 * x[:, c] @ y[:, c].T
        within = apart <= limit * len(c) / dims + 1e-9
        ok &= within if number == block else ~within
    c = blocks[block][:CELL_DIMS]
    low_x = np.floor((x[:, c] - radius / 2 - 1e-9) / (4 * radius))
    low_y = np.floor((y[:, c] - radius / 2 - 1e-9) / (4 * radius))
    for d in range(len(c)):
        ok &= np.maximum(low_x[:, d][:, None], low_y[:, d][None]) == cell[d]
    return ok


def local_roots(size: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The smallest place that each place reaches by the given links."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[one], root[two])
        new = root.copy()
        np.minimum.at(new, one, low)
        np.minimum.at(new, two, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def vector_links(vectors: DataFrame, cosine: float) -> DataFrame:
    """(vec_id, links, near): for each vector and cell, its number of links there and a vector it reaches.

    No row is made for a pair: a cell's task counts them.
    """
    limit = 2 - 2 * cosine + 1e-9

    def deal(batches):
        for batch in batches:
            rows = [(i, label, np.array(v, dtype=np.float64)) for i, label, v in
                    zip(*(batch.column(c).to_pylist() for c in ("vec_id", "label", "embedding")))
                    if v is not None and label is not None and None not in v]
            rows = [(i, label, v / n) for i, label, v in rows
                    if len(v) and np.isfinite(v).all() and (n := float(np.linalg.norm(v))) > 0 and np.isfinite(n)]
            for dims in sorted({len(v) for _, _, v in rows}):
                mine = [r for r in rows if len(r[2]) == dims]
                ids = np.array([r[0] for r in mine])
                labels = np.array([r[1] for r in mine])
                full = np.stack([r[2] for r in mine]) @ rotation(dims)
                radius = cell_radius(limit, dims)
                for block, who, cells in cell_rows(full, radius):
                    names = [bytes([b]) + c.tobytes() for b, c in zip(block.tolist(), cells)]
                    for k in range(0, len(who), 4096):
                        some = who[k:k + 4096]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids[some], pa.int64()), pa.array(labels[some], pa.int64()),
                             pa.array([dims] * len(some), pa.int32()), pa.array(names[k:k + 4096], pa.binary()),
                             pa.array([v.tobytes() for v in full[some]], pa.binary())],
                            names=["vec_id", "label", "dims", "cell", "v"])

    def link(key, table):
        dims, cell, i, j = (k.as_py() for k in key[1:])
        block, place = cell[0], np.frombuffer(cell[1:], dtype=np.int8)
        radius = cell_radius(limit, dims)
        chunk = table.column("chunk").to_numpy()
        ids = table.column("vec_id").to_numpy()
        full = np.frombuffer(b"".join(table.column("v").to_pylist()), dtype=np.float64).reshape(-1, dims)
        left = np.flatnonzero(chunk == i)
        right = np.flatnonzero(chunk == j)
        close = full[left] @ full[right].T >= cosine - 1e-12  # rounding must not part equal vectors
        if close.any():
            close &= first_shared(full[left], full[right], block, place, limit, radius)
        close &= ids[left][:, None] != ids[right][None]
        if i == j:
            close &= ids[left][:, None] < ids[right][None]
        one, two = np.nonzero(close)
        one, two = left[one], right[two]
        count = np.bincount(one, minlength=len(ids)) + np.bincount(two, minlength=len(ids))
        order = np.argsort(ids, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(ids))
        near = ids[order[local_roots(len(ids), rank[one], rank[two])[rank]]]
        has = count > 0
        return pa.table({"vec_id": ids[has], "links": count[has].astype(np.int64), "near": near[has]})

    dealt = saved(vectors.select("vec_id", "label", "embedding").mapInArrow(
        deal, "vec_id LONG, label LONG, dims INT, cell BINARY, v BINARY"), "cells")
    large = (dealt.groupBy("label", "dims", "cell").count().where(F.col("count") > CHUNK)
             .withColumn("chunks", F.ceil(F.col("count") / CHUNK).cast("int")).drop("count"))
    # A vector of a large cell goes to the comparison of its chunk with every other one.
    cut = (dealt.join(large, ["label", "dims", "cell"], "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
           .withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.col("chunks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
           .withColumn("i", F.least("chunk", "other")).withColumn("j", F.greatest("chunk", "other")))
    return (cut.select("label", "dims", "cell", "i", "j", "chunk", "vec_id", "v")
            .groupBy("label", "dims", "cell", "i", "j")
            .applyInArrow(link, "vec_id LONG, links LONG, near LONG"))


def group_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector.

    Vectors link if they have the same label and at least the given cosine.
    Null and zero vectors, those with null or non-finite components, and those
    without a label link with nothing. ``kept`` marks one vector of each group
    of linked ones. vec_id is unique.
    """
    found = saved(vector_links(vectors, cosine), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = components(found.select("vec_id", "near")).withColumnRenamed("node", "vec_id")
    return (vectors.select(F.col("vec_id").cast("long")).join(counts, "vec_id", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def link_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-equal embeddings of the same label."""
    return group_vectors(read_corpus(spark, tables_dir, "embeddings"))
