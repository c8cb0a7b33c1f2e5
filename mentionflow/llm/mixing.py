"""Mixing sources to target weights by distributed prefix sums.

Every document gets a random but repeatable key. Within its source, documents
are taken in key order until the source's exact budget is used up; a budget
above the source's size starts further epochs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionflow.llm.tables import read_corpus, saved
from mentionflow.llm.words import pieces, text_bytes, word_starts
from mentionflow.llm.workers import begin_task

RANGES = 4096
WEIGHTS = (3.0, 1.0, 2.0)


def with_word_count(docs: DataFrame, text: str = "text", out: str = "size") -> DataFrame:
    """Replace the text by the number of its blank-separated words (null: 0)."""
    import numpy as np
    import pyarrow as pa

    kept = [c for c in docs.columns if c != text]

    def count(batches):
        begin_task()
        for batch in batches:
            for part in pieces(batch, text):
                data, rows = text_bytes(part.column(text))
                _, before = word_starts(data, rows)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array(np.diff(before).astype("int64"))],
                    names=[*kept, out])

    schema = docs.drop(text).withColumn(out, F.lit(0).cast("long")).schema
    return docs.select(*kept, text).mapInArrow(count, schema)


def capped_shares(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Split ``total`` by weight, none above ``most`` times its size; excess is shared again by weight."""
    target: dict = {s: 0.0 for s in sizes}
    free = {s for s in sizes if sizes[s] > 0}
    rest = total
    while free:
        unit = rest / sum(weights[s] for s in free)
        full = {s for s in free if unit * weights[s] >= most * sizes[s]}
        if not full:
            target |= {s: unit * weights[s] for s in free}
            break
        target |= {s: most * sizes[s] for s in full}
        rest -= sum(most * sizes[s] for s in full)
        free -= full
    return target


def source_targets(sized: DataFrame, source: str = "source", weights: tuple = WEIGHTS,
                   share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Each source's size and target: one row per source, a null source being one of them.

    The list of sources is a catalogue of the corpus and is read by the driver.
    Sources take the weights in turn, by code point, null last.
    """
    rows = sized.groupBy(source).agg(F.sum("size").alias("size")).collect()
    names = sorted((r[source] for r in rows), key=lambda s: (s is None, s or ""))
    sizes = {r[source]: r["size"] for r in rows}
    target = capped_shares(sizes, {s: weights[k % len(weights)] for k, s in enumerate(names)},
                           share * sum(sizes.values()), most)
    return sized.sparkSession.createDataFrame(
        [(s, sizes[s], float(target[s])) for s in names], "_source STRING, source_size LONG, target DOUBLE")


def take_to_targets(sized: DataFrame, targets: DataFrame, key: str = "doc_id", source: str = "source",
                    seed: int = 7) -> DataFrame:
    """Add ``taken``: the words the mix takes of each row, repeats counted.

    Rows are sorted by a hash of their key. Prefix sums are made in two levels:
    over ranges of the hash, and over the rows of one range, so no task holds a
    whole source. The row at which the budget ends is taken in part.
    """
    keyed = (sized.withColumn("_key", F.xxhash64(F.lit(seed), F.col(key)))
             .withColumn("_range", F.shiftrightunsigned(F.col("_key"), 64 - RANGES.bit_length() + 1).cast("int")))
    by_range = keyed.groupBy(F.col(source).alias("_s"), F.col("_range").alias("_r")).agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("_s").orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_range.select("_s", "_r", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = (Window.partitionBy(source, "_range").orderBy("_key", key, "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = keyed.withColumn("_before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("_start") - F.col("_before")
    return (placed
            .join(starts, F.col(source).eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
            .join(targets, F.col(source).eqNullSafe(F.col("_source")))
            .withColumn("taken", (epochs * F.col("size")
                                  + F.greatest(F.lit(0), F.least(F.col("size"), rest))).cast("long"))
            .drop("_key", "_range", "_s", "_r", "_start", "_before", "_source"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the words that a mix of 150 % of the corpus takes of each.

    Sources weigh 3, 1 and 2 in turn, and no document is taken more than twice.
    A null text has no words; a null source is a source of its own.
    """
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "source", "text")
    sized = saved(with_word_count(docs), "sized")
    return (take_to_targets(sized, source_targets(sized))
            .select("doc_id", "size", "source_size", "target", "taken", "source"))
