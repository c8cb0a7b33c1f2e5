"""Finding benchmark passages in training documents, also where some words were replaced.

A seed is a hash of the words at fixed places of an 8-word window; the places
between are ignored. The mask is chosen so that any 13 words with at most two
replaced still share a seed. Seeds that a document and a benchmark item share
are candidates; the words around them are then compared one by one. Items shorter
than a window are looked up by a hash of all their words. Scripts without
spaces between words are compared by characters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.tables import read_corpus, saved, without

MASKS = ("11001011",)
WINDOW = 13
REPLACED = 2
#: Benchmark seeds that are still sent to every executor (about 32 bytes each); more are joined by a shuffle.
SEND_ROWS = 500_000
#: ASCII other than letters and digits, and the punctuation of Chinese and Japanese.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F\u3000-\u3004\u3008-\u303F\uFF00-\uFF0F\uFF1A-\uFF20]+"
#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese characters.
UNSPACED = (r"[\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF"
            r"\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}]")


def plain_words(text: str = "text") -> Column:
    """Lower-case words of letters and digits, without empty ones; a character of an unspaced script is a word."""
    spaced = F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), UNSPACED, " $0 ")
    return F.array_remove(F.split(spaced, NOT_WORD), "")


def seed_at(mask: str, number: int) -> Callable[[Column], Column]:
    """The seed of the window of ``w`` that begins at a place; ``number`` tells masks apart."""
    places = [k for k, c in enumerate(mask) if c == "1"]
    return lambda i: F.xxhash64(F.lit(number), *[F.get("w", i + p) for p in places])


def seeds(rows: DataFrame, key: str, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """(key, at, seed) for every window of every row of ``key`` and ``w``; windows are within one row."""
    found = []
    for number, mask in enumerate(masks):
        starts = F.when(F.size("w") >= len(mask), F.sequence(F.lit(0), F.size("w") - len(mask)))
        found.append(rows.select(key, F.posexplode(F.transform(starts, seed_at(mask, number))).alias("at", "seed")))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def dense_window(same: str = "same") -> Column:
    """Whether 13 neighbouring words, or all of a shorter item, agree but for two (none in a shorter item)."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(same) - WINDOW, F.lit(0)))
    least = F.when(F.size(same) >= WINDOW, WINDOW - REPLACED).otherwise(F.size(same))
    return F.exists(starts, lambda s: F.size(F.filter(F.slice(same, s + 1, WINDOW), lambda x: x)) >= least)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: one row per document and item.

    ``first_word`` is where the item lies in the document, ``equal_words`` how
    many of its ``item_words`` agree there; of several places, the best and
    then the first. Items of fewer than 13 words are found where all words agree.
    Null and empty texts have no words and match nothing.
    """
    items = saved(benchmark.select("item_id", plain_words().alias("item")).distinct(), "items")
    index = saved(seeds(items.select("item_id", F.col("item").alias("w")), "item_id")
                  .withColumnRenamed("at", "item_at"), "item-seeds")
    small = index.count() <= SEND_ROWS
    small_items = small and items.count() <= SEND_ROWS
    words = docs.select("doc_id", plain_words().alias("w"))
    near = (seeds(words, "doc_id").join(F.broadcast(index) if small else index, "seed")
            .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    sizes = items.select(F.size("item").alias("n")).where(F.col("n").between(1, len(MASKS[0]) - 1)).distinct().collect()
    for n in sorted(r.n for r in sizes):
        whole = seeds(items.where(F.size("item") == n).select("item_id", F.col("item").alias("w")), "item_id", ("1" * n,)).drop("at")
        near = near.unionByName(seeds(words, "doc_id", ("1" * n,)).join(F.broadcast(whole) if small_items else whole, "seed")
                                .groupBy("doc_id", "item_id").agg(F.min("at").alias("shift")))
    near = saved(near, "leak-candidates")
    same = F.transform("item", lambda word, k: F.coalesce(F.get("w", F.col("shift") + k) == word, F.lit(False)))
    return (words.join(near, "doc_id").join(F.broadcast(items) if small_items else items, "item_id")
            .select("doc_id", "item_id", "shift", same.alias("same")).where(dense_window())
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct(F.size(F.filter("same", lambda x: x)).alias("n"), (-F.col("shift")).alias("back"),
                                F.size("same").alias("of"))).alias("best"))
            .select("doc_id", "item_id", F.greatest(-F.col("best.back"), F.lit(0)).alias("first_word"),
                    F.col("best.n").alias("equal_words"), F.col("best.of").alias("item_words")))


def drop_leaked(docs: DataFrame, benchmark: DataFrame, common_share: float = 0.001, always_rare: int = 5) -> DataFrame:
    """The documents in which no benchmark item was found, with all their columns.

    An item of fewer than eight words, such as a one-word answer, may stand in
    many texts by chance. It counts as leaked only where few documents hold it:
    at most ``common_share`` of them, or at most ``always_rare``.
    """
    leaks = saved(find_leaks(docs, benchmark), "leaks")
    holding = leaks.where(F.col("item_words") < len(MASKS[0])).groupBy("item_id").agg(F.count_distinct("doc_id").alias("n"))
    limit = F.greatest(docs.select(F.count(F.lit(1)) * common_share).scalar(), F.lit(float(always_rare)))
    common = holding.where(F.col("n") > limit).select("item_id")
    short = F.col("item_words") < len(MASKS[0])
    rare = leaks.where(short).join(common, "item_id", "left_anti").select("doc_id")
    return without(docs, leaks.where(~short).select("doc_id").unionByName(rare))


def find_document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document of the corpus."""
    return find_leaks(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
