"""From raw documents to token files: the stages that prepare a training corpus.

Each stage takes the documents that the one before kept and returns those it
keeps, with the same columns; the last one returns what it has written. Run it
with ``run(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm import decontamination, mixing, similar_texts, tokens, toxicity
from mentionflow.llm.tables import read_corpus, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxic passage go."""
    return toxicity.drop_toxic(docs, read_corpus(spark, tables_dir, "labels"))


def keep_first_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document stays of each group that shares 80 % of its five-word shingles."""
    return similar_texts.keep_first_of_similar(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontamination.drop_leaked(docs, read_corpus(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each source's documents are taken up to its target, whole, and again where it needs a second epoch.

    Documents without words are taken once for each full epoch of their source, and at least once.
    """
    sized = saved(mixing.with_word_count(docs.select("doc_id", "source", "text")), "sized")
    taken = mixing.take_to_targets(sized, mixing.source_targets(sized))
    epochs = F.greatest(F.lit(1), F.floor(F.round("target") / F.greatest("source_size", F.lit(1))))
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.greatest("size", F.lit(1)))).otherwise(epochs)
    copies = (taken.select("doc_id", times.cast("int").alias("_copies"))
              .groupBy("doc_id").agg(F.max("_copies").alias("_copies")).where("_copies > 0"))
    return (docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*docs.columns))


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix as token files, in order of doc_id, and where each document lies in them.

    The workers still hold memory of the steps before, so the encoder remembers less than it would alone.
    """
    return tokens.read_tokens(tokens.write_tokens(docs, tokens.tokenizer_path(), segment_bytes=1 << 20,
                                                 keep_pieces=100_000))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_first_of_similar),
    ("benchmark leaks", drop_leaked),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again by the next."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
