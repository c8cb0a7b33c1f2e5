"""Finding licence statements with a positional index of rare licence words.

Licence texts are kept as short templates. The words of the templates that are
rarest in the corpus form an index of postings (template, place in it). Where
a document has such a word, its place gives the place at which the template
would begin; the words around it then decide. A template counts only where its
key phrase stands word for word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.tables import read_corpus, saved


@dataclass(frozen=True)
class Template:
    """``words``: the statement; ``key``: the phrase in it that must stand; ``exact``: all words must."""

    label: str
    words: str
    key: str
    exact: bool = False


#: Phrases that name a licence by themselves.
PHRASES = (
    Template("cc-by", "cc by", "cc by", True),
    Template("gpl", "general public license", "general public license", True),
    Template("reserved", "all rights reserved", "all rights reserved", True),
)
#: Opening or naming lines of common licences.
STATEMENTS = (
    Template("agpl", "gnu affero general public license", "affero general public license"),
    Template("apache", "licensed under the apache license version 2 0", "apache license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "source and binary forms"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy",
             "permission is hereby granted free of charge"),
    Template("mpl", "mozilla public license version 2 0", "mozilla public license"),
)
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def license_words(text: str = "text") -> Column:
    """Lower-case words of letters and digits; the first and last may be empty where a text has none there."""
    return F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), NOT_WORD)


def template_words(docs: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """One row per document: ``n_words``, and ``found``, the template words in it with their places."""
    vocabulary = sorted({w for t in templates for w in t.words.split()})
    blank_first = (F.get("w", F.lit(0)) == "").cast("int")
    blank_last = ((F.size("w") > 1) & (F.element_at("w", -1) == "")).cast("int")
    places = F.filter(F.sequence(F.lit(0), F.size("w") - 1), lambda k: F.get("w", k).isin(vocabulary))
    found = F.transform(places, lambda k: F.struct((k - blank_first).alias("at"), F.get("w", k).alias("word")))
    return saved(docs.select("doc_id", license_words().alias("w")).select(
        "doc_id", (F.size("w") - blank_first - blank_last).cast("long").alias("n_words"), found.alias("found")),
        "template-words")


def rarity(scanned: DataFrame, templates: tuple[Template, ...]) -> dict[str, float]:
    """Inverse document frequency of every template word, over all documents."""
    counts = (scanned.select(F.explode(F.array_distinct("found.word")).alias("word"))
              .groupBy("word").count().collect())  # at most one row per template word
    known, total = {r["word"]: r["count"] for r in counts}, scanned.count()
    return {w: math.log((total + 1) / (known.get(w, 0) + 1)) + 0.01 for t in templates for w in t.words.split()}


def postings(spark: SparkSession, templates: tuple[Template, ...], idf: dict[str, float]) -> DataFrame:
    """The index: each template under the rarest word of its key phrase, with the word's place."""
    rows = []
    for number, t in enumerate(templates):
        words, key = t.words.split(), t.key.split()
        begin = next(k for k in range(len(words)) if words[k:k + len(key)] == key)
        place = max(range(begin, begin + len(key)), key=lambda k: (idf[words[k]], -k))
        weights = [idf[w] for w in words]
        rows.append((words[place], number, t.label, t.exact, place, words,
                     [w / sum(weights) for w in weights], begin, begin + len(key)))
    return spark.createDataFrame(rows, "word STRING, template INT, label STRING, exact BOOLEAN, place INT, "
                                       "phrase ARRAY<STRING>, weights ARRAY<DOUBLE>, key_begin INT, key_end INT")


def find_licenses(scanned: DataFrame, templates: tuple[Template, ...], least: float = 0.6) -> DataFrame:
    """Every place where a template stands: doc_id, template, label, exact, start (in words), score.

    ``scanned`` is the result of :func:`template_words`; ``score`` is the share
    of the template's weight, by rarity, that matches.
    """
    index = postings(scanned.sparkSession, templates, rarity(scanned, templates))
    rare = sorted({r["word"] for r in index.select("word").collect()})
    hits = (scanned.select("doc_id", "found", F.explode(F.filter("found", lambda x: x["word"].isin(rare))).alias("hit"))
            .select("doc_id", "found", "hit.at", "hit.word")
            .join(F.broadcast(index), "word")  # one row per template
            .withColumn("start", F.col("at") - F.col("place")))
    # Only the stretch that the template would cover is compared.
    near = F.filter("found", lambda x: (x["at"] >= F.col("start")) & (x["at"] < F.col("start") + F.size("phrase")))
    same = F.transform("phrase", lambda word, k: F.exists(
        "near", lambda x: (x["at"] == F.col("start") + k) & (x["word"] == word)))
    key = F.slice("same", F.col("key_begin") + 1, F.col("key_end") - F.col("key_begin"))
    weight = F.aggregate(F.zip_with("same", "weights", lambda s, x: F.when(s, x).otherwise(0.0)),
                         F.lit(0.0), lambda total, x: total + x)
    return (hits.withColumn("near", near).withColumn("same", same).where(F.forall(key, lambda s: s))
            .withColumn("score", F.least(F.lit(1.0), weight)).where(F.col("score") >= least)
            .select("doc_id", "template", "label", "exact", F.col("start").cast("long").alias("start"), "score")
            .distinct())


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements of every document.

    One row per document: its number of words, the number of places where one
    of the plain phrases stands with the first and last of them, the labels of
    those phrases, all labels, and the best match. Null texts are empty; a
    document without a statement has empty labels and score 0.
    """
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    templates = (*PHRASES, *STATEMENTS)
    scanned = template_words(docs, templates)
    places = find_licenses(scanned, templates)
    base = F.when(F.col("exact"), F.col("start"))

    def labels(c):
        return F.array_join(F.array_sort(F.collect_set(c)), ",")

    found = places.groupBy("doc_id").agg(
        F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        labels(F.when(F.col("exact"), F.col("label"))).alias("base_labels"), labels(F.col("label")).alias("labels"),
        F.max("score").alias("score"))
    return scanned.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
