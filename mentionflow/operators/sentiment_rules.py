"""Sentiment by rules whose words are rows of a table.

Each row gives a lower-case ``token``, its ``kind`` and its ``value``: the
``valence`` of a word, what a ``degree`` word adds to the valence after it, or
the factor of a ``negation``. A text's score is the sum of its valences,
adjusted for capitals, the three words before, "but", "!" and "?", and brought
into [-1, 1].
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS = 0.733
#: How much a degree word counts by its distance.
BY_DISTANCE = (1.0, 0.95, 0.9)
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION, MOST_EXCLAMATIONS = 0.292, 4
#: What two, three and more question marks add.
QUESTIONS = {2: 0.36, 3: 0.54}
MANY_QUESTIONS = 0.96
SOFTENING = 15.0
#: Word tables up to this size are sent to every task; larger ones are joined by a shuffle.
SEND_ROWS = 200_000

_MARK = r"[!-/:-@\[-`{-~]"
#: ASCII punctuation at the start or at the end of a word; a run is tried once, so long ones cost no more.
_EDGES = rf"(?U)(?<![^\s]){_MARK}++|(?<!{_MARK}){_MARK}++(?![^\s])"


def text_words(text: Column) -> Column:
    """Words between white space, without ASCII punctuation at their ends; single characters are dropped."""
    bare = F.split(F.regexp_replace(text, _EDGES, ""), r"(?U)\s+")
    return F.filter(bare, lambda w: F.char_length(w) > 1)


def in_capitals(word: Column) -> Column:
    return word.rlike(r"\p{Lu}") & ~word.rlike(r"\p{Ll}")


def grown(value: Column, by: Column) -> Column:
    """The value moved away from zero; a negative ``by`` moves it the other way."""
    return F.when(value < 0, value - by).otherwise(value + by)


def score_by_rules(texts: DataFrame, key: list[str], text_col: str, words: DataFrame) -> DataFrame:
    """``key`` and ``score`` (DECIMAL(5,4)) of every row of ``texts``; a null text is empty and scores 0.

    ``key`` identifies a row. A token has one row in ``words``.
    """
    rules = words.select("token", "kind", "value")
    if rules.limit(SEND_ROWS + 1).count() <= SEND_ROWS:
        rules = F.broadcast(rules)
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = texts.select(*key, text_words(text).alias("words"),
                         F.regexp_count(text, F.lit("!")).alias("exclamations"),
                         F.regexp_count(text, F.lit(r"\?")).alias("questions"))
    # What holds for a whole text is found before its words become rows, so once and not for each word.
    lowered = split.select("*", F.transform("words", F.lower).alias("lowers"),
                           F.exists("words", lambda w: ~in_capitals(w)).alias("mixed"))
    # Each word takes its three predecessors along, so no exploded row holds the text.
    placed = F.transform("words", lambda word, k: F.struct(
        word.alias("word"), k.alias("place"), F.get("lowers", k).alias("lower"),
        *[F.when(k >= n, F.get("lowers", k - n)).alias(f"before{n}") for n in (1, 2, 3)]))
    each = (lowered.select(*key, "exclamations", "questions", "mixed", placed.alias("placed"),
                           (F.array_position("lowers", "but") - 1).alias("but"))
            .select(*key, "exclamations", "questions", "mixed", "but", F.inline_outer("placed")))
    valences = rules.where("kind = 'valence'").select(F.col("token").alias("lower"), F.col("value").alias("valence"))
    found = each.join(valences, "lower")
    for n in (1, 2, 3):
        acting = rules.where("kind <> 'valence'").select(
            F.col("token").alias(f"before{n}"), F.struct("kind", (F.col("value") * F.when(
                F.col("kind") == "degree", BY_DISTANCE[n - 1]).otherwise(1.0)).alias("value")).alias(f"rule{n}"))
        found = found.join(acting, f"before{n}", "left")

    def act(value: Column, rule: Column) -> Column:
        return (F.when(rule["kind"] == "degree", grown(value, rule["value"]))
                .when(rule["kind"] == "negation", value * rule["value"]).otherwise(value))

    start = F.when(F.col("mixed") & in_capitals(F.col("word")), grown(F.col("valence"), F.lit(CAPITALS))).otherwise(F.col("valence"))
    value = F.aggregate(F.array("rule1", "rule2", "rule3"), start, act)
    weight = (F.when((F.col("but") >= 0) & (F.col("place") < F.col("but")), BEFORE_BUT)
              .when((F.col("but") >= 0) & (F.col("place") > F.col("but")), AFTER_BUT).otherwise(1.0))
    sums = found.groupBy(*key).agg(F.sum(value * weight).alias("sum"), F.first("exclamations").alias("exclamations"),
                                   F.first("questions").alias("questions"))
    asked = reduce(lambda rest, n: F.when(F.col("questions") == n, QUESTIONS[n]).otherwise(rest), QUESTIONS,
                   F.when(F.col("questions") > max(QUESTIONS), MANY_QUESTIONS).otherwise(0.0))
    emphasis = F.least("exclamations", F.lit(MOST_EXCLAMATIONS)) * EXCLAMATION + asked
    x = F.col("x")
    scores = (sums.withColumn("x", F.when(F.abs("sum") >= 1e-9, grown(F.col("sum"), emphasis)).otherwise(0.0))
              .select(*key, F.round(x / F.sqrt(x * x + SOFTENING), 4).cast("decimal(5,4)").alias("score")))
    return (texts.select(*key).join(scores, key, "left")
            .select(*key, F.coalesce("score", F.lit(0).cast("decimal(5,4)")).alias("score")))
