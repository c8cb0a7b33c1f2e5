"""Lexicon-and-rules sentiment, computed with Spark expressions.

The score follows the published VADER method (Hutto and Gilbert, ICWSM 2014)
and returns its ``compound`` value in [-1, 1], rounded to four places:

1. Split on white space; strip surrounding punctuation from tokens that keep
   more than two characters; drop one-character tokens.
2. Look up each lower-cased token's valence; unknown tokens and degree words
   score 0.
3. An ALL-CAPS token in text that is not all caps gains ``CAPS_BOOST`` in
   magnitude.
4. Each of the three previous tokens that is not itself in the lexicon adds a
   degree word's boost, scaled by 1, 0.95 and 0.9 with distance, and a negation
   there multiplies the valence by ``NEGATION_SCALAR``.
5. Valences before the first "but" are halved; those after it grow by half.
6. The sum gains ``EXCLAIM_BOOST`` per "!" (up to four) and a question-mark
   boost, away from zero, then ``compound = x / sqrt(x*x + 15)``.

A two-word degree phrase ("kind of") among the three previous tokens lowers the
valence by ``BOOST``, if all three are there and the first is not in the lexicon.
Other idiom rules of the method are not applied.

Execution: texts are tokenised with ``split``; each token carries its three
predecessors (``transform``), tokens are exploded, and the lexicon is joined on
the token and on each predecessor. The lexicon is a dimension whose size is
checked before it is broadcast; above the limit the joins shuffle instead. Per
text, token valences are summed with a partial aggregate. No Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Constants of the published method.
BOOST = 0.293
CAPS_BOOST = 0.733
NEGATION_SCALAR = -0.74
EXCLAIM_BOOST = 0.292
QUESTION_BOOST = 0.18
QUESTION_CAP = 0.96
NORMALISE_ALPHA = 15.0
BUT_BEFORE, BUT_AFTER = 0.5, 1.5

# Negation words of the published method's word list.
NEGATIONS = [
    "aint", "arent", "cannot", "cant", "couldnt", "darent", "didnt", "doesnt",
    "ain't", "aren't", "can't", "couldn't", "daren't", "didn't", "doesn't",
    "dont", "hadnt", "hasnt", "havent", "isnt", "mightnt", "mustnt", "neither",
    "don't", "hadn't", "hasn't", "haven't", "isn't", "mightn't", "mustn't",
    "neednt", "needn't", "never", "none", "nope", "nor", "not", "nothing", "nowhere",
    "oughtnt", "shant", "shouldnt", "uhuh", "wasnt", "werent",
    "oughtn't", "shan't", "shouldn't", "uh-uh", "wasn't", "weren't",
    "without", "wont", "wouldnt", "won't", "wouldn't", "rarely", "seldom", "despite",
]

# Degree words that raise intensity (the method's booster list).
BOOSTERS_UP = [
    "absolutely", "amazingly", "awfully", "completely", "considerable", "considerably",
    "decidedly", "deeply", "effing", "enormous", "enormously", "entirely", "especially",
    "exceptional", "exceptionally", "extreme", "extremely", "fabulously", "flipping",
    "flippin", "frackin", "fracking", "fricking", "frickin", "frigging", "friggin",
    "fully", "fuckin", "fucking", "fuggin", "fugging", "greatly", "hella", "highly",
    "hugely", "incredible", "incredibly", "intensely", "major", "majorly", "more", "most",
    "particularly", "purely", "quite", "really", "remarkably", "so", "substantially",
    "thoroughly", "total", "totally", "tremendous", "tremendously", "uber",
    "unbelievably", "unusually", "utter", "utterly", "very",
]

# Degree words that lower intensity (the method's dampener list).
BOOSTERS_DOWN = [
    "almost", "barely", "hardly", "just enough", "kind of", "kinda", "kindof", "kind-of",
    "less", "little", "marginal", "marginally", "occasional", "occasionally", "partly",
    "scarce", "scarcely", "slight", "slightly", "somewhat", "sort of", "sorta", "sortof",
    "sort-of",
]

DEGREE_PHRASES = [words for words in BOOSTERS_DOWN if " " in words]

PUNCTUATION = r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]"""

DEFAULT_BROADCAST_ROWS = 1_000_000


def clean_lexicon(lexicon: DataFrame) -> DataFrame:
    """One valence per lower-case token.

    Lookups lower-case the text's tokens, so entries that are not lower case
    can never match and are dropped; a token listed twice keeps the mean of its
    valences.
    """
    return (lexicon.where(F.col("token").isNotNull() & F.col("valence").isNotNull()
                          & (F.col("token") == F.lower(F.col("token"))))
            .groupBy("token").agg(F.avg("valence").alias("valence")))


def _tokens(text: Column) -> Column:
    raw = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda t: F.length(t) > 0)
    stripped = F.transform(raw, lambda t: F.when(
        F.length(F.regexp_replace(t, f"^{PUNCTUATION}+|{PUNCTUATION}+$", "")) > 2,
        F.regexp_replace(t, f"^{PUNCTUATION}+|{PUNCTUATION}+$", "")).otherwise(t))
    return F.filter(stripped, lambda t: F.length(t) > 1)


def _is_upper(t: Column) -> Column:
    return (t == F.upper(t)) & (t != F.lower(t))


def _list_lit(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def _degree(word: Column, valence: Column, caps_text: Column) -> Column:
    """The boost a degree word gives a valence (0 for other words)."""
    lw = F.lower(word)
    base = (F.when(F.array_contains(_list_lit(BOOSTERS_UP), lw), F.lit(BOOST))
            .when(F.array_contains(_list_lit(BOOSTERS_DOWN), lw), F.lit(-BOOST))
            .otherwise(F.lit(0.0)))
    signed = F.when(valence < 0, -base).otherwise(base)
    caps = F.when(caps_text & _is_upper(word) & (base != 0),
                  F.when(valence > 0, F.lit(CAPS_BOOST)).otherwise(F.lit(-CAPS_BOOST))).otherwise(F.lit(0.0))
    return signed + caps


def _negated(word: Column) -> Column:
    lw = F.lower(word)
    return F.array_contains(_list_lit(NEGATIONS), lw) | lw.contains("n't")


def _size_checked(lexicon: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast the lexicon only after checking its row count."""
    rows = lexicon.limit(max_rows + 1).count()
    return F.broadcast(lexicon) if rows <= max_rows else lexicon


def score_texts(texts: DataFrame, key: list[str], text_col: str, lexicon: DataFrame,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``sentiment_score`` (DECIMAL(5,4)) to every row of ``texts``.

    ``key`` must identify a row. Rows whose text has no lexicon hit score 0.
    """
    lex = _size_checked(clean_lexicon(lexicon), max_broadcast_rows)
    text = F.col(text_col)
    toks = F.col("_toks")
    # Text-level features: caps differential, first "but", punctuation counts.
    feats = texts.select(*key, text_col, _tokens(text).alias("_toks")).select(
        *key,
        "_toks",
        F.coalesce(F.size(F.filter(toks, _is_upper)), F.lit(0)).alias("_n_caps"),
        F.array_position(F.transform(toks, F.lower), "but").alias("_but"),
        (F.length(F.coalesce(text, F.lit(""))) - F.length(F.regexp_replace(F.coalesce(text, F.lit("")), "!", ""))).alias("_excl"),
        (F.length(F.coalesce(text, F.lit(""))) - F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"\?", ""))).alias("_ques"),
    )
    caps_text = (F.col("_n_caps") > 0) & (F.col("_n_caps") < F.size("_toks"))
    # Each token carries its three predecessors, built inside the array so no
    # exploded row holds the whole text.
    windows = F.transform(F.col("_toks"), lambda t, i: F.struct(
        i.alias("_i"), t.alias("_tok"),
        *[F.when(i >= n, F.element_at(F.col("_toks"), i - n + 1)).alias(f"_p{n}") for n in (1, 2, 3)]))
    exploded = feats.select(*key, caps_text.alias("_caps"), "_but", "_excl", "_ques",
                            F.inline(windows))
    lw = F.lower(F.col("_tok"))
    hits = (exploded.withColumn("_lw", lw)
            .where(~F.array_contains(_list_lit(BOOSTERS_UP + BOOSTERS_DOWN), F.col("_lw")))
            .join(lex.withColumnRenamed("token", "_lw"), "_lw"))
    for n in (1, 2, 3):
        hits = hits.join(lex.select(F.col("token").alias(f"_p{n}l"), F.lit(True).alias(f"_p{n}in")),
                         F.lower(F.col(f"_p{n}")) == F.col(f"_p{n}l"), "left")
    # Each rule reads the valence the previous rule left, so it is kept as a
    # column after every step; nesting the expressions would grow them
    # exponentially.
    v = F.col("_v")
    hits = hits.withColumn("_v", F.when(_is_upper(F.col("_tok")) & F.col("_caps"),
                                        F.when(F.col("valence") > 0, F.col("valence") + CAPS_BOOST)
                                        .otherwise(F.col("valence") - CAPS_BOOST))
                           .otherwise(F.col("valence")))
    scale = {1: 1.0, 2: 0.95, 3: 0.9}
    for n in (1, 2, 3):
        prev = F.col(f"_p{n}")
        usable = prev.isNotNull() & F.col(f"_p{n}in").isNull()
        hits = hits.withColumn("_v", F.when(usable, v + _degree(prev, v, F.col("_caps")) * scale[n])
                               .otherwise(v))
        hits = hits.withColumn("_v", F.when(usable & _negated(prev), v * NEGATION_SCALAR).otherwise(v))
    for first, second in ((3, 2), (2, 1)):
        phrase = F.lower(F.concat_ws(" ", f"_p{first}", f"_p{second}"))
        hits = hits.withColumn("_v", F.when(F.col("_p3").isNotNull() & F.col("_p3in").isNull() & phrase.isin(DEGREE_PHRASES), v - BOOST)
                               .otherwise(v))
    but = F.col("_but")
    v = (F.when((but > 0) & (F.col("_i") + 1 < but), v * BUT_BEFORE)
         .when((but > 0) & (F.col("_i") + 1 > but), v * BUT_AFTER).otherwise(v))
    sums = (hits.select(*key, v.alias("_v"), "_excl", "_ques")
            .groupBy(*key)
            .agg(F.sum("_v").alias("_x"), F.first("_excl").alias("_excl"), F.first("_ques").alias("_ques")))
    x = F.coalesce(F.col("_x"), F.lit(0.0))
    excl = F.least(F.col("_excl"), F.lit(4)) * EXCLAIM_BOOST
    ques = (F.when(F.col("_ques") > 3, F.lit(QUESTION_CAP))
            .when(F.col("_ques") > 1, F.col("_ques") * QUESTION_BOOST).otherwise(F.lit(0.0)))
    emphasis = F.coalesce(excl + ques, F.lit(0.0))
    total = F.when(x > 0, x + emphasis).when(x < 0, x - emphasis).otherwise(x)
    compound = total / F.sqrt(total * total + NORMALISE_ALPHA)
    scored = sums.select(*key, F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), compound)), 4)
                         .cast("decimal(5,4)").alias("sentiment_score"))
    return (texts.join(scored, key, "left")
            .withColumn("sentiment_score",
                        F.coalesce(F.col("sentiment_score"), F.lit(0).cast("decimal(5,4)"))))
