"""Quality rules whose cutoffs provably reject few good documents.

Each rule compares one signal of a text with a cutoff. Labelled good documents
are the holdout: a cutoff is admissible in a stratum (a language) if the exact
binomial test refutes that it rejects more than the allowed share of them.
Cutoffs are tried from the mildest to the strictest and the last admissible one
is used, so one test level serves the whole sequence; the level is divided by
the number of rules and strata.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybook.llm.common import sized, stored, words

GRID = 100
MAX_FALSE_REJECTION = 0.02
ERROR_LEVEL = 0.05
# Terms of the binomial tail that are summed; a geometric bound covers the rest.
TAIL_TERMS = 2000
# The lower bits of a hash that make room for a word's place in its text (67 million words).
PLACE = (1 << 26) - 1

RULES = {
    "symbol_share": "n_symbols / greatest(1, word_chars)",
    "upper_share": "n_upper / greatest(1, word_chars)",
    "repeat_share": "n_repeat_words / greatest(1, n_words)",
    "dup_line_share": "n_dup_lines / greatest(1, n_lines)",
}


def text_signals(docs: DataFrame, window: int = 3) -> DataFrame:
    """Counts over each whole text, beside ``doc_id`` and ``lang``; a null text has none.

    ``n_repeat_words`` counts the words that lie in a window of three words found
    twice or more in the text. Windows are compared by 64-bit hashes.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    marks = F.regexp_replace(text, r"[^#*$%&|<>\p{Lu}]+", "")
    base = docs.select("doc_id", "lang", words(text).alias("w"), lines.alias("lines"), marks.alias("marks"))
    counted = base.select(
        "doc_id", "lang",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("marks", r"\p{Lu}+", "")).cast("long").alias("n_symbols"),
        F.length("marks").cast("long").alias("n_marks"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("w", lambda x: F.xxhash64(x)).alias("g"))
    windows = counted.withColumn("h", F.transform(
        F.slice("g", 1, F.greatest(F.size("g") - (window - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, *[F.get("g", i + k) for k in range(1, window)]))).drop("g")
    # Where a window repeats, the upper bits of the hashes are sorted with the places
    # in the lower bits: equal windows become neighbours.
    sorted_ = windows.withColumn("q", F.when(F.size(F.array_distinct("h")) < F.size("h"), F.sort_array(
        F.transform("h", lambda x, i: x.bitwiseAND(F.lit(~PLACE)).bitwiseOR(i.cast("long"))))))

    def neighbours(array: str, value) -> Column:
        return F.filter(array, lambda v, i: F.coalesce(value(v) == value(F.get(array, i - 1)), F.lit(False))
                        | F.coalesce(value(v) == value(F.get(array, i + 1)), F.lit(False)))

    # The few candidates are then compared by their whole hashes.
    near = sorted_.withColumn("near", neighbours("q", lambda v: F.shiftright(v, PLACE.bit_length())))
    again = neighbours("near", lambda v: F.get("h", v.bitwiseAND(F.lit(PLACE)).cast("int")))
    places = F.sort_array(F.transform(again, lambda v: v.bitwiseAND(F.lit(PLACE))))
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-window).cast("long").alias("last"))
    covered = F.aggregate(places, none, lambda s, i: F.struct(
        (s["n"] + F.least(F.lit(window), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])
    return near.select("doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                          F.coalesce(covered, F.lit(0)).alias("n_repeat_words"),
                          (F.col("n_marks") - F.col("n_symbols")).alias("n_upper"), "n_lines")


def log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series, accurate to about 1e-12 for n >= 0."""
    z = n + 9.0
    series = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    for k in range(1, 9):
        series = series - F.log(n + float(k))
    return series


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p); 1 where k / n is at least p."""
    first = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p))
    zero = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"), F.lit(0.0).alias("ratio"))

    def add(s: Column, j: Column) -> Column:
        ratio = (k - j + 1) / (n - k + j) * ((1 - p) / p)
        return F.struct((s["term"] * ratio).alias("term"), (s["sum"] + s["term"] * ratio).alias("sum"), ratio.alias("ratio"))

    terms = F.when(k > 0, F.sequence(F.lit(1), F.least(k, F.lit(TAIL_TERMS)).cast("int"))).otherwise(F.array().cast("array<int>"))
    total = F.aggregate(terms, zero, add, lambda s: s["sum"] + F.when(k > TAIL_TERMS, s["term"] * s["ratio"] / (1 - s["ratio"])).otherwise(0.0))
    return F.when(k >= n * p, 1.0).otherwise(F.least(F.lit(1.0), first * total))


def safe_cutoffs(good: DataFrame, max_false: float = MAX_FALSE_REJECTION, level: float = ERROR_LEVEL) -> DataFrame:
    """The strictest admissible cutoff of every rule in every stratum.

    ``good`` has ``stratum`` and the rules' signals (0 to 1, higher is worse) of
    labelled good documents. With probability ``1 - level`` no stratum loses more
    than ``max_false`` of its good documents to all rules together. Returns
    ``stratum`` and one column per rule, null where no cutoff is admissible.
    """
    step = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.ceil(F.least(F.lit(1.0), F.col(r)) * GRID).alias("step")) for r in RULES]))
    counts = good.select("stratum", step.alias("s")).groupBy("stratum", "s.rule", "s.step").agg(F.count("*").alias("n"))
    grid = (counts.groupBy("stratum", "rule").agg(F.sum("n").alias("total"), F.collect_list(F.struct("step", "n")).alias("steps"))
            .withColumn("tests", F.count("*").over(Window.partitionBy()))
            .withColumn("cut", F.explode(F.sequence(F.lit(0), F.lit(GRID)))))
    # A document is rejected if its step lies above the cutoff.
    rejected = F.aggregate("steps", F.lit(0).cast("long"), lambda s, x: s + F.when(x["step"] > F.col("cut"), x["n"]).otherwise(0))
    tried = grid.withColumn("p", binomial_tail(rejected.cast("double"), F.col("total").cast("double"), max_false / len(RULES)))
    passed = tried.where(F.col("p") <= F.lit(level) / F.col("tests")).groupBy("stratum", "rule").agg(F.min("cut").alias("cut"))
    return passed.groupBy("stratum").agg(*[F.max(F.when(F.col("rule") == r, F.col("cut") / GRID)).alias(f"max_{r}") for r in RULES])


def judge_quality(docs: DataFrame, labels: DataFrame, max_false: float = MAX_FALSE_REJECTION,
                  level: float = ERROR_LEVEL) -> DataFrame:
    """Text counts, ``base_failed`` and ``kept`` for every document.

    ``base_failed``: under 50 words, or over half of the words in repeated windows.
    Others are kept unless a signal exceeds its cutoff. ``docs`` has ``doc_id``,
    ``text`` and ``lang`` (the stratum; null is one of its own), ``labels`` has
    ``doc_id`` and ``quality`` (1: good). Without labels nothing more is rejected.
    """
    signals = text_signals(docs).selectExpr("*", *[f"{e} AS {r}" for r, e in RULES.items()])
    signals = stored(signals.withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")), "signals")
    good = (labels.where("quality = 1").select("doc_id").distinct().join(signals, "doc_id").where("NOT base_failed")
            .select(F.coalesce("lang", F.lit("")).alias("stratum"), *RULES))
    cutoffs = sized(stored(safe_cutoffs(good, max_false, level), "cutoffs"))
    judged = signals.withColumn("stratum", F.coalesce("lang", F.lit(""))).join(cutoffs, "stratum", "left")
    worse = F.lit(False)
    for r in RULES:
        worse = worse | F.coalesce(F.ceil(F.col(r) * GRID) > F.col(f"max_{r}") * GRID + 0.5, F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~worse).drop("stratum")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts for the whole ``documents`` table, cutoffs from ``labels``."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
