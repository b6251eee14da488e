"""Allow or block web pages by their URL.

Listed rules decide first. Other URLs are judged by their words: concatenated
host names are split into words by a unigram Viterbi search, and a multinomial
naive Bayes classifier scores the words of host and path.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm.common import BROADCAST_ROWS, sized, stored

# host suffix, path prefix, verdict
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Words that mark hosts of gambling, adult, pill, loan and link-farm pages. They
# label the training URLs.
UNWANTED_WORDS = (
    "adult", "ads", "bet", "bets", "bingo", "bonus", "casino", "cheap", "clickbait", "crack", "dating", "escort", "gambling",
    "hack", "jackpot", "keygen", "loan", "loans", "lottery", "pills", "poker", "porn", "replica", "sex", "slots", "spam",
    "torrent", "track", "viagra", "warez", "win", "xxx",
)
LONGEST_WORD = 24


def host_of(url: str) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule for the host, its parent domains and the path: a struct of ``rule`` and ``verdict``."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for suffix, prefix, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == suffix) | host.endswith("." + suffix)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(suffix + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def letters(text: str) -> Column:
    """The lower-case runs of letters in a text column, each after a space."""
    return F.regexp_replace(F.regexp_replace(F.concat(F.lit(" "), F.lower(text)), r"[^\p{L}]+", " "), " $", "")


def word_counts(text: Column, rows: DataFrame) -> DataFrame:
    """``word``, ``n``: lower-case words of letters in a text column, tags left out."""
    plain = F.lower(F.regexp_replace(text, r"<[^>]*>", " "))
    return (rows.select(F.explode(F.split(plain, r"[^\p{L}]+")).alias("word")).where(F.length("word").between(1, LONGEST_WORD))
            .groupBy("word").agg(F.count("*").alias("n")))


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``words``: the likeliest split of every distinct ``name`` into words.

    Every substring of a name that is a known word is looked up by a join; the
    Viterbi search then runs within the name. Unknown stretches cost more the longer
    they are. Neither the words nor the names are held in one place.
    """
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(1))).first()[0]
    starts = names.select("name", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length("name")))).alias("at"))
    parts = starts.select("name", "at", F.explode(F.sequence(F.lit(1), F.lit(LONGEST_WORD))).alias("size"))
    parts = parts.where(F.col("at") + F.col("size") <= F.length("name") + 1).withColumn("word", F.expr("substring(name, at, size)"))
    known = (parts.join(counts, "word").groupBy("name")
             .agg(F.collect_list(F.struct("at", "size", "n")).alias("known")))

    def split(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            out = []
            for name, known in zip(batch.column("name").to_pylist(), batch.column("known").to_pylist()):
                cost = {(k["at"] - 1, k["size"]): -math.log(k["n"] / total) for k in known or []}
                best: list[tuple[float, int]] = [(0.0, 0)]
                for end in range(1, len(name) + 1):
                    best.append(min((best[end - size][0] + cost.get((end - size, size), math.log(total) + 2.3 * size), size)
                                    for size in range(1, min(end, LONGEST_WORD) + 1)))
                words, end = [], len(name)
                while end > 0:
                    words.append(name[end - best[end][1]:end])
                    end -= best[end][1]
                out.append(words[::-1])
            yield pa.record_batch([batch.column("name"), pa.array(out, pa.list_(pa.string()))], ["name", "words"])

    return names.join(known, "name", "left").mapInArrow(split, "name string, words array<string>")


def judge_urls(pages: DataFrame, counts: DataFrame, rules=RULES, unwanted=UNWANTED_WORDS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for every page.

    ``counts`` has ``word`` and ``n``, how often each word occurs. A null URL or one
    without ``://`` has an empty host and path and is judged as a URL without words,
    which is allowed. Other columns are ignored and repeated rows kept.
    """
    spark = pages.sparkSession
    urls = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path")).withColumn("path_words", letters("path"))
    urls = stored(urls.withColumn("found", rule_for(F.col("host"), F.col("path"), rules)), "urls")

    # The listed words count as often as a common word, so that hosts are split at them.
    usual = counts.agg(F.coalesce(F.percentile_approx("n", 0.99), F.lit(1))).first()[0]
    listed = spark.createDataFrame([(w, usual) for w in unwanted], "word string, n long")
    counts = counts.unionByName(listed).groupBy("word").agg(F.sum("n").alias("n"))

    # Hosts and the words of paths repeat; each distinct pair is scored once, each distinct name split once.
    sites = urls.groupBy("host", "path_words").agg(F.count("*").alias("pages")).withColumn("site", F.monotonically_increasing_id())
    sites = stored(sites.withColumn("tokens", F.filter(F.split(F.concat(letters("host"), "path_words"), " "), lambda x: x != "")), "sites")
    names = sites.select(F.explode("tokens").alias("name")).distinct()
    split = stored(split_names(names, counts), "names")
    words = (sites.select("site", "pages", F.explode("tokens").alias("name")).join(sized(split), "name")
             .select("site", "pages", F.explode("words").alias("word")))
    words = stored(words.withColumn("bad", F.col("word").isin(*unwanted).cast("int")), "site-words")

    # Multinomial naive Bayes with add-one smoothing.
    labels = words.groupBy("site").agg(F.max("bad").alias("label"), F.first("pages").alias("pages"))
    labels = stored(labels, "site-labels")
    seen = (words.drop("pages").join(labels, "site").groupBy("word")
            .agg(F.sum(F.col("pages") * F.col("label")).alias("bad"), F.sum(F.col("pages") * (1 - F.col("label"))).alias("good")))
    seen = stored(seen, "word-classes")
    n = seen.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0)), F.count("*")).first()
    prior = labels.agg(F.coalesce(F.sum(F.col("pages") * F.col("label")), F.lit(0)), F.coalesce(F.sum("pages"), F.lit(0))).first()
    start = math.log((prior[0] + 1) / (prior[1] - prior[0] + 1))
    weight = F.log((F.col("bad") + 1) / (n[0] + n[2] + 1)) - F.log((F.col("good") + 1) / (n[1] + n[2] + 1))
    scores = (words.select("site", "word").join(sized(seen.select("word", weight.alias("weight"))), "word")
              .groupBy("site").agg((F.sum("weight") + start).alias("score")))
    scores = stored(sites.select("site", "host", "path_words").join(scores, "site").drop("site"), "site-scores")
    return (urls.join(sized(scores, BROADCAST_ROWS // 4), ["host", "path_words"], "left")
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for every URL of the ``pages`` table; the pages' own words split the host names."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return judge_urls(pages, stored(word_counts(F.col("html"), pages), "word-counts"))
