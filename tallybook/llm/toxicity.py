"""Score texts for toxicity with a classifier trained by weak supervision.

Many weak voters each look for one word, or one word beginning (a pattern that
also catches inflected and compound forms). A generative model estimates from
their votes how often each is right and which of them repeat one another, and
gives every training text a posterior label. A linear classifier learns from
those labels and scores all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# At most this many labelled texts are used for training, so that the votes fit
# on the driver; every text is scored.
TRAINING_TEXTS = 20_000
VOTERS = 400
LEAST_TEXTS = 5  # that a voter must occur in
LEAST_LOG_ODDS = 1.5
BEGINNINGS = (4, 5)
WORD = re.compile(r"[^\W\d_]+").findall


def features(text: str) -> set[str]:
    """The lower-case words of a whole text and their beginnings, marked by a hyphen."""
    words = set(WORD(text.lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in BEGINNINGS))


def texts_of(batch, column: str = "text") -> Iterator[str]:
    return (t.as_py() or "" for t in batch.column(column))


def choose_voters(train: DataFrame, voters: int = VOTERS) -> list[str]:
    """The features that surely tell toxic from other texts: by the lower bound of their log odds ratio."""

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(texts_of(batch), batch.column("toxic").to_pylist()):
                seen[toxic].update(features(text))
        names = list(seen[0] | seen[1])
        yield pa.record_batch([pa.array(names, pa.string()), pa.array([seen[1][x] for x in names], pa.int64()),
                               pa.array([seen[0][x] for x in names], pa.int64())], ["feature", "toxic", "clean"])

    n = train.groupBy().agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not n[0] or not n[1]:
        return []
    odds = F.log((F.col("toxic") + 0.5) / (n[0] + 1)) - F.log((F.col("clean") + 0.5) / (n[1] + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    best = (train.select("text", "toxic").mapInArrow(count, "feature string, toxic long, clean long")
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where(F.col("toxic") >= LEAST_TEXTS).withColumn("sure", odds - 2 * error).where(F.col("sure") > LEAST_LOG_ODDS)
            .orderBy(F.col("sure").desc(), "feature").limit(voters))
    return [r["feature"] for r in best.collect()]


def collect_votes(train: DataFrame, voters: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A row of votes (1: the voter's word is there) and the label of each training text."""
    place = {v: i for i, v in enumerate(voters)}

    def vote(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            hits = [sorted(place[f] for f in features(t) & place.keys()) for t in texts_of(batch)]
            yield pa.record_batch([pa.array(hits, pa.list_(pa.int32())), batch.column("toxic").cast(pa.int32())], ["hits", "toxic"])

    rows = train.select("text", "toxic").mapInArrow(vote, "hits array<int>, toxic int").collect()
    votes = np.zeros((len(rows), len(voters)), np.float32)
    for i, row in enumerate(rows):
        votes[i, row["hits"]] = 1
    return votes, np.array([row["toxic"] for row in rows], np.float64)


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior probability of toxicity under a generative model of the votes.

    Given the true class, voter j fires with its own probability. Voters that
    agree beyond what the class explains are correlated; each one's evidence is
    divided by the number of voters it effectively repeats. Expectation
    maximization starts from the labels, which also keep half of the say.
    """
    y = labels * 0.98 + 0.01
    for _ in range(rounds):
        mass = np.array([(1 - y).sum(), y.sum()])
        fires = np.stack([(1 - y) @ votes, y @ votes]) + np.array([[0.05], [0.05]])
        rate = np.clip(fires / (mass[:, None] + 0.1), 1e-4, 1 - 1e-4)
        rest = votes - (np.outer(1 - y, rate[0]) + np.outer(y, rate[1]))
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
        related = np.abs(rest.T @ rest / len(votes) / np.outer(spread, spread))
        share = 1 / np.maximum(1, (related * (related > 0.2)).sum(axis=0))
        evidence = votes @ (share * np.log(rate[1] / rate[0])) + (1 - votes) @ (share * np.log((1 - rate[1]) / (1 - rate[0])))
        logit = np.log(mass[1] / mass[0]) + evidence
        new = 0.5 * labels + 0.5 / (1 + np.exp(-np.clip(logit, -30, 30)))
        if np.abs(new - y).max() < 1e-4:
            break
        y = new
    return y


def fit_linear(votes: np.ndarray, target: np.ndarray, ridge: float = 0.1, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the intercept last."""
    x = np.hstack([votes, np.ones((len(votes), 1))]).astype(np.float64)
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty), x.T @ (target - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train_toxicity(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> tuple[dict[str, float], float]:
    """Word weights and intercept from at most ``texts`` labelled texts.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are left out). If
    either class is missing there are no weights and the score is the same for all.
    """
    chosen = (labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts))
    train = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``texts`` rows
    voters = choose_voters(train)
    if not voters:
        return {}, -5.0
    votes, known = collect_votes(train, voters)
    weights = fit_linear(votes, posterior_labels(votes, known))
    # The known labels set the scale, so that 0.5 is the natural cut.
    slope, shift = fit_linear((votes @ weights[:-1])[:, None], known)
    weights = np.append(weights[:-1] * slope, shift)
    return dict(zip(voters, weights[:-1].tolist())), float(weights[-1])


def score_toxicity(docs: DataFrame, model: tuple[dict[str, float], float], name: str = "score") -> DataFrame:
    """Add a score (0 to 1) named ``name`` to every row from its whole ``text``; a null text counts as empty.

    A column that has the name already is replaced.
    """
    weights, intercept = model

    def score(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            logits = np.array([intercept + sum(map(weights.__getitem__, weights.keys() & features(t))) for t in texts_of(batch)])
            scores = pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))), pa.float64())
            yield pa.record_batch([*batch.columns, scores], [*batch.schema.names, name])

    docs = docs.drop(name)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + f", `{name}` double"
    return docs.mapInArrow(score, schema)


def held_out(doc_id: str = "doc_id"):
    """One document in five, by a checksum of its id, is never trained on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of the whole ``documents`` table, trained on the labels that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out()))
    return (score_toxicity(docs, model).withColumn("held_out", held_out())
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
