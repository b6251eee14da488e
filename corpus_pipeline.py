"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept. Between stages they are
written as Parquet and read again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm.common import sized, stored
from tallybook.llm.mixing import mix_texts
from tallybook.llm.near_duplicates import near_duplicates
from tallybook.llm.packing import pack_documents
from tallybook.llm.pii import redact_personal_data
from tallybook.llm.toxicity import score_toxicity, train_toxicity


def recounted(docs: DataFrame) -> DataFrame:
    """Count the characters of changed texts anew, where the table counts them."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the classifier, trained on ``labels``, finds toxic."""
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model, name="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one row of it."""
    groups = stored(near_duplicates(docs), "groups")
    others = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "duplicates")
    repeated = stored(groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    kept = docs.join(sized(others), "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return kept
    once = kept.join(sized(repeated), "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return kept.join(sized(repeated), "doc_id", "left_anti").select(docs.columns).unionByName(once)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind and count their characters anew."""
    return recounted(redact_personal_data(docs))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat, cut and leave out documents so that the sources have their target shares.

    Every row is a stretch of a document that the mix takes, in the order of the mix.
    """
    return recounted(mix_texts(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mixed documents into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
