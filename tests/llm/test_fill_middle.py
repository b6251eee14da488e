"""Rearranged texts against units found with a pattern."""

import hashlib
import re

from pyspark.sql import functions as F

from tallybook.llm.common import new_path
from tallybook.llm.fill_middle import Units, fill_in_middle, rearranged_documents, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [
    None, "", " ", "\n\n \t", "a", " a", "a ", "one two", "one two\n", "  one\t\ttwo  three \r\n", "eightchr", "eight ch", "seven c ", "a\x00b \x08 \x0e \x1f \x7f !",
    "l'été à la plage ici 　 \U0001f600\U0001f600 ok", "has <P> mark", "almost <P <S <M >S> M>", "<S", ">", "same", "same", "w " * 3000, "x" * 5000, "é" * 4001 + " ",
]


def units(text):
    return UNIT.findall(text)


def test_unit_ends_equal_the_pattern():
    for text in TEXTS:
        found, at = Units((text or "").encode()), 0
        assert found.count == len(units(text or "")) and found.end(0) == 0
        for k, unit in enumerate(units(text or ""), 1):
            at += len(unit.encode())
            assert found.end(k) == at


def plain_version(doc_id, text):
    draw = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(draw[8 * i:8 * i + 8], 16) for i in range(4))
    parts = units(text)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(parts), "plain", None, None, text
    a, b = sorted((h1 % (len(parts) + 1), h2 % (len(parts) + 1)))
    prefix, middle, suffix = ("".join(p) for p in (parts[:a], parts[a:b], parts[b:]))
    if h4 % 100 < 80:
        return len(parts), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(parts), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_and_round_trip(spark):
    rows = [(100 * k + i, t, "mine") for k in range(12) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string, output string")
    found = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows) and {r["form"] for r in found} == {"plain", "psm", "spm"}
    texts = {i: t or "" for i, t, _ in rows}
    for r in found:
        assert tuple(r)[1:6] == plain_version(r["doc_id"], texts[r["doc_id"]])
        assert r["back"] == texts[r["doc_id"]]


def test_table_digests(spark):
    folder = new_path(spark, "rearranged")
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    for r in rearranged_documents(spark, folder).collect():
        text = TEXTS[r["doc_id"]] or ""
        assert r["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert r["output_sha256"] == hashlib.sha256(plain_version(r["doc_id"], text)[4].encode()).hexdigest()
    empty = fill_in_middle(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.collect() == []
    # Rows without an id are treated like texts of one document.
    assert len(fill_in_middle(spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")).distinct().collect()) == 1
