"""The whole pipeline on a small table. The texts are made up for the test."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tallybook.llm.common import new_path
from tallybook.llm.tokens import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"


def test_stages_do_their_work_on_odd_rows(spark):
    draw = random.Random(4)
    word = ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(400)]

    def prose(k):
        return " ".join(draw.choices(word, k=k))

    rows = [(i, prose(60) + (" vile wretch" if i % 4 == 0 else ""), "en", "ab"[i % 2], 0, 0.9) for i in range(200)]
    toxic = {r[0] for r in rows if r[0] % 4 == 0}
    rows += [rows[1], rows[1], (301, rows[3][1], "en", "a", 0, None), (302, rows[5][1] + " more", None, None, None, None)]
    rows += [(303, None, None, "a", None, 0.1), (304, "", "en", "b", 0, 0.1), (305, prose(50) + " mail jo@example.org", "en", "a", 0, 0.1)]
    folder = new_path(spark, "pipeline")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")

    stages, docs = {}, spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stages[name] = stage(spark, docs, folder)
        assert docs.schema.simpleString() == spark.read.parquet(f"{folder}/documents.parquet").schema.simpleString()
    clean = stages["toxicity"].select("doc_id", "score").collect()
    assert not toxic & {r["doc_id"] for r in clean} and len(clean) == len(rows) - len(toxic)
    assert {r["score"] for r in clean} == {0.9, 0.1, None}  # the table's own column
    ids = sorted(r["doc_id"] for r in stages["near duplicates"].collect())
    assert ids == sorted({r["doc_id"] for r in clean} - {301, 302})
    texts = {r["doc_id"]: r["text"] for r in stages["personal data"].collect()}
    assert texts[305].endswith(" mail [email]") and texts[303] is None and texts[1] == rows[1][1]

    packed = corpus_pipeline.run(spark, folder).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    known = set(np.concatenate([tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts.values()]).tolist()) | {0}
    assert packed and known >= {i for r in packed for i in r["ids"]}
    assert max(r["offset"] + r["length"] for r in packed) <= 2048
