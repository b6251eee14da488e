"""Token counts against the tokenizers library."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallybook.llm.common import new_path
from tallybook.llm.token_counts import count_tokens, counted_documents, merged_length, token_counter
from tallybook.llm.tokens import tokenizer_path

TEXTS = [
    None, "", " \n", "The cat, the CAT. the cat!", "l'Été à la plage...", "Straße İstanbul ΣΣ", "J̌ ǰ é É Å",
    "it's we're IT'S 12,5 3.14 a.b., c.,", " nbsp em \x1c sep \x85 next", "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|>",
    "日本語 \U0001f600 ok.", "word " * 5000, "x" * 3000, "ab" * 2000, "same", "same",
]


def library_count(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_counts_equal_the_library(spark):
    folder = new_path(spark, "counted")
    rows = [(i, t, "mine") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").write.parquet(f"{folder}/documents.parquet")
    tokenizer = Tokenizer.from_file(tokenizer_path())
    want = [(i, len((t or "").encode()), n, n > 2048) for i, t in enumerate(TEXTS) for n in [library_count(tokenizer, t)]]
    assert sorted(map(tuple, counted_documents(spark, folder).collect())) == want
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path()).collect() == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_any_text_counts_as_in_the_library(name):
    with open(tokenizer_path(name), encoding="utf-8") as f:
        count = token_counter(f.read())
    tokenizer = Tokenizer.from_file(tokenizer_path(name))

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from("abcdeTHE 's,.\ń̌<|>")), max_size=60))
    def same(text):
        assert count(text.encode()) == library_count(tokenizer, text)

    same()


def test_merging_equals_repeated_search():
    rng = random.Random(5)
    merges = {(a, b): (rank, 3 + rank) for rank, (a, b) in enumerate([(0, 1), (1, 1), (3, 0), (2, 2), (3, 3), (4, 3), (0, 0), (9, 0), (7, 3)])}
    for _ in range(500):
        symbols = [rng.randrange(3) for _ in range(rng.randrange(30))]
        own = list(symbols)
        while found := [(merges[p][0], i) for i, p in enumerate(zip(own, own[1:])) if p in merges]:
            rank, i = min(found)
            own[i:i + 2] = [merges[own[i], own[i + 1]][1]]
        assert merged_length(symbols, merges) == len(own)


def test_other_models_are_refused():
    with open(tokenizer_path(), encoding="utf-8") as f:
        rules = json.load(f)
    rules["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        token_counter(json.dumps(rules))
