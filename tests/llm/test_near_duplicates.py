"""The similarity joins against brute force over all pairs."""

import contextlib
import io
import itertools
import random
import re

import numpy as np
import pytest
from tallybook.llm import near_vectors as near_vectors_module
from tallybook.llm.common import stored
from tallybook.llm.near_vectors import near_vectors


def smallest_reachable(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def grams(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}


def brute_force(rows, n, percent):
    sets = {i: grams(t, n) for i, t in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    label = smallest_reachable(sets, links)
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((10, 12))
    vectors = [(c + draw.normal(0, s, 12)).tolist() for c in centres for s in (0, 0.1, 0.2, 0.3, 0.4, 0.5) for _ in range(4)]
    rows = [(3 * i + 1, v) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12), (1003, [None] + [1.0] * 11), (1004, [float("inf")] + [1.0] * 11),
           (1005, []), (1006, [1e-30 * x for x in vectors[0]])]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows} | {1006: np.array(vectors[0]) / np.linalg.norm(vectors[0])}
    links = [(a, b) for a, b in itertools.combinations(unit, 2) if unit[a] @ unit[b] >= 0.9]
    label = smallest_reachable([i for i, _ in rows + odd], links)
    want = {i: (sum(i in pair for pair in links), label[i], label[i] == i) for i in label}
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, lead string")
    for tile in (2048, 50):  # one tile and several
        got = near_vectors(table, tile=tile).collect()
        assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == want
    assert near_vectors(table.limit(0)).collect() == []


def test_vectors_are_stored_once_for_all_pairs_of_tiles(spark, monkeypatch):
    tables = {}
    monkeypatch.setattr(near_vectors_module, "stored", lambda df, label: tables.setdefault(label, stored(df, label)))
    rows = [(i, [float(x) for x in np.random.default_rng(i).standard_normal(8)]) for i in range(200)]  # made up for the test
    near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), tile=20).collect()
    assert tables["tiles"].selectExpr("sum(length(ids)) / 8").first()[0] == len(rows)
