"""Vector codes against a plain comparison of every part with every entry."""

import hashlib

import numpy as np
import pytest

from tallybook.llm.common import new_path
from tallybook.llm.vector_codes import compress_vectors, compressed_vectors, hilbert_order

SCHEMA = "vec_id long, label int, embedding array<float>, code string"


def plain_codes(rows, parts, entries, rounds):
    """``vec_id``, code and error of every row, and the codebooks."""
    rows = sorted(rows, key=lambda r: (r[0], r[2]))
    x = np.floor(np.array([r[2] for r in rows], np.float32).astype(float) * 256).astype(np.int64).reshape(len(rows), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distance = ((x.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        code, error = distance.argmin(axis=2), distance.min(axis=2).sum(axis=0)
        if turn < rounds:
            for part in range(parts):
                for entry in set(code[part].tolist()):
                    own = x[code[part] == entry, part]
                    books[part, entry] = own.sum(axis=0) // len(own)
    return [(r[0], "".join(f"{c:02x}" for c in code[:, i]), int(error[i])) for i, r in enumerate(rows)], books


@pytest.mark.parametrize("spread", [1.0, 0.02])
def test_codes_equal_a_plain_version(spark, spread):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(7, 32))
    rows = [(i, i % 3 or None, [float(x) for x in np.float32(centres[i % 7] + spread * rng.normal(size=32))], "mine") for i in range(700)]
    rows += [(5, 1, rows[5][2], "again"), (3, 1, [0.5] * 32, "same id"), (900, 1, [0.5] * 32, "tie")]
    odd = [(-1, 1, None, ""), (-2, 1, [], ""), (-3, 1, [None] + [0.0] * 31, ""), (-4, 1, [float("nan")] * 32, ""), (-5, 1, [float("inf")] * 32, "")]
    docs = spark.createDataFrame(rows[::-1] + odd, SCHEMA).repartition(3)
    codes, books = compress_vectors(docs, parts=8, entries=20)
    want, want_books = plain_codes(rows, 8, 20, 2)
    assert (books == want_books).all()
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in codes.collect()) == sorted(want)


def test_table_has_errors_of_labels(spark):
    rows = [(i, (None, 1, 2)[i % 3], [float(i * k % 7) for k in range(16)], "") for i in range(100)]
    folder = new_path(spark, "vectors")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    found = compressed_vectors(spark, folder).collect()
    want, books = plain_codes(rows, 16, 64, 2)
    labels = {i: label for i, label, *_ in rows}
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in found) == want
    for r in found:
        assert r["label_error"] == sum(e for i, _, e in want if labels[i] == labels[r["vec_id"]])
        assert r["codebooks_sha256"] == hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()


def test_few_vectors_and_none(spark):
    codes, books = compress_vectors(spark.createDataFrame([(2, None, [1.0] * 16, "")], SCHEMA))
    assert [tuple(r) for r in codes.collect()] == [(2, None, "00" * 16, 0)] and books.shape == (16, 1, 1)
    codes, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert codes.collect() == [] and books.size == 0
    with pytest.raises(Exception, match="multiple of 16"):
        compress_vectors(spark.createDataFrame([(2, None, [1.0] * 16, ""), (3, None, [1.0] * 17, "")], SCHEMA))


def test_curve_moves_one_step_at_a_time():
    grid = np.stack(np.meshgrid(*[np.arange(4)] * 3), axis=-1).reshape(-1, 3) * 64
    steps = np.abs(np.diff(grid[hilbert_order(grid)], axis=0)).sum(axis=1)
    assert (steps == 64).all()
