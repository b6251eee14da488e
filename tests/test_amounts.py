"""Amount parsing and posting against Python's decimal module."""

import random
from decimal import ROUND_DOWN, ROUND_HALF_EVEN, Decimal, localcontext

from pyspark.sql import functions as F

from tallybook.functions.text import (
    amount_is_valid,
    parse_amount,
    posted_from_parts,
    round_half_even_amount,
    truncate_amount,
    unicode_trim,
    with_amount_parts,
)

FIXED = [
    "1.00019", "0.00009", "-1.00019", "1.00015", "1.00025", "1.000250000000000000000001", "-2.00005",
    "12", "12.", ".5", "-3.25", "+7", "007.10", "0", "-0.00005", "99999999999999999999.99995",
    " 12.5　", "\t3.14159 ", "1e3", "1_000.00", "12,50", "n/a", "", " ", "-", ".", "+.", "1.2.3",
]


def _random_amounts(n=400, seed=7):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        sign = rnd.choice(["", "-", "+"])
        whole = str(rnd.randint(0, 10 ** rnd.randint(0, 12)))
        frac = "".join(rnd.choice("0123456789") for _ in range(rnd.randint(0, 30)))
        if rnd.random() < 0.3:
            frac = frac[:4] + "5" + "0" * rnd.randint(0, 5)
        out.append(f"{sign}{whole}.{frac}" if frac or rnd.random() < 0.5 else f"{sign}{whole}")
    return out


def _expected(text):
    t = text.strip()
    import re

    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
        return None
    body = t.lstrip("+-")
    if body.startswith("."):
        body = "0" + body
    if body.endswith("."):
        body += "0"
    with localcontext() as ctx:
        ctx.prec = 200
        v = Decimal(body)
        if t.startswith("-"):
            v = -v
        return (
            v.quantize(Decimal("0.0001"), rounding=ROUND_DOWN),
            v.quantize(Decimal("0.0001"), rounding=ROUND_HALF_EVEN),
            v.quantize(Decimal("0.0000000001"), rounding=ROUND_DOWN),
        )


def test_amounts_match_decimal(spark):
    values = FIXED + _random_amounts()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, amount string")
    df = with_amount_parts(df)
    rows = df.select(
        "i",
        amount_is_valid(F.col("amount")).alias("ok"),
        truncate_amount(F.col("amount")).alias("cut"),
        round_half_even_amount(F.col("amount")).alias("rnd"),
        posted_from_parts(F.lit("deposit")).alias("p_dep"),
        posted_from_parts(F.lit("withdraw")).alias("p_wd"),
        parse_amount(F.col("amount")).alias("exact"),
    ).collect()
    for r in rows:
        want = _expected(values[r["i"]])
        assert r["ok"] == (want is not None), values[r["i"]]
        if want is None:
            continue
        assert (r["cut"], r["rnd"], r["exact"]) == want, values[r["i"]]
        assert (r["p_dep"], r["p_wd"]) == want[:2], values[r["i"]]


def test_null_amount_is_zero_and_valid(spark):
    df = spark.createDataFrame([(None,)], "amount string")
    r = df.select(amount_is_valid(F.col("amount")).alias("ok"), parse_amount(F.col("amount")).alias("v")).first()
    assert r["ok"] and r["v"] == 0


def test_unicode_trim_removes_all_white_space(spark):
    padded = "  \t deposit　 \n"
    df = spark.createDataFrame([(padded,)], "t string")
    assert df.select(unicode_trim(F.col("t"))).first()[0] == "deposit"
