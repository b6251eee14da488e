import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("feed_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("type", T.StringType(), False),
        T.StructField("client", T.LongType(), False),
        T.StructField("tx", T.LongType(), False),
        T.StructField("amount", T.StringType()),
    ]
)

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def parse_rows(text: str, step=dt.timedelta(minutes=1)):
    """Rows written as 'type,client,tx,amount; ...' (an empty amount is null)."""
    rows = []
    for i, part in enumerate(p for p in text.split(";") if p.strip()):
        kind, client, tx, amount = part.strip().split(",")
        rows.append(
            {
                "seq": i + 1,
                "feed_id": 1,
                "ts": T0 + i * step,
                "type": kind,
                "client": int(client),
                "tx": int(tx),
                "amount": amount if amount != "" else None,
            }
        )
    return rows


def frame(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in RAW_SCHEMA.fields) for r in rows], RAW_SCHEMA)


def dec(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.0001"))
