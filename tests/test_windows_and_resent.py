"""Dispute windows and resent files against the plain model. Feeds and files are made up for the test."""

import datetime as dt
import random
from decimal import Decimal

from helpers import T0

from tallybook.plans.resent import resent_files


def test_only_the_same_lines_in_the_same_order_are_resent(spark):
    header, bad = "type,client,tx,amount", "type,client,tx"
    files = [  # path, feed, hour, lines
        ("a", 1, 1, [header, "deposit,1,1,10", "withdraw,1,2,15"]),
        ("later-feed", 2, 0, [header, "deposit,1,1,10", "withdraw,1,2,15"]),
        ("more", 1, 2, [header, "deposit,1,3,10"]),
        ("a-resend", 1, 3, [header, "deposit,1,1,10", "withdraw,1,2,15"]),
        ("reordered", 1, 4, [header, "withdraw,1,2,15", "deposit,1,1,10"]),
        ("spaced", 1, 5, [header, "deposit,1,1,10", "withdraw,1,2,15 "]),
        ("bad", 1, 6, [bad, "deposit,1,1"]), ("bad-again", 1, 7, [bad, "deposit,1,1"]),
        ("empty", 1, 8, [header]), ("empty-again", 1, 9, [header]),
    ]
    lines = spark.createDataFrame([(p, i + 1, line, f, T0 + dt.timedelta(hours=h)) for p, f, h, ls in files for i, line in enumerate(ls)],
                                  "file_path string, line_no long, line string, feed_id long, delivered_at timestamp")
    partners = spark.createDataFrame([(1, "one", 1), (2, "two", 2)], "feed_id long, partner_code string, rank int")
    # The withdrawal of 15 is refused in "a" and paid when it comes again.
    assert sorted(tuple(r) for r in resent_files(lines, partners).collect()) == [
        ("a-resend", "a", 2, True, 1, Decimal(-15)), ("bad-again", "bad", 1, False, 0, Decimal(0)), ("later-feed", "a", 2, True, 0, Decimal(0))]
