"""A plain sequential model of the ledger rules, used only to check the Spark plans.

It walks each client's rows one at a time in the order of application and keeps
the account state in dictionaries, exactly as the rules are stated. It shares no
code with the package.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_DOWN, ROUND_HALF_EVEN, Context, Decimal, localcontext

KINDS = {"deposit", "withdraw", "dispute", "resolve", "chargeback"}
_PLAIN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
_Q = Decimal("0.0001")
_CTX = Context(prec=200)


def _strip(text: str) -> str:
    return text.strip()


def reason(type_text: str, amount_text: str | None, aliases=None) -> str | None:
    if amount_text is not None and not _PLAIN.fullmatch(_strip(amount_text)):
        return "bad_amount"
    kind = _strip(type_text)
    kind = (aliases or {}).get(kind, kind)
    return None if kind in KINDS else "unknown_type"


def value(amount_text: str | None) -> Decimal:
    if amount_text is None:
        return Decimal(0)
    t = _strip(amount_text)
    if t.startswith(".") or t.startswith("-.") or t.startswith("+."):
        t = t.replace(".", "0.", 1)
    if t.endswith("."):
        t = t + "0"
    return _CTX.create_decimal(t)


def posted(kind: str, amount_text: str | None) -> Decimal:
    with localcontext(_CTX):
        v = value(amount_text)
        mode = ROUND_DOWN if kind == "deposit" else ROUND_HALF_EVEN
        return v.quantize(_Q, rounding=mode)


def order_key(row: dict, hold):
    if hold in (0, None):
        return (0, 0, row["seq"])
    if hold == "end":
        return (1 if row["type"] == "withdraw" else 0, 0, row["seq"])
    ts = row["ts"]
    if row["type"] == "withdraw":
        return (ts + hold, 0, row["seq"])
    return (ts, 1, row["seq"])


def settle(rows: list[dict], hold=0, aliases=None):
    """Return (outcomes by seq, accounts by client).

    ``rows`` have ``seq, ts, client, tx, type, amount``; ``ts`` a datetime.
    An outcome is ``(outcome, d_available, d_held)``; skipped rows carry their reason.
    """
    outcomes: dict[int, tuple] = {}
    by_client = defaultdict(list)
    for r in rows:
        why = reason(r["type"], r["amount"], aliases)
        if why:
            outcomes[r["seq"]] = (why, Decimal(0), Decimal(0))
            continue
        kind = _strip(r["type"])
        kind = (aliases or {}).get(kind, kind)
        by_client[r["client"]].append({**r, "type": kind})
    accounts = {}
    zero = Decimal(0)
    if isinstance(hold, (int, float)) and hold not in (0,):
        hold = dt.timedelta(seconds=hold)
    for client, crow in by_client.items():
        crow.sort(key=lambda r: order_key(r, hold))
        opened = False
        locked = False
        avail = zero
        held = zero
        deposits: dict[int, Decimal] = {}
        withdrawals: set[int] = set()
        disputed: set[int] = set()
        for r in crow:
            kind, tx = r["type"], r["tx"]
            da = dh = zero
            if kind == "deposit":
                opened = True
                a = posted(kind, r["amount"])
                if locked:
                    out = "locked"
                elif tx in deposits:
                    out = "duplicate"
                elif a <= 0:
                    out = "non_positive"
                else:
                    out, da = "applied", a
                    deposits[tx] = a
            elif not opened:
                out = "no_account"
            elif kind == "withdraw":
                a = posted(kind, r["amount"])
                if locked:
                    out = "locked"
                elif tx in withdrawals:
                    out = "duplicate"
                elif a <= 0:
                    out = "non_positive"
                elif a > avail:
                    out = "insufficient_funds"
                else:
                    out, da = "applied", -a
                    withdrawals.add(tx)
            elif kind == "dispute":
                if tx in disputed:
                    out = "already_disputed"
                elif tx not in deposits:
                    out = "unknown_deposit"
                else:
                    out, da, dh = "applied", -deposits[tx], deposits[tx]
                    disputed.add(tx)
            else:
                if tx not in disputed:
                    out = "not_disputed"
                else:
                    disputed.discard(tx)
                    d = deposits[tx]
                    if kind == "resolve":
                        out, da, dh = "applied", d, -d
                    else:
                        out, dh = "applied", -d
                        locked = True
            avail += da
            held += dh
            outcomes[r["seq"]] = (out, da, dh)
        if opened:
            accounts[client] = (avail, held, avail + held, locked)
    return outcomes, accounts
