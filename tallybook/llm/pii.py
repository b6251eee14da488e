"""Find personal data by anchors and local parsers.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits,
URL schemes and cue words. From each anchor a small parser reads outwards, finds
the exact bounds of an address, number or secret and validates it. The rest of
the text is never examined by a pattern.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

ROWS_AT_ONCE = 256  # so that changed texts do not pile up
BASE_KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("account", "address", "login", "secret")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}").match
DIGITS = re.compile(r"[0-9]+").match
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+").match
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").match

SECRET_CUES = ("password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "access_key")
SECRET = re.compile(r"""[ ]?[:=][ ]?["']?([A-Za-z0-9_+/.=-]{8,})""").match
KEY_ID = re.compile(r"AKIA[0-9A-Z]{16}(?![0-9A-Z])").match
ACCOUNT_CUES = ("account", "acct", "iban")
ACCOUNT = re.compile(r"(?: (?:no|number|nr)\.?)?[ ]?[:#]?[ ]?([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{2,4}){3,8}|[0-9]{6,20})(?![A-Za-z0-9])").match
STREET_CUES = ("street", "avenue", "road", "boulevard", "lane")
STREET = re.compile(r"(?<![0-9])[0-9]{1,5}[A-Za-z]? ((?:[^\W\d_][\w'-]* ){1,4})$").search
# Words that a heading may capitalize, but that no street name has.
FUNCTION_WORDS = frozenset(
    "a about across after all along an and any are as at away before behind between but by down each every for from had has have her his "
    "how if in into is its more most my near no not of off on one onto or other our out over per some than that the their these this "
    "those through to toward towards under until up was were what when where which who why will with without your".split())
LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+@").match


def spellings(cue: str) -> set[str]:
    return {cue, cue.capitalize(), cue.upper()}


CUES = ({d: "digit" for d in "0123456789"} | {"@": "email", "+": "phone", "://": "login", "AKIA": "key"}
        | {s: kind for kind, cues in (("secret", SECRET_CUES), ("account", ACCOUNT_CUES), ("address", STREET_CUES))
           for cue in cues for s in spellings(cue)})


def anchors():
    """The automaton over all anchors; a hit gives the anchor's kind and length."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for cue, kind in CUES.items():
        automaton.add_word(cue, (kind, len(cue)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def valid_account(number: str) -> bool:
    """A plain number, or an international one with the right check digits."""
    number = number.replace(" ", "")
    return number.isdigit() or int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def valid_street(name: str) -> bool:
    """Whether every word is capitalized and none is a function word."""
    return all(word[0].isupper() and word.lower() not in FUNCTION_WORDS for word in name.split())


def find_spans(text: str, automaton) -> dict[str, list[tuple[int, int]]]:
    """Start and end of all finds in a text, by kind. Finds of one kind do not overlap."""
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in BASE_KINDS + MORE_KINDS}
    done = dict.fromkeys(spans, 0)  # where the search for each kind goes on

    def keep(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            spans[kind].append((start, end))

    for last, (anchor, length) in automaton.iter(text):
        at, after = last - length + 1, last + 1
        if anchor == "digit":
            if at >= done["ip"]:
                if m := IP(text, at):
                    keep("ip", at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")))
                else:
                    done["ip"] = DIGITS(text, at).end()
            if at >= done["card"] and (m := CARD(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                keep("card", at, m.end(), 13 <= len(digits) <= 19 and luhn(digits))
        elif anchor == "email":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (m := DOMAIN(text, after)):
                keep("email", start, m.end())
        elif anchor == "phone":
            if at >= done["phone"] and (m := PHONE(text, at)):
                keep("phone", at, m.end(), 9 <= sum(map(str.isdigit, m[0])) <= 15)
        elif anchor == "key":
            if at >= done["secret"] and (m := KEY_ID(text, at)):
                keep("secret", at, m.end())
        elif anchor == "address":
            begin = max(done["address"], at - 100)
            ends = not (text[after:after + 1].isalnum() or text[after:after + 1] == "_")
            if at >= begin and ends and (m := STREET(text, begin, at)) and valid_street(m[1]):
                keep("address", m.start(), after)
        elif after >= done[anchor] and (m := {"secret": SECRET, "account": ACCOUNT, "login": LOGIN}[anchor](text, after)):
            group = 0 if anchor == "login" else 1
            keep(anchor, m.start(group), m.end(group), anchor != "account" or valid_account(m[1]))
    return spans


def listed(spans: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in spans[kind])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Finds in every whole text, as counts by kind and as ``kind:start:end`` lists.

    Uses ``doc_id`` and ``text``; a null text is empty. Positions count code points
    and ends are exclusive. ``base_sha256`` is over the list of the first four kinds;
    ``n_spans`` counts the finds of all kinds.
    """

    def find(batches: Iterator) -> Iterator:
        import pyarrow as pa

        automaton = anchors()
        for batch in batches:
            found = [find_spans(t.as_py() or "", automaton) for t in batch.column("text")]
            counts = [pa.array([len(s[kind]) for s in found], pa.int64()) for kind in BASE_KINDS]
            digests = [hashlib.sha256(listed(s, BASE_KINDS).encode()).hexdigest() for s in found]
            yield pa.record_batch([batch.column("doc_id"), *counts, pa.array(digests, pa.string()),
                                   pa.array([listed(s, BASE_KINDS + MORE_KINDS) for s in found], pa.string()),
                                   pa.array([sum(map(len, s.values())) for s in found], pa.int64())],
                                  ["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans", "n_spans"])

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_spans long")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace every find in ``text`` by its kind in brackets; all columns and null texts stay."""

    def redact(batches: Iterator) -> Iterator:
        import pyarrow as pa

        automaton = anchors()
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                some, out = batch.slice(first, ROWS_AT_ONCE), []
                for value in some.column("text"):
                    text, at, parts = value.as_py(), 0, []
                    for start, end, kind in sorted((s, -e, k) for k, found in find_spans(text or "", automaton).items() for s, e in found):
                        if start >= at:
                            parts += [text[at:start], f"[{kind}]"]
                        at = max(at, -end)  # what overlaps an earlier find goes with it
                    out.append("".join([*parts, text[at:]]) if parts else text)
                yield some.set_column(some.schema.get_field_index("text"), "text", pa.array(out, pa.string()))

    return docs.mapInArrow(redact, docs.schema)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
