"""Quality rules, toxicity scores and personal data on small texts."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallybook.llm.pii import BASE_KINDS, anchors, find_personal_data, find_spans, luhn, redact_personal_data
from tallybook.llm.quality import binomial_tail, judge_quality, text_signals
from tallybook.llm.toxicity import score_toxicity, train_toxicity


def signals(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_signals_equal_a_plain_count(spark):
    draw = random.Random(5)
    texts = [None, "", "\n \n", "a b", "a a a a", "a b a b a b", "é\U0001f600 #|x\né\U0001f600 #|x\n", "\x0ba\x0cb\rc", "a b c " * 9]
    texts += ["".join(draw.choice(["a ", "b ", "c\n", "d# ", "\t"]) for _ in range(draw.randint(1, 60))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, None, "w") for i, t in enumerate(texts)], "doc_id long, text string, lang string, w string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r["doc_id"]: tuple(r[n] for n in names) for r in text_signals(docs).collect()}
    assert got == {i: signals(t) for i, t in enumerate(texts)}


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (3, 1000), (12, 1000), (40, 5000), (1, 3), (150, 100_000)]
    rows = spark.createDataFrame([(float(k), float(n)) for k, n in cases], "k double, n double")
    got = [r[0] for r in rows.select(binomial_tail(F.col("k"), F.col("n"), 0.02)).collect()]
    for (k, n), p in zip(cases, got):
        want = sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(0.02) + (n - i) * math.log(0.98))
                   for i in range(k + 1))
        assert p == pytest.approx(1.0 if k >= 0.02 * n else want, rel=1e-6)


def test_cutoffs_spare_good_texts_and_need_evidence(spark):
    draw = random.Random(6)
    word = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(500)]
    good = [(i, " ".join(draw.choices(word, k=60)), "en") for i in range(3000)]
    junk = [(i, " ".join(w + "###" for w in draw.choices(word, k=60)), lang) for i, lang in ((5000, "en"), (5001, "xx"), (5002, None))]
    docs = spark.createDataFrame(good + junk + [(6000, None, "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(3000)] + [(7, None)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(docs, labels).collect()}
    assert sum(not kept[i] for i in range(3000)) <= 60
    # Only the language with enough labelled texts has cutoffs.
    assert (kept[5000], kept[5001], kept[5002], kept[6000]) == (False, True, True, False)
    assert judge_quality(docs.limit(0), labels).collect() == []


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(7)
    word = ["".join(draw.choices("abcdefghij", k=4)) for _ in range(300)]
    rude = ["zork", "quuxen", "vlimp"]  # made-up insults
    rows = []
    for i in range(1200):
        toxic = i % 5 == 0
        words = draw.choices(word, k=40) + [draw.choice(rude) + draw.choice(["", "", "heit"]) for _ in range(2 * toxic)]
        draw.shuffle(words)
        rows.append((i, " ".join(words).capitalize() + ".", int(toxic)))
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(9000, None, None), (9001, "", 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 900] + [(901, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, train_toxicity(docs, labels)).collect()}
    assert len(scores) == 1202 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == bool(y) for i, _, y in rows[900:]) >= 297
    assert scores[9000] == scores[9001] < 0.5
    assert train_toxicity(docs, labels.limit(0))[0] == {}


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_pattern(text, kind):
    def valid(found):
        digits = re.sub(r"[^0-9]", "", found)
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in found.split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    return [m.span() for m in re.finditer(PATTERNS[kind], text) if valid(m[0])]


def test_anchored_finds_equal_patterns():
    draw, automaton = random.Random(8), anchors()
    parts = ["1", "25", ".", ".", "@", "a", "b-c", "+", "+1", " ", "-", "(", "4111111111111111", "0", "é", ".com", "10.0.0.", "١"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 20)))
        found = find_spans(text, automaton)
        assert {k: found[k] for k in BASE_KINDS} == {k: by_pattern(text, k) for k in BASE_KINDS}, text


def test_only_street_names_make_an_address():
    automaton = anchors()
    for text in ("30 miles down the road", "3 people on the road", "10 Miles Down The Road", "7 Old Mill Roads", "7 Old Mill Roadside", "123456 Mill Road"):
        assert find_spans(text, automaton)["address"] == [], text
    # Invented addresses.
    for address in ("12 Old Mill Road", "7b Élan Vital Street", "221 BAKER STREET", "9 O'Neill-Smith Avenue", "4 Mill lane"):
        text = f"It is 30 miles down the road to {address}, he said."
        assert [text[a:b] for a, b in find_spans(text, automaton)["address"]] == [address]


def test_personal_data_is_listed_and_redacted(spark):
    # All invented for the test.
    text = "Mail jo@ex.org, IBAN: GB82 WEST 1234 5698 7654 32, password=hunter2hunter2, 12 Old Mill Road, http://u:pw@h.org"
    docs = spark.createDataFrame([(1, text, 3), (2, None, None), (3, "", 0), (3, "", 0)], "doc_id long, text string, spans int")
    rows = sorted(find_personal_data(docs).collect(), key=lambda r: r["doc_id"])
    assert [(r["doc_id"], r["n_email"]) for r in rows] == [(1, 2), (2, 0), (3, 0), (3, 0)]  # the login reads as an address too
    assert {s.split(":")[0] for s in rows[0]["spans"].split(",")} == {"email", "account", "address", "login", "secret"}
    assert [r["n_spans"] for r in rows] == [len(r["spans"].split(",")) if r["spans"] else 0 for r in rows]
    assert rows[1]["base_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    out = {r["doc_id"]: r["text"] for r in redact_personal_data(docs).collect()}
    assert out[2] is None and "jo@" not in out[1] and "hunter2" not in out[1] and out[1].startswith("Mail [email], IBAN: [account]")
    assert find_personal_data(docs.limit(0)).collect() == []
