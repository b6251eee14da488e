"""URL verdicts, WARC archives and the source mix."""

import base64
import hashlib
import io
import re
import tracemalloc

import pytest

from corpus_pipeline import mix
from tallybook.llm.common import new_path
from tallybook.llm.mixing import mix_sources, mix_texts, words_taken
from tallybook.llm.urls import judge_urls
from tallybook.llm.warc import chunks_of, read_chunks, write_warc


def test_rules_then_words_decide(spark):
    urls = {
        1: ("HTTP://WWW.Example.COM/en/x?q=/es/", "www.example.com", "/en/x", "www.example.com/en/", "allow"),
        2: ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
        3: ("https://shop.com#a", "shop.com", "", None, "allow"),
        4: ("https://shop.com/a://b", "shop.com", "/a://b", "com/", "allow"),
        5: ("http://a.net/fr/1", "a.net", "/fr/1", "net/fr/", "block"),
        6: ("http://casinojackpot.org/de/1", "casinojackpot.org", "/de/1", None, "block"),
        7: ("http://gardenflower.org/de/1", "gardenflower.org", "/de/1", None, "allow"),
        8: (None, "", "", None, "allow"),
        9: ("no scheme", "", "", None, "allow"),
        10: ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    }
    pages = spark.createDataFrame([(i, u[0], "host") for i, u in urls.items()], "page_id long, url string, host string")
    counts = spark.createDataFrame([("garden", 50), ("flower", 40), ("www", 9), ("de", 90)], "word string, n long")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, counts).collect()}
    assert got == {i: u[1:] for i, u in urls.items()}
    assert judge_urls(pages.limit(0), counts.limit(0)).collect() == []


def test_every_word_of_a_path_counts(spark):
    urls = {1: "http://a.org/en/free-casino-bonus", 2: "http://a.org/2024/casino", 3: "http://a.org/en/1/2/onlinecasino.html", 4: "http://a.org/en/free-garden-tour",
            5: "http://a.org/2024/garden", 6: "http://a.org/en/1/2/garden.html"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    counts = spark.createDataFrame([(w, 50) for w in ("garden", "tour", "free", "online", "en", "html", "org")], "word string, n long")
    got = {r["page_id"]: r["verdict"] for r in judge_urls(pages, counts).collect()}
    assert got == {i: "block" if i < 4 else "allow" for i in urls}


def test_archives_round_trip_in_chunks(spark):
    # The third payload pretends to hold a record of its own.
    html = {1: "same", 2: "same", 3: "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n\u00e9\n", 4: None, 5: "", 6: "x\n" * 5000, 7: "same", 8: "\r\n"}
    pages = spark.createDataFrame([(i, f"http://h/{i}\r\nX: 1" if i != 2 else None, h, "d") for i, h in html.items()],
                                  "page_id long, url string, html string, digest string")
    path = new_path(spark, "archive")
    write_warc(pages, path)
    chunks = sorted(read_chunks(spark, path, chunk_bytes=1000).collect(), key=lambda r: (r["record_id"], r["chunk_no"]))
    whole = {}
    for r in chunks:
        whole[r["record_id"]] = whole.get(r["record_id"], b"") + r["data"]
        assert len(r["data"]) <= 1000
        if r["record_type"] == "response":  # every chunk has the digest up to its end
            so_far = whole[r["record_id"]]
            assert (r["payload_bytes"], r["payload_digest"]) == (len(so_far), base64.b32encode(hashlib.sha1(so_far).digest()).decode())
    last = {int(r["record_id"][10:-1]): r for r in chunks if r["is_last"]}
    assert sorted(last) == sorted(html)
    for i, text in html.items():
        payload = (text or "").encode()
        refers = max(j for j, other in html.items() if (other or "").encode() == payload)
        assert last[i]["record_type"] == ("response" if refers == i else "revisit")
        assert last[i]["refers_to"] == (None if refers == i else f"<urn:page:{refers}>")
        assert (last[i]["payload_bytes"], last[i]["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert whole[f"<urn:page:{i}>"] == (payload if refers == i else b"")


def test_payload_of_one_long_line_is_read_in_chunks():
    class Zeros(io.RawIOBase):
        """An archive of one record with 1 GB of payload and no line break, made up as it is read."""

        head = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % (1 << 30)
        at = 0

        def readable(self):
            return True

        def readinto(self, out):
            part = self.head[self.at:self.at + len(out)] or bytes(min(len(out), len(self.head) + (1 << 30) - self.at))
            out[:len(part)] = part
            self.at += len(part)
            return len(part)

    tracemalloc.start()
    count = sum(1 for _ in chunks_of(io.BufferedReader(Zeros()), 1 << 24))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 64 and peak < 100 << 20


def test_cut_archives_fail_and_empty_ones_have_no_records(spark):
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 10\r\n\r\n0123456789\r\n\r\n"
    assert [c[5] for c in chunks_of(io.BytesIO(record * 2), 6)] == [b"012345", b"6789"] * 2
    with pytest.raises(EOFError):
        list(chunks_of(io.BytesIO(record[:-8]), 6))
    pages = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (1, None, "b"), (0, None, "a")], "page_id long, url string, html string")
    for rows, want in ((pages, [("0", "revisit"), ("1", "response"), ("1", "response"), ("1", "response")]), (pages.limit(0), [])):
        path = new_path(spark, "archive")
        write_warc(rows, path)
        assert sorted((r["record_id"][10:-1], r["record_type"]) for r in read_chunks(spark, path).collect()) == want


def test_mix_meets_targets(spark):
    sizes = {"a": [4000, 3000, 1], "b": [10], "c": [700] * 5, "d": [2500, 2500], None: [30, 0]}
    rows, n = [], 0
    for source, each in sizes.items():
        for size in each:
            n += 1
            rows.append((n, source, "w " * size if size else None, n))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target long")
    got = words_taken(docs, block_words=64).collect()
    assert len(got) == n and all(0 <= r["taken"] <= 3 * r["size"] for r in got)
    total = sum(map(sum, sizes.values()))
    weight = dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2]))
    targets, free = {}, dict(weight)
    while free:  # share by weight, fix those above their limit, share again
        level = (total - sum(targets.values())) / sum(free.values())
        full = [s for s in free if level * free[s] > 3 * sum(sizes[s])]
        targets |= {s: 3 * sum(sizes[s]) for s in full} if full else {s: level * w for s, w in free.items()}
        free = {s: w for s, w in free.items() if s not in targets}
    for source in sizes:
        mine = [r for r in got if r["source"] == source]
        assert abs(mine[0]["target"] - targets[source]) < 1e-6 and mine[0]["source_size"] == sum(sizes[source])
        assert targets[source] - 1 <= sum(r["taken"] for r in mine) <= targets[source] + 1e-6
    assert sorted(map(str, got)) == sorted(map(str, words_taken(docs, block_words=64).collect()))
    assert words_taken(docs.limit(0)).collect() == []


def test_mix_is_even_and_in_order(spark):
    sizes = {"a": [900] * 40, "b": [50] * 700, "c": [36_000]}
    rows = [(source, size) for source, each in sizes.items() for size in each]
    docs = spark.createDataFrame([(i, source, "w " * size) for i, (source, size) in enumerate(rows)], "doc_id long, source string, text string")
    mix = sorted(mix_sources(docs, block_words=100).collect(), key=lambda r: (r["slot"], r["offset"]))
    slots = {}
    for r in mix:  # the stretches of a slot join up and are of one source
        source, end = slots.get(r["slot"], (r["source"], 0))
        assert (source, end) == (r["source"], r["offset"]) and 0 <= r["start"] < r["start"] + r["length"] <= rows[r["doc_id"]][1]
        slots[r["slot"]] = source, end + r["length"]
    order = [source for source, _ in slots.values()]
    for at in range(0, len(order) - 120, 60):  # every stretch of the mix has nearly the target shares
        assert all(abs(order[at:at + 60].count(s) - 10 * w) <= 4 for s, w in zip("abc", (1, 2, 3)))
    taken = {r["doc_id"]: r["taken"] for r in words_taken(docs, block_words=100).collect()}
    assert all(sum(r["length"] for r in mix if r["doc_id"] == i) == taken[i] for i in (0, 39, 40, 739, 740))


def test_mixed_texts_are_the_stretches_of_the_mix(spark):
    gaps = [" ", "\n", " \t ", "\r\n\r\n"]
    long = " \n" + "".join(f"w{i}{gaps[i % 4]}" for i in range(5000))
    texts = [("a", long), ("b", "one two\u00a0three\x1cfour"), ("b", "x " * 3000), ("b", None), ("b", " "), ("c", "y " * 2000), ("c", "y " * 2000)]
    # The last two rows are the same document twice.
    docs = spark.createDataFrame([(min(i, 5), t, s, len(t or "")) for i, (s, t) in enumerate(texts)], "doc_id long, text string, source string, n_chars long")
    rows = [(r["doc_id"], r["text"]) for r in mix_texts(docs, block_words=100).collect()]
    plan = sorted(mix_sources(docs, block_words=100).collect(), key=lambda r: (r["slot"], r["offset"]))
    want = []
    for r in plan:
        words = list(re.finditer(r"[^ \t\n\x0b\f\r]+", texts[r["doc_id"]][1]))[r["start"]:r["start"] + r["length"]]
        want.append((r["doc_id"], texts[r["doc_id"]][1][words[0].start():words[-1].end()]))
    assert rows == want

    # A source that is one long document keeps its share.
    mixed = mix(spark, docs, "").collect()
    assert all(r["n_chars"] == len(r["text"]) for r in mixed) and mixed[0].__fields__ == docs.columns
    target = next(r["target"] for r in words_taken(docs).collect() if r["source"] == "a")
    assert target - 1 <= sum(len(r["text"].split()) for r in mixed if r["source"] == "a") <= target + 1e-6 < 5000
