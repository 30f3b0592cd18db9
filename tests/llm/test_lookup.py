"""Benchmark passages, URL verdicts and web archives against plain versions."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import decontamination, url_filter, warc_zip

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_contamination(text, items, size):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        own = plain_words(item)
        for i in range(max(1, len(own) - size + 1) if own else 0):
            window = own[i:i + size]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(item_id)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


def test_contamination_matches_search_by_hand(spark, make_docs):
    items = [(1, "the cat sat on the mat and slept"), (2, "Été BREAK été"), (2, "mat and slept all day long"),
             (3, None), (4, " - "), (None, "no number here at all"), (5, "the the the the"), (1, "the cat sat on the mat and slept")]
    texts = ["The CAT sat on the mat, and slept all day long!", "été break été break Été", "the the the the the the",
             "a cat sat on the mat", None, "", "-the cat sat on the-", "no number here at all", "İ the cat sat on the K"]
    docs = make_docs([(i, text, "en") for i, text in enumerate(texts)])
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = {r["doc_id"]: r for r in decontamination.contamination(docs, table, 5).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r["n_words"], r["n_hit"], r["item_ids"]) == plain_contamination(text, items, 5), text
        assert r["contaminated"] == (r["n_hit"] > 0)


def test_contamination_of_odd_tables(spark, odd_docs):
    nothing = spark.createDataFrame([], "item_id long, text string")
    found = decontamination.contamination(odd_docs, nothing)
    assert found.count() == odd_docs.count() and not found.where("contaminated").count()
    assert decontamination.contamination(odd_docs.limit(0), nothing).count() == 0


def test_near_matches(spark, make_docs):
    docs = make_docs([(1, "red green x x blue", "en"), (2, "blue red x green", "en"),
                      (3, "red green " + "x " * 30 + "blue", "en"), (4, "red blue", "en")])
    wanted = spark.createDataFrame([(["red", "green", "blue"],)], "phrase array<string>")
    search = decontamination.PhraseSearch(docs, wanted)
    ids = search.index.select("row", "doc_id").distinct()
    assert {r["doc_id"] for r in search.near(4).join(ids, "row").collect()} == {1, 2}
    assert search.exact().count() == 0


def test_cascade_is_exact(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("h"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    cascade = url_filter.BloomCascade(keys)
    assert len(cascade.levels) > 1
    assert keys.where(cascade.contains(F.col("key")) != F.col("listed")).count() == 0
    none = url_filter.BloomCascade(keys.where("not listed"))
    assert keys.where("not listed").where(none.contains(F.col("key"))).count() == 0


def test_verdicts(spark, monkeypatch):
    cases = {
        "https://a.example.org/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://EXAMPLE.org/en/12?x#y": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://org": ("org", "", None, "allow"), "http://x.com/fr/": ("x.com", "/fr/", "com/fr/", "allow"),
        "http://x.com/de/a": ("x.com", "/de/a", "com/de/", "block"), "//x.com/de/": ("", "", None, "allow"),
        "http://my-casino.net/a": ("my-casino.net", "/a", None, "block"), None: ("", "", None, "allow"),
        "http://a.net?u=http://casino.net/": ("a.net", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(cases)], "page_id long, url string, listed string")
    for limit in (url_filter.MAX_KEYS, 0):  # with filters, and joined
        monkeypatch.setattr(url_filter, "MAX_KEYS", limit)
        rows = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge(pages).collect()}
        assert [rows[i] for i in range(len(cases))] == list(cases.values())


def test_archives_give_back_every_page(spark, scratch_dir):
    html = ["<p>one</p>", "<p>two</p>", "<p>one</p>", None, "", "a\r\n\r\nb", "é" * 70_000, "<p>one</p>"]
    pages = spark.createDataFrame([(i or None, f"http://a b/{i}", text) for i, text in enumerate(html)],
                                  "page_id long, url string, html string").union(
        spark.createDataFrame([(1, None, "<p>two</p>")], "page_id long, url string, html string"))
    archives = warc_zip.write_archives(warc_zip.with_first_copies(pages), scratch_dir, archive_bytes=300)
    assert archives.count() > 1
    rows = warc_zip.read_records(warc_zip.record_places(archives)).collect()
    assert len(rows) == 9
    by_id = {r["page_id"]: r for r in rows}
    assert [(i, by_id[i]["refers_to"]) for i in (1, 2, 3, 4, 5, 6, 7)] == [
        (1, None), (2, None), (3, None), (4, 3), (5, None), (6, None), (7, 2)]
    for i in range(1, 8):
        payload = (html[i] or "").encode()
        assert by_id[i]["payload_bytes"] == len(payload)
        assert by_id[i]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert by_id[i]["payload"] == (None if by_id[i]["refers_to"] else payload)
    none = warc_zip.write_archives(warc_zip.with_first_copies(pages.limit(0)), scratch_dir)
    assert warc_zip.read_records(warc_zip.record_places(none)).count() == 0


def test_archives_of_other_tools(spark, scratch_dir, monkeypatch):
    def record(kind, url, http, body, **more):
        block = http + b"\r\n\r\n" + body if http else body
        fields = {"WARC-Type": kind, "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": url,
                  "Content-Length": len(block), **{k.replace("_", "-"): v for k, v in more.items()}}
        return ("WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + block + b"\r\n\r\n"

    http = {"content_type": "application/http; msgtype=response"}
    ok = b"HTTP/1.1 200 OK\r\nServer: x"
    records = {
        "one.warc.gz": [record("response", "http://a/1", ok, b"<p>1</p>", **http),
                        record("response", "http://a/2", ok + b"\r\ntransfer-encoding: chunked",
                               b"3\r\n<p>\r\n5;x\r\n2</p>\r\n0\r\n\r\n", **http,
                               WARC_Payload_Digest="sha1:" + warc_zip.payload_digest(b"<p>2</p>"))],
        "two.warc": [record("resource", "http://a/3", b"", b"plain", content_type="text/plain"),
                     record("revisit", "http://a/1", ok, b"", **http, WARC_Payload_Digest="sha256:00")]}
    path = f"{scratch_dir}/other.wacz"
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("pages/pages.jsonl", "{}" * 99, zipfile.ZIP_DEFLATED)
        for number, (name, parts) in enumerate(records.items()):
            parts = [gzip.compress(part) if name.endswith(".gz") else part for part in parts]
            archive.writestr(f"archive/{name}", b"".join(parts))
            lines = ["!meta 0 {}"] + [f"a)/{i} 2024 " + json.dumps(
                {"offset": str(sum(map(len, parts[:i]))), "length": str(len(part)), "filename": name})
                for i, part in enumerate(parts)]
            index = "\n".join(lines).encode()
            archive.writestr(f"indexes/{number}.cdx" + ".gz" * number, gzip.compress(index) if number else index)
    monkeypatch.setattr(warc_zip, "FETCHED_BYTES", 200)
    found = warc_zip.read_records(warc_zip.record_places(spark.createDataFrame([(path,)], "archive string")))
    assert found.rdd.getNumPartitions() > 1
    assert {(r["record_type"], r["url"][-1], bytes(r["payload"] or b""), r["payload_bytes"]) for r in found.collect()} == {
        ("response", "1", b"<p>1</p>", 8), ("response", "2", b"<p>2</p>", 8), ("resource", "3", b"plain", 5),
        ("revisit", "1", b"", None)}
    with pytest.raises(ValueError):
        warc_zip.read_record(record("response", "http://a", ok, b"x", **http, WARC_Payload_Digest="sha1:no"))


@pytest.mark.parametrize("limit", [1 << 31, 10])
def test_zip_directory(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)  # 10 makes the writer use ZIP64 records
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        archive.writestr("a", b"first" * 10)
        archive.writestr("b/c", b"second" * 10)
        archive.comment = b"a comment"
    file = pa.BufferReader(data.getvalue())
    members = {name: data.getvalue()[start:start + n] for name, (start, n) in warc_zip.zip_members(file).items()}
    assert members == {"a": b"first" * 10, "b/c": b"second" * 10}
    with pytest.raises(ValueError):
        warc_zip.zip_members(pa.BufferReader(b"no archive"))
