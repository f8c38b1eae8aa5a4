"""Archives, token counts, preference pairs and URL lists."""

from __future__ import annotations

import gzip
import os
import random
import re

from pyspark.sql import functions as F

from lumahash.llm import preferences, tokencounts, urlfilter, warc

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "é" * 100
    rows = [(3, "http://a/1", page), (1, "http://a/2", page), (1, "http://a/2", page), (5, None, page), (None, "u", page),
            (6, "x\ny", None), (7, "z", ""), (8, "z", "short"), (9, "z", "short"), (10, "long", "0123456789" * 300000)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3),
                                f"file://{tmp_path}/archive")
    records = warc.read_records(index).collect()
    html = {i: (h or "").encode() for i, _, h in rows}
    assert len(records) == len(rows)
    for r in records:
        shared = r["page_id"] in (3, 5, None)
        assert (r["record_type"], r["refers_to"]) == (("revisit", 1) if shared else ("response", None))
        assert r["payload"] is None if shared else bytes(r["payload"]) == html[r["page_id"]]
    text = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "archive").glob("*.warc.gz"))
    assert text.count(b"WARC/1.1\r\n") == len(rows)
    ids = re.findall(rb"WARC-Record-ID: (\S+)", text)
    assert len(set(ids)) == len(rows) - 1      # only the repeated row repeats its id
    assert set(re.findall(rb"WARC-Refers-To: (\S+)", text)) <= set(ids) and text.count(b"WARC-Refers-To-Target-URI: http://a/2\r\n") == 3
    assert [r["page_id"] for r in warc.read_records(index.where("page_id = 8")).collect()] == [8]
    assert warc.read_records(index.limit(0)).count() == 0


def test_edits_count_like_encoding_again(odd_rows):
    count = lambda text: len(tokencounts.encoder(RANKS).encode_ordinary(text))
    rng = random.Random(2)
    for text in [t for _, t in odd_rows if t is not None and len(t) < 50000]:
        tree = tokencounts.TokenTree.build(text, count)
        assert tree.total == count(text)
        for _ in range(25):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 1, 5, 400]))
            text = tree.edit(text, start, end, rng.choice(["", " ", "x", "\n\n ", " and more", "é"]), count)
            assert tree.total == count(text) and sum(tree.lengths) == len(text)


def test_counts_of_a_table_with_edits(odd_docs, odd_rows, no_docs):
    edits = F.expr("array(named_struct('start', 2, 'end', 5, 'replacement', 'new'), named_struct('start', -4, 'end', null, 'replacement', 'A '))")
    counted = tokencounts.count_tokens(odd_docs, RANKS)
    edited = tokencounts.count_tokens(counted.withColumn("edits", edits), RANKS, edits_col="edits").collect()
    encode = tokencounts.encoder(RANKS).encode_ordinary
    text = lambda t: "A " + t[:2] + "new" + t[5:]
    assert sorted((r["tokens_before"], r["tokens"], r["text"]) for r in edited) == sorted(
        (len(encode(t or "")), len(encode(text(t or ""))), text(t or "")) for _, t in odd_rows)
    assert tokencounts.count_tokens(no_docs, RANKS).count() == 0


def test_shared_prompt_is_rendered_once(spark):
    # Made-up conversations; pair 2 is equal on both sides, pair 3 has no rejected side.
    turns = [(1, s, 0, "user", "hi") for s in ("chosen", "rejected")] * 2 + [(1, "chosen", 1, "assistant", "yes"), (1, "rejected", 1, "assistant", "no"),
             (1, "chosen", 2, "user", None), (2, "chosen", None, "user", "a"), (2, "rejected", None, "user", "a"), (3, "chosen", 0, "assistant", "b"),
             (4, "other", 0, "user", "c")]
    frame = spark.createDataFrame(turns, "pair_id int, side string, turn int, role string, text string")
    got = preferences.preference_segments(frame, "{role}:{text};").collect()
    assert sorted((r["pair_id"], r["part"], -1 if r["turn"] is None else r["turn"], r["segment"], r["learn"]) for r in got) == [
        (1, "chosen", 1, "assistant:yes;", True), (1, "chosen", 2, "user:;", False), (1, "prompt", 0, "user:hi;", False),
        (1, "rejected", 1, "assistant:no;", True), (2, "prompt", -1, "user:a;", False), (3, "chosen", 0, "assistant:b;", True)]
    assert preferences.preference_segments(frame.limit(0)).count() == 0


def test_entries_count_at_fetch_time_only(spark):
    entries = [("Bad.example", True, "2024-01-10"), ("bad.example", True, "2024-01-20"), ("bad.example", False, "2024-03-05"), ("bad.example", True, "2024-06-01"),
               ("sub.bad.example", True, "2024-02-01"), (None, True, "2024-01-01"), ("x.org", None, "2024-01-01")]
    entries = spark.createDataFrame(entries, "domain string, listed boolean, dated string")
    captures = [(1, "http://bad.example/a", "2024-01-09"), (2, "https://u@WWW.bad.example:80/", "2024-01-10"), (3, "http://bad.example", "2024-03-05"),
                (4, "http://a.sub.bad.example?q", "2024-04-01"), (5, "http://bad.example", "2024-12-01"), (6, "http://notbad.example", "2024-12-01"),
                (7, None, "2024-12-01"), (8, "http://bad.example", None), (5, "http://bad.example", "2024-12-01"), (9, "nonsense", "2024-12-01")]
    captures = spark.createDataFrame(captures, "page_id int, url string, fetched_at string").withColumn("rule", F.lit("old")).withColumn("domain", F.lit("own"))
    got = urlfilter.filter_captures(captures, entries)
    assert got.columns == ["page_id", "url", "fetched_at", "domain", "blocked", "rule", "listed_since"]
    found = sorted((r["page_id"], r["rule"], str(r["listed_since"])[:10]) for r in got.where("blocked").collect())
    assert found == [(2, "bad.example", "2024-01-10"), (4, "sub.bad.example", "2024-02-01"), (5, "bad.example", "2024-06-01"), (5, "bad.example", "2024-06-01")]
    assert got.count() == 10 and urlfilter.filter_captures(captures.limit(0), entries).count() == 0
    assert urlfilter.filter_captures(captures, entries.limit(0)).where("blocked").count() == 0
