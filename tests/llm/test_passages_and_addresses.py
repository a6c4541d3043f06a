"""Benchmark passages against a plain search, and URLs of very many path segments, on made-up rows."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tradelens.llm import contamination, url_filters


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _searched(text: str | None, items: dict[str, str | None], width: int) -> tuple[int, int, list[str]]:
    words, hit, found = _words(text), set(), set()
    for item, wording in items.items():
        own = _words(wording)
        for i in range(max(1, len(own) - width + 1) if own else 0):
            window = own[i:i + width]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def test_passages_as_a_plain_search_finds_them(spark):
    rng = random.Random(8)
    items = {str(i): " ".join(rng.choices(["A", "b", "é", "d-d"], k=rng.randint(1, 9))) for i in range(25)} | {"none": None, "blank": "?!"}
    texts = [None, "", "a", "..."] + [" ".join(rng.choices(["a", "B,", "é", "d", "x"], k=rng.randint(1, 40))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS places", "'x' AS items")
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    for block in (contamination.BLOCK_CHARS, 150):  # the second needs several automata
        found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination.find_benchmark_text(docs, benchmark, 4, block_chars=block).collect()}
        assert found == {i: _searched(text, items, 4) for i, text in enumerate(texts)}


def test_a_passage_shared_by_many_items_and_repeated_in_a_text(spark):
    shared = "one two three four five six seven eight nine ten"
    benchmark = spark.range(3000).select(F.col("id").alias("item_id"), F.lit(shared).alias("text"))
    docs = spark.createDataFrame([(1, " and ".join([shared] * 300))], "doc_id long, text string")
    found = contamination.find_benchmark_text(docs, benchmark).first()
    assert (found.n_hit, len(found["items"]), len(found.spans)) == (3000, 3000, 300)


def test_only_listed_depths_of_a_long_path_are_looked_up(spark):
    url = "http://a.org/" + "/".join(f"p{i}" for i in range(4000))
    rules = spark.createDataFrame([(url,)], "url string").select(url_filters.url_rules(F.col("url"), [2, 3999, 5000]).alias("rules")).first().rules
    assert rules == ["a.org", "a.org/p0/p1", url[len("http://"):url.rindex("/")]]
    at = F.timestamp_seconds(F.lit(0))
    captures = spark.createDataFrame([(1, url), (2, None)], "page_id int, url string").withColumn("fetched_at", at)
    for listed, rule in (("a.org/p0/p1/p2", "a.org/p0/p1/p2"), ("a.org", "a.org"), ("b.org/p0", None)):
        entries = spark.createDataFrame([(listed, "add")], "rule string, action string").withColumn("listed_at", at)
        assert {r.page_id: r.rule for r in url_filters.filter_captures(captures, entries).collect()} == {1: rule, 2: None}
    assert url_filters.filter_captures(captures.limit(0), entries).count() == 0
    assert not any(r.blocked for r in url_filters.filter_captures(captures, entries.limit(0)).collect())
