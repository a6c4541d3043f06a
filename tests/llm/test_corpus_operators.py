"""Corpus operators against brute-force versions, on small rows that include null ids and
texts, empty, repeated and odd ones.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tradelens.llm import (bpe, contamination, exact_duplicates, fluency, language, licenses, members, near_duplicates, repeated_text, shards,
                           url_filters)
from tradelens.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, id string, n int, bit int, token string"


def _docs(spark, texts, lang="en"):
    """Rows with ids from 0, and further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "x", 1, 2, "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=n)) for n in (5, 40, 60, 200, 300)]
    found = [None, "", "   ", "one", "one two", "One  TWO", "é ü — 日本", "a" * 500, "a" * 300]
    for text in base:
        for _ in range(12):  # near copies, with a few words changed
            own = text.split()
            for _ in range(rng.randint(0, 4)):
                own[rng.randrange(len(own))] = rng.choice(words)
            found.append(" ".join(own))
    found += [base[3], base[3], f"{base[1]} {base[2]}", f"x{base[3][:80]}y"]
    return found


def _shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    width = min(width, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


@pytest.mark.parametrize("width,near,whole", [(3, 9, 10), (5, 4, 5)])
def test_near_duplicate_groups_are_those_of_all_pairs(spark, texts, width, near, whole):
    sets = [_shingles(t, width) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and whole * len(a & b) >= near * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicate_groups(_docs(spark, texts), width=width, near=near, whole=whole).collect()
    assert sorted(map(tuple, found)) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_repeated_strings_are_cut_where_a_smaller_id_has_them(spark, texts, monkeypatch):
    data = [(t or "").encode() for t in texts]
    first: dict[bytes, int] = {}
    for i, text in enumerate(data):
        for at in range(len(text) - 49):
            first.setdefault(text[at:at + 50], i)
    kept = []
    for i, text in enumerate(data):
        cut = {b for at in range(len(text) - 49) if first[text[at:at + 50]] < i for b in range(at, at + 50)}
        kept.append(bytes(c for b, c in enumerate(text) if b not in cut))
    for most in (500, 1):  # the second sends all blocks by way of single strings
        monkeypatch.setattr(repeated_text, "KINDS_PER_TASK", most)
        found = repeated_text.remove_repeated_text(_docs(spark, texts)).collect()
        assert [bytes(r.kept) for r in sorted(found, key=lambda r: r.doc_id)] == kept


def test_strings_after_a_frequent_token_are_compared_in_place_and_dealt_out_in_packs():
    line = b"made up: a line that very many of the documents have, with another end in each"
    blocks = [line[:60] + b"%020d" % i for i in range(300)]
    count = len(blocks)
    batch = pa.record_batch({"id": pa.array(range(count)), "place": pa.array([0] * count), "strings": pa.array([31] * count),
                             "bytes": pa.array(blocks, pa.binary())})
    found = pa.Table.from_batches(repeated_text._deal_out(50, 4)(iter([batch]))).to_pylist()
    runs, packs = ([r for r in found if (r["share"] is None) == done] for done in (True, False))
    # Eleven strings lie in the line itself, and more in the zeros after it.
    assert [r["id"] for r in runs] == list(range(1, count)) and min(r["strings"] for r in runs) >= 11
    assert len(packs) <= 4 and sum(len(p["pack"]) for p in packs) // 24 + sum(r["strings"] for r in runs) == 31 * count


def test_repeated_text_scans_the_documents_a_fixed_number_of_times(spark, texts):
    scanned = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            scanned.add(batch.num_rows)
            yield batch
    docs = _docs(spark, texts)
    repeated_text.remove_repeated_text(docs.mapInArrow(count, docs.schema)).collect()
    # Digests, blocks, bytes of compared blocks, and the result's cut and whole texts.
    assert scanned.value <= 5 * len(texts)


def test_exact_duplicates_survive_a_digest_that_clashes(spark, texts):
    def weak(text):  # every text of the same length has the same digest
        return F.length(text).cast("string")

    groups: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        groups.setdefault(text or "", []).append(i)
    want = [(i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""])) for i, t in enumerate(texts)]
    for digest in (exact_duplicates.sha256, weak):
        found = exact_duplicates.exact_duplicates(_docs(spark, texts), digest=digest)
        assert sorted(map(tuple, found.select("doc_id", "keep_id", "group_size", "kept").collect())) == want
    assert exact_duplicates.drop_exact_duplicates(_docs(spark, texts)).count() == len(groups)


def test_shards_move_rows_only_to_the_new_one(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    now = shards.assign_shards(docs, [1.0, 1.0, 2.0]).toPandas()
    more = shards.assign_shards(docs, [1.0, 1.0, 2.0, 1.0]).toPandas()
    both = now.merge(more, on="doc_id")
    assert (both.grown_shard_x == both.shard_y).all()
    assert (both.shard_y[both.shard_y != both.shard_x] == 3).all()
    assert all(sorted(s) == list(range(len(s))) for _, s in now.groupby("shard").slot)
    assert 0.47 < (now.shard == 2).mean() < 0.53


def test_tokens_equal_those_of_the_tokenizer_library(spark, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = tokenizers.Tokenizer.from_file(path)
    odd = ["<|endoftext|>It's WE'LL 123", "ΟΔΟΣ İ \x1c a\x1db", "hahahaha aaaaaaa ....!!!", "'s''s can't''"]
    with open(path, encoding="utf-8") as file:
        found = bpe.encode_documents(_docs(spark, texts + odd), file.read()).collect()
    for row, text in zip(sorted(found, key=lambda r: r.doc_id), texts + odd):
        want = known.encode(text or "", add_special_tokens=False).ids
        assert (row.tokens, row.decoded) == (want, known.decode(want, skip_special_tokens=False))


def test_every_character_is_split_and_lowered_as_the_vocabulary_does():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = bpe.BpeEncoder(file.read())
    planes = [*range(0xD800), *range(0xE000, 0x20000), *range(0x20000, 0x110000, 97)]
    texts = [f"a{chr(c)}{chr(c)}b {chr(c)}" for c in planes]
    wanted = known.encode_batch(texts, add_special_tokens=False)
    assert [hex(c) for c, text, want in zip(planes, texts, wanted) if encoder.encode(text) != want.ids] == []


def test_benchmark_windows_and_their_places(spark, texts):
    item = texts[25].split()[3:20]
    docs = [*texts, f"So: {', '.join(item[:10]).upper()}! End", f"{' '.join(item[:9])} other", "Short item, here"]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "short  ITEM"), (None, "one")], "item_id int, text string")
    for size in (contamination.BLOCK_CHARS, 10):  # the second needs several automata
        found = {r.doc_id: r for r in contamination.find_benchmark_text(_docs(spark, docs), benchmark, block_chars=size).collect()}
        upper, almost, short = (found[len(texts) + i] for i in range(3))
        assert (upper.n_words, upper.n_hit, upper.items) == (12, 10, ["1"])
        assert [docs[len(texts)][s.start:s.end] for s in upper.spans] == [", ".join(item[:10]).upper()]
        assert (almost.n_hit, short.n_hit, short.items, found[0].n_words) == (0, 2, ["3"], 0)


def test_license_phrases_notices_and_places(spark):
    texts = [None, "", "Released under the MIT License.", "an apache-license, MIT license; mit LICENSE", "mit licenses",
             "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.", "mit"]
    found = [tuple(r)[1:] for r in sorted(licenses.scan_licenses(_docs(spark, texts)).collect(), key=lambda r: r.doc_id)]
    assert [f[1] for f in found] == [[], [], [3], [1, 3, 5], [], [7], [], []]
    assert [",".join(f[3]) for f in found] == ["", "", "mit", "apache,mit", "", "gpl", "cc-by-nc", ""]


def test_language_accuracy_on_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 0
    found = language.label_languages(docs, language.train_on(docs.where(~held_out))).join(docs.where(held_out), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = language.label_languages(_docs(spark, [None, "", "123 ..."]), None).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}


def test_pipeline_drops_texts_of_no_clear_language(spark):
    rng = random.Random(4)
    one, two = ([" ".join("".join(rng.choices(letters, k=5)) for _ in range(30)) for _ in range(60)] for letters in ("abcd", "efgh"))
    odd = [f"{one[0]} {two[0]}", "123", None]
    docs = _docs(spark, one, "xx").union(_docs(spark, two, "yy").withColumn("doc_id", F.col("doc_id") + 100)).union(
        _docs(spark, odd, None).withColumn("doc_id", F.col("doc_id") + 200))
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert len(kept) > 110 and max(kept) < 200
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, "").count() == 121


def test_pipeline_returns_the_decoded_text(spark):
    found = corpus_pipeline.encode(spark, _docs(spark, ["Some words"]), "").first()
    assert found.n_tokens == len(found.tokens) and found.decoded == "some</w> words</w>"


def _kneser_ney(texts):
    """The probability of a word after another, from plain dictionaries."""
    pairs = Counter(pair for t in texts for pair in zip(["", *t], [*t, ""]))
    kinds = Counter(after for _, after in pairs)

    def discounts(counts):
        a, b, c, d = (max(1, sum(n == k for n in counts.values())) for k in (1, 2, 3, 4))
        share = a / (a + 2 * b)
        raw = (1 - 2 * share * b / a, 2 - 3 * share * c / b, 3 - 4 * share * d / c)
        return [min(max(x, 0.1), k + 0.9) for k, x in enumerate(raw)]

    of_pairs, of_kinds = discounts(pairs), discounts(kinds)
    freed = sum(of_kinds[min(n, 3) - 1] for n in kinds.values()) / len(pairs)

    def probability(before, after):
        n = kinds[after]
        alone = (n - of_kinds[min(n, 3) - 1] if n else 0) / len(pairs) + freed / (len(kinds) + 1)
        seen = {w: n for (b, w), n in pairs.items() if b == before}
        if not seen:
            return alone
        n = seen.get(after, 0)
        left = sum(of_pairs[min(k, 3) - 1] for k in seen.values())
        return ((n - of_pairs[min(n, 3) - 1] if n else 0) + left * alone) / sum(seen.values())

    assert all(abs(sum(probability(b, w) for w in [*kinds, "unseen"]) - 1) < 1e-9 for b in kinds)
    return probability


def test_fluency_model_sums_to_one_and_tells_junk(spark, sf_mid):
    rng = random.Random(5)
    words = ["Über", "über", "the", "The", "日", "本", ",", "x1", *(f"w{i}" for i in range(30))]
    trusted = [rng.choices(words, range(len(words), 0, -1), k=40) for _ in range(30)]
    asked = [*trusted[:3], ["the", "never", "seen", "The"], ["über"]]
    probability = _kneser_ney(trusted)
    model = fluency.train(_docs(spark, [" ".join(t) for t in trusted]))
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(asked)], "row long, text string")
    found = {r.row: r.perplexity for r in fluency.perplexities(rows, model).collect()}
    for i, text in enumerate(asked):
        logs = [math.log(probability(*pair)) for pair in zip(["", *text], [*text, ""])]
        assert found[i] == pytest.approx(math.exp(-sum(logs) / len(logs)))

    docs, labels = (spark.read.parquet(f"{sf_mid}/{name}.parquet") for name in ("documents", "labels"))
    rated = fluency.rate_documents(docs, labels.where("quality = 1")).join(labels, "doc_id")
    kept = {r.quality: r.kept for r in rated.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.5


def test_fluency_tells_order_case_and_letters_beyond_ascii(spark):
    good = [f"the {a} cat über{b} sat on my {a} mat" for a in ("red", "old", "big") for b in "abcd"]
    odd = ["mat the my on red sat cat überb red", good[0].upper(), good[0].replace("ü", "ö"), good[0]]
    rated = fluency.rate_documents(_docs(spark, good + odd), spark.range(len(good)).withColumnRenamed("id", "doc_id")).collect()
    assert {r.most for r in rated} == {max(r.perplexity for r in rated if r.doc_id < len(good))}
    *worse, same = [r.perplexity for r in sorted(rated, key=lambda r: r.doc_id)[len(good):]]
    assert min(worse) > 1.2 * same


def test_urls_are_judged_by_the_list_of_their_day(spark):
    entries = [("example.com", "add", 1), ("example.com", "remove", 3), ("example.com", "add", 5), ("a.org/x", "add", 2), (None, "add", 1)]
    asked = [("http://www.example.com/p", day) for day in (0, 1, 2, 3, 4, 5)] + [
        ("https://u@A.org:80/x/y?q", 2), ("https://a.org/xy", 3), ("no url", 3), (None, 3), ("http://example.com.net/", 2), ("http://a.org/x", None)]
    listed = spark.createDataFrame(entries, "rule string, action string, at int").withColumn("listed_at", F.timestamp_seconds(F.col("at") * 86400))
    captures = spark.createDataFrame([(i, *a) for i, a in enumerate(asked)], "page_id int, url string, at int").withColumn(
        "fetched_at", F.timestamp_seconds(F.col("at") * 86400))
    found = {r.page_id: r.rule for r in url_filters.filter_captures(captures, listed).collect()}
    assert [found[i] for i in range(len(asked))] == [
        None, "example.com", "example.com", None, None, "example.com", "a.org/x", None, None, None, None, None]


def test_a_listed_address_may_have_any_number_of_path_segments(spark):
    deep = "a.org/" + "/".join(f"p{i}" for i in range(40))
    at = F.timestamp_seconds(F.lit(0))
    listed = spark.createDataFrame([(deep, "add")], "rule string, action string").withColumn("listed_at", at)
    captures = spark.createDataFrame(enumerate([f"http://{deep}", f"http://{deep}/more?q", f"http://{deep[:-4]}"]), "page_id int, url string")
    found = {r.page_id: r.rule for r in url_filters.filter_captures(captures.withColumn("fetched_at", at), listed).collect()}
    assert found == {0: deep, 1: deep, 2: None}


def test_empty_tables(spark):
    none = _docs(spark, ["x"]).where("doc_id < 0")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    results = [
        near_duplicates.near_duplicate_groups(none), exact_duplicates.exact_duplicates(none), shards.assign_shards(none, [1.0]),
        repeated_text.remove_repeated_text(none), licenses.scan_licenses(none), bpe.encode_documents(none, definition),
        contamination.find_benchmark_text(none, none.select(F.col("doc_id").alias("item_id"), "text")),
        language.label_languages(none, language.train_on(none)), fluency.rate_documents(none, none)]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_stages_keep_columns_of_any_name(spark):
    rows = [(1, "same text", 1), (2, "same text", 2), (3, "other text", 3), (3, "other text", 4), (None, "third", 5), (None, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row long").selectExpr("*", "_row AS _bit", "_row AS name", "_row AS _name", "_row AS _gone")
    once = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert once.columns == docs.columns
    found = sorted(r._row for r in once.collect())
    assert found in ([2, 3, 5, 6], [2, 4, 5, 6])
    without = members.without_ids(docs, spark.createDataFrame([(3,), (None,), (9,)], "doc_id long"))
    assert without.columns == docs.columns and sorted(r._bit for r in without.collect()) == [1, 2, 5, 6]


def test_null_ids_keep_their_rows(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (1, "a b c d"), (1, "a b c d"), (2, None)], "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(rows).count() == 5
    exact = exact_duplicates.exact_duplicates(rows).collect()
    assert sorted((r.keep_id, r.kept) for r in exact) == [(1, False), (1, False), (1, False), (1, True), (2, True)]
    assert repeated_text.remove_repeated_text(rows).count() == 5
    assert shards.assign_shards(rows, [1.0, 1.0]).count() == 5
    assert hashlib.sha256(b"").hexdigest() in {r.digest for r in exact}


def test_the_least_score_counts_every_document(spark):
    rng = random.Random(5)
    model = language.train([("en", b"the cat and the dog"), ("de", b"der Hund und die Katze")], steps=5)
    docs = _docs(spark, ["".join(rng.choices("abcdefghij ", k=8)) + "z" for _ in range(4000)])
    scores = sorted(row.score for row in language.label_languages(docs, model).collect())
    for quantile in (0.005, 0.1, 0.5):
        place = quantile * (len(scores) - 1)
        want = scores[int(place)] + (scores[math.ceil(place)] - scores[int(place)]) * (place % 1)
        assert want - 1.1e-5 <= language.least_score(docs, model, quantile) <= want
