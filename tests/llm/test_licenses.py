"""The licence scan against a plain search of every position, over made-up documents with whole and damaged licence texts."""

from __future__ import annotations

import random
import re

import pytest

from tradelens.llm import licenses
from tradelens.llm.license_texts import PASSAGES, PHRASES


def _starts(words: list[str], phrase: list[str]) -> list[int]:
    return [i for i in range(len(words) - len(phrase) + 1) if words[i:i + len(phrase)] == phrase]


def _by_position(text: str | None, phrases: dict, passages: list) -> tuple:
    def plain(wording):
        return re.findall("[a-z0-9]+", wording.lower())

    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = {label: _starts(words, plain(phrase)) for phrase, label in phrases.items()}
    labels, best = {label for label, found in places.items() if found}, 1.0 if any(places.values()) else 0.0
    for label, wording, key in passages:
        wording, key = plain(wording), plain(key)
        offset = _starts(wording, key)[0]
        for at in _starts(words, key):
            same = sum(0 <= at - offset + i < len(words) and words[at - offset + i] == w for i, w in enumerate(wording))
            best = max(best, same / len(wording))
            if same / len(wording) >= 0.8:
                labels.add(label)
    return (len(words), sorted(i for found in places.values() for i in found), sorted(k for k, found in places.items() if found),
            sorted(labels), pytest.approx(best))


def _scanned(spark, texts, **settings):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS words", "1 AS hits", "2 AS found", "3 AS id")
    return [tuple(r)[1:] for r in sorted(licenses.scan_licenses(docs, **settings).collect(), key=lambda r: r.doc_id)]


def test_whole_damaged_and_cut_licences(spark):
    rng = random.Random(5)
    texts = [None, "", "...", "license", "mit", "license mit", "İ MIT License", "MIT License", "MIT LICENSE " * 5000, "é" * 100_000]
    wordings = [wording for _, wording, _ in PASSAGES] + list(PHRASES)
    for wording in wordings:
        words = wording.split()
        texts += [wording.upper(), f"a b {wording}\n{wording}", " ".join(words[len(words) // 4:]), " ".join(words[:-2])]
        for changes in (1, 3, 6):
            own = words[:]
            for _ in range(changes):
                own[rng.randrange(len(own))] = rng.choice(["license", "the", "zzz"])
            texts.append(" ".join(own))
    texts += ["\n".join(rng.sample(wordings, 6)) for _ in range(20)]
    assert _scanned(spark, texts) == [_by_position(t, PHRASES, PASSAGES) for t in texts]


def test_every_licence_is_known_by_its_own_words(spark):
    for (label, _, _), found in zip(PASSAGES, _scanned(spark, [wording for _, wording, _ in PASSAGES])):
        assert label in found[3] and found[4] == 1.0


def test_wordings_of_ones_own(spark):
    phrases, passages = {"free for all": "free"}, [("one", "solo", "solo"), ("again", "to be or not to be", "be or not to be")]
    texts = ["Free for all, free for all", "solo", "to be or not to be", "free all for"]
    assert _scanned(spark, texts, phrases=phrases, passages=passages) == [_by_position(t, phrases, passages) for t in texts]
