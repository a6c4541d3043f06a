"""Byte-level BPE, spelling variants and the dataset manifest against brute-force versions and
libraries.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tradelens.llm import byte_bpe, manifest, spelling

SCHEMA = "doc_id long, text string, lang string, id string, at long, part long, word string, n long, hash string"


def _docs(spark, texts):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "x", 7, 8, "w", 9, "h") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def test_byte_tokens_equal_those_of_the_tiktoken_library(spark, vocabulary):
    tiktoken = pytest.importorskip("tiktoken")
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(vocabulary), special_tokens={})
    rng = random.Random(1)
    alphabets = ["ab", "etaoin srh", "-=*# ", "日本語é한 \t\n", "'stremvdl ", "0123456789.,", "".join(map(chr, range(1, 0x600)))]
    texts = [None, "", " ", "<|endoftext|>", "I'll  say\n\n it's ok ", "a" * 5000, " " * 3000, "é\U0001F600" * 9, "՘x ₝1"]
    texts += ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 120))) for _ in range(400)]
    texts.append(" ".join(rng.choices(["word", "übergross", "123", "...", "\n"], k=90_000)))  # longer than a block
    found = sorted(byte_bpe.encode_documents(_docs(spark, texts), vocabulary).collect())
    digests = sorted(byte_bpe.encode_digests(_docs(spark, texts), vocabulary).collect())
    for row, digest, text in zip(found, digests, texts, strict=True):
        want = known.encode_ordinary(text or "")
        assert (row.n_tokens, row.tokens, row.decoded) == (len(want), want, text or "")
        assert tuple(digest)[1:] == (len(want), hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest(),
                                     hashlib.sha256((text or "").encode()).hexdigest())


def test_characters_are_split_as_the_library_does(vocabulary):
    tiktoken = pytest.importorskip("tiktoken")
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(vocabulary), special_tokens={})
    codec = byte_bpe.ByteBpe(vocabulary)
    # Every letter or number that is newer than the vocabulary's split, and others around them.
    points = [p for first in range(0x500, 0x40000, 0x40) if not 0xD800 <= first < 0xE000 for p in (first, first + 0x1B)]
    newer = [chr(p) for p in range(0x110000) if not 0xD800 <= p < 0xE000 and codec.splitter.newer.match(chr(p))][::37]
    for text in [f"a{c}b{c}1 {c}," for c in [*map(chr, points), *newer]]:
        assert [i for part in codec.encode(text) for i in part] == known.encode_ordinary(text), repr(text)


def test_decoding_by_single_bytes_equals_python(vocabulary):
    codec = byte_bpe.ByteBpe(vocabulary)
    rng = random.Random(2)
    for _ in range(3000):  # deliberately broken UTF-8
        data = bytes(rng.choice([rng.randrange(256), 0xE0, 0xED, 0xF0, 0xF4, 0x80, 0x9F, 0xA0, 0x41]) for _ in range(rng.randint(0, 7)))
        ids = [[codec.transducer.ranks[data[i:i + 1]]] for i in range(len(data))]
        assert "".join(codec.decode(ids)) == data.decode("utf-8", "replace")


def _one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    same = len(os.path.commonprefix([a, b]))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


@pytest.mark.parametrize("size", [16_384, 2])  # the second cuts the lists into many ranges
def test_spelling_variants_equal_those_of_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(spelling, "WORDS_IN_RANGE", size)
    monkeypatch.setattr(spelling, "SAMPLED", min(size, 512))
    rng = random.Random(3)
    words = ["".join(rng.choices("abÉé", k=rng.randint(4, 7))) for _ in range(300)] + ["x" * 3000, "x" * 3001]
    texts = [None, "", "123 4", *(" ".join(rng.choices(words, k=40)) + ", " for _ in range(60)), f"{'x' * 3000} " * 3, f"{'x' * 3001}-" * 7,
              "color " * 20 + "Colour " * 8 + "colouur " * 3]
    low = str.maketrans(spelling.UPPER, spelling.LOWER)
    counts = Counter(w.translate(low) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in counts if abs(len(x) - len(w)) < 2 and _one_edit(w, x)] for w in counts}
    best = {w: min(x, key=lambda v: (-counts[v], v)) for w, x in near.items() if x}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(_docs(spark, texts)).collect()}
    assert found == {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert found["colouur"][:2] == ("colour", "color")


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes: list[str], arity: int) -> list[list[str]]:
    found = [nodes]
    while len(nodes) > 1:
        nodes = [_digest(*nodes[i:i + arity]) for i in range(0, len(nodes), arity)]
        found.append(nodes)
    return found


@pytest.mark.parametrize("arity", [2, 3])
def test_manifest_roots_and_proofs(spark, arity):
    rng = random.Random(4)
    rows = [(i, rng.choice([None, "", "de", "e", "Én"]), rng.choice([None, "", "ä", "text"]), i % 5 == 0) for i in range(150)]
    rows += [(200, "one", "alone", True)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, changed boolean").selectExpr(
        "*", "if(changed, concat(text, '!'), text) AS arrived", "1 AS at", "'x' AS hash", "'y' AS grp")
    # Blocks of two levels, so that small groups have several.
    checked = manifest.check_rows(docs, ["doc_id", "text"], arity=arity, received={"text": "arrived"}, block_levels=2)
    found = {r.doc_id: r for r in checked.collect()}

    def leaf(i, text):
        return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)))

    groups = {g: [r for r in rows if r[1] == g] for g in sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))}
    trees = {g: _levels([leaf(r[0], r[2]) for r in members], arity) for g, members in groups.items()}
    top = _levels([t[-1][0] for t in trees.values()], arity)
    for place, (group, members) in enumerate(groups.items()):
        for at, (i, _, text, changed) in enumerate(members):
            node, proof = leaf(i, text if text is None or not changed else f"{text}!"), []
            for levels, index in ((trees[group], at), (top, place)):
                for nodes in levels[:-1]:
                    first = index - index % arity
                    left, right = nodes[first:index], nodes[index + 1:first + arity]
                    node, proof, index = _digest(*left, node, *right), proof + left + right, index // arity
            row = found[i]
            assert (row.leaf, row.subroot, row.root) == (trees[group][0][at], trees[group][-1][0], top[-1][0])
            assert (row.proof, row.folded_root, row.verified) == (proof, node, node == top[-1][0])
            assert row.verified == (not changed or text is None)
    assert len(found) == len(rows)


def test_empty_tables_repeated_rows_and_null_ids(spark, vocabulary):
    none = _docs(spark, ["x"]).where("doc_id < 0")
    assert byte_bpe.encode_documents(none, vocabulary).count() == 0
    assert spelling.spelling_variants(none).count() == 0
    assert manifest.check_rows(none, ["doc_id", "text"]).count() == 0
    odd = spark.createDataFrame([(None, "apple apple", None)] * 2 + [(1, "apple", "en")], "doc_id long, text string, lang string")
    assert [r.n_tokens for r in byte_bpe.encode_documents(odd, vocabulary).collect()] == [2, 2, 1]
    assert [tuple(r) for r in spelling.spelling_variants(odd).collect()] == [("apple", None, "apple", 5, 0, None)]
    checked = manifest.check_rows(odd, ["doc_id", "text"]).collect()
    assert len(checked) == 3 and all(r.verified for r in checked)
