"""Byte-pair encoding by a deterministic automaton over tokens.

The automaton reads tokens and accepts exactly the sequences that merging would give.
It starts with one state in which any character may follow any other.  Then the merges
are applied one after another, each as a small gadget: the merge of ``u`` and ``v``
removes ``v`` from what may follow ``u``, and adds the new token wherever ``u`` may
stand; what may follow it is what may follow ``v`` at that time.

A word's text has one accepted reading, and so has each of its beginnings.  Encoding
follows the table along the longest arcs, and steps back where it ends; a place that led
nowhere is never tried again.  Decoding joins the labels of the arcs that were taken.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.byte_bpe import NEWER
from tradelens.llm.kept import kept

WORDS_REMEMBERED = 250_000
ROWS_AT_ONCE = 200
_NEVER = 1 << 60
# White space as the vocabulary's normaliser knows it.
_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# Python's str.split() also splits at these, which are ordinary characters here.
_ODD_SPACE = regex.compile("[\x1c-\x1f]")
# Capitals that Unicode added in versions 16 and 17, with their small letters: Python may not know them yet.
_NEW_CAPITALS = {
    0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B,
    **{c: c + 0x20 for c in range(0x10D50, 0x10D66)},
    **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)},
}
_NEW_CAPITAL = re.compile(f"[{''.join(map(chr, _NEW_CAPITALS))}]")
_NEWER = re.compile(f"[{NEWER}]")


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary: itself if it is
    one, otherwise the next of those from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


@dataclass
class TokenAutomaton:
    """Transitions between tokens, and the labels on their arcs."""

    labels: list[str]
    numbers: dict[str, int]
    left: list[int] = field(default_factory=list)  # parts of each merged token, -1 for characters
    right: list[int] = field(default_factory=list)
    made: list[int] = field(default_factory=list)  # the merge that made it
    removed: list[dict[int, int]] = field(default_factory=list)  # by token: what may not follow, since which merge
    arcs: dict[tuple[int, int], bool] = field(default_factory=dict)  # the table, filled as it is used

    @classmethod
    def compile(cls, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> TokenAutomaton:
        size = max(vocabulary.values()) + 1
        labels = [""] * size
        for label, number in vocabulary.items():
            labels[number] = label
        made = cls(labels, vocabulary, [-1] * size, [-1] * size, [-1] * size, [{} for _ in range(size)])
        for step, (u, v) in enumerate(merges):
            made._add_gadget(step, vocabulary[u], vocabulary[v], vocabulary[u + v])
        return made

    def _add_gadget(self, step: int, u: int, v: int, merged: int) -> None:
        self.removed[u][v] = step
        self.left[merged], self.right[merged], self.made[merged] = u, v, step

    def follows(self, last: int, token: int) -> bool:
        """Whether ``token`` has an arc from the state that ``last`` leads to."""
        key = (last, token)
        known = self.arcs.get(key)
        if known is None:
            known = self.arcs[key] = self._follows(last, token)
        return known

    def _follows(self, last: int, token: int) -> bool:
        # A merged token's state is that of its right part when it was made, and so on;
        # its arcs were added where its left part still had one at that time.
        until = _NEVER
        while last >= 0:
            removed = self.removed[last]
            part, needed = token, _NEVER
            while part >= 0 and removed:
                since = removed.get(part, _NEVER)
                if since < until and since <= needed:
                    return False
                needed, part = self.made[part], self.left[part]
            until, last = self.made[last], self.right[last]
        return True


class BpeEncoder:
    """Encodes text as a tokenizer file with word ends ("</w>") says."""

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        model = parsed["model"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.end = model["end_of_word_suffix"] or ""
        self.automaton = TokenAutomaton.compile(model["vocab"], merges)
        # Every start of a token, with the token's number if it is one.
        self.starts = dict.fromkeys((label[:i] for label in model["vocab"] for i in range(1, len(label) + 1)), -1) | model["vocab"]
        self.characters = _byte_characters()
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.labels = dict(enumerate(self.automaton.labels)) | {i: s for s, i in self.special.items()}
        self.between = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        pattern = next(p["pattern"]["Regex"] for p in parsed["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern)
        # Letters and numbers newer than the vocabulary's character tables count as other signs.
        self.careful = regex.compile(re.sub(r"\\p{.}", lambda kind: f"[{kind[0]}--[{NEWER}]]", pattern), regex.V1)
        # Token ids and labels by piece, as text: Python's collector need not track it.
        self.ids: dict[str, str] = {}
        self.known_labels: dict[str, str] = {}

    def encode_word(self, word: str) -> list[int]:
        """The tokens of one word that the split pattern gave."""
        text = "".join(map(self.characters.__getitem__, word.encode()))
        n, follows = len(text), self.automaton.follows
        path, places, failed = [(-1, self._arcs(text, 0))], [0], set()
        while True:
            last, arcs = path[-1]
            while arcs:
                end, token = arcs.pop()
                if end not in failed and (last < 0 or follows(last, token)):
                    if end == n:
                        return [t for t, _ in path[1:]] + [token]
                    path.append((token, self._arcs(text, end)))
                    places.append(end)
                    break
            else:
                path.pop()
                failed.add(places.pop())

    def _arcs(self, text: str, start: int) -> list[tuple[int, int]]:
        """The tokens that continue a word at a place, with their ends, longest last."""
        starts, n, found = self.starts, len(text), []
        for end in range(start + 1, n):
            token = starts.get(text[start:end])
            if token is None:
                return found
            if token >= 0:
                found.append((end, token))
        token = starts.get(text[start:] + self.end, -1)
        if token >= 0:
            found.append((n, token))
        return found

    def _learn(self, piece: str) -> str:
        """Encode a piece without white space, and remember it for its next use."""
        if len(self.ids) >= WORDS_REMEMBERED:
            self.ids.clear()
            self.known_labels.clear()
            self.automaton.arcs.clear()
        words = (self.words if piece.isascii() or not _NEWER.search(piece) else self.careful).findall(piece)
        if words == [piece]:
            tokens = self.encode_word(piece)
            found, labels = " ".join(map(str, tokens)), self.decode(tokens)
        else:  # mostly a word known already, with a comma or stop
            parts = [(self.ids.get(w) or self._learn(w), self.known_labels[w]) for w in words]
            found, labels = (" ".join(part) for part in zip(*parts))
        self.ids[piece], self.known_labels[piece] = found, labels
        return found

    def encode_text(self, text: str | None) -> tuple[str, str]:
        """A text's token ids and their labels, each with one space between.  Special tokens
        written out in the text count as such."""
        ids: list[str] = []
        labels: list[str] = []
        text, start = text or "", 0
        for special in [*self.between.finditer(text), None]:
            part = unicodedata.normalize("NFC", text[start:special.start() if special else len(text)])
            # Letters change case one by one: no final sigma.
            if not part.isascii():
                part = part.replace("Σ", "σ")
                if _NEW_CAPITAL.search(part):
                    part = part.translate(_NEW_CAPITALS)
            part = part.lower()
            for piece in _SPACE.split(part) if _ODD_SPACE.search(part) else part.split():
                if piece:
                    ids.append(self.ids.get(piece) or self._learn(piece))
                    labels.append(self.known_labels[piece])
            if special:
                ids.append(str(self.special[special[0]]))
                labels.append(special[0])
                start = special.end()
        return " ".join(ids), " ".join(labels)

    def encode(self, text: str | None) -> list[int]:
        """The token ids of a text."""
        return list(map(int, self.encode_text(text)[0].split()))

    def decode(self, ids: list[int]) -> str:
        """The labels of the tokens, as the vocabulary writes them, with spaces between."""
        return " ".join([self.labels[i] for i in ids])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer rows at a time: tokens take several times the room of their text."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _encoded(definition: str, texts: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(BpeEncoder, definition)  # with the words it has learnt
        for batch in _slices(batches):
            sizes, ids, decoded = [], [], []
            for text in batch.column("text"):
                numbers, labels = encoder.encode_text(text.as_py())
                sizes.append(numbers.count(" ") + 1 if numbers else 0)
                if texts:
                    ids.append(np.array(numbers.split(), dtype=np.int32))
                    decoded.append(labels)
                else:
                    ids.append(hashlib.sha256(numbers.encode()).hexdigest())
                    decoded.append(hashlib.sha256(labels.encode()).hexdigest())
            names = ("tokens", "decoded") if texts else ("ids_sha256", "decoded_sha256")
            yield pa.record_batch({"id": batch.column("id"), "n_tokens": pa.array(sizes, pa.int64()),
                                   names[0]: pa.array(ids, pa.list_(pa.int32()) if texts else pa.string()),
                                   names[1]: pa.array(decoded, pa.string())})
    return run


def encode_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    ``definition`` is the content of a tokenizer file (JSON).  Returns one row per input row:
    the id, ``n_tokens``, ``tokens`` and ``decoded``.  A null text has no tokens.  Other columns
    are ignored.
    """
    return _run(docs, id_col, text_col, _encoded(definition, True), "n_tokens long, tokens array<int>, decoded string")


def encode_digests(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Like ``encode_documents``, with SHA-256 digests in place of the token ids (decimal,
    one space between) and the decoded text, so that results can be compared cheaply."""
    return _run(docs, id_col, text_col, _encoded(definition, False), "n_tokens long, ids_sha256 string, decoded_sha256 string")


def _run(docs: DataFrame, id_col: str, text_col: str, function, columns: str) -> DataFrame:
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(function, f"id long, {columns}").withColumnRenamed("id", id_col)
