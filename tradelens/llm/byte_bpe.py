"""Byte-level BPE by a transducer that is made deterministic while it runs.

A vocabulary gives each byte string a rank, and encoding joins the neighbours whose union has
the lowest rank until none can be joined.  The result is the only sequence of tokens in which
every two neighbours would stay apart on their own.  The merges thus compile into a transducer
whose arcs spell tokens and whose states know the last one.  Read byte by byte it is ambiguous:
the token under way may end here or go on.  A deterministic state therefore holds all readings
that are still open, and emits the tokens that they share.  No reading stays open for longer
than the longest token, so the lookahead is bounded.

Decoding works token by token and keeps the bytes of an unfinished character for the next one.
"""

from __future__ import annotations

import hashlib
import re
import sys
from array import array
from base64 import b64decode
from collections.abc import Callable, Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.kept import kept

# How text is split before merging: contractions, letters, numbers, other signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Letters and numbers that Unicode has added since version 16, which this vocabulary's split follows.
NEWER = (
    r"՘֋֌࢏౜೜₏₝-₟꟎꟏꟒꟔꟝꟢꟱꭬꭭"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    r"\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    r"\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    r"\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    r"\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    r"\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    r"\U0003d000-\U0003fc3f")

BLOCK = 1 << 18  # characters split at a time
LONGEST_REMEMBERED = 40  # characters of a piece that is remembered with its tokens
PIECES_REMEMBERED = 400_000
STATES_REMEMBERED = 200_000
ROWS_AT_ONCE = 200
_CUT = regex.compile(r"\S(?=\s)")
_NEVER = 1 << 60



def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """The ranks in a vocabulary file: on each line a token in base64 and its rank."""
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


class Splitter:
    """Cuts text into the pieces that are encoded on their own."""

    def __init__(self) -> None:
        self.newer = re.compile(f"[{NEWER}]")
        self.ascii = re.compile(SPLIT.replace(r"\p{L}", "A-Za-z").replace(r"\p{N}", "0-9"), re.ASCII)
        self.usual = regex.compile(SPLIT)
        # Newer letters and numbers count as other signs.
        self.careful = regex.compile(re.sub(r"\\p{.}", lambda kind: f"[{kind[0]}--[{NEWER}]]", SPLIT), regex.V1)

    def pieces(self, text: str) -> Iterator[list[str]]:
        """The pieces of a text, some at a time.  A cut between any sign and white space after it
        never divides a piece."""
        start = 0
        while start < len(text):
            cut = _CUT.search(text, start + BLOCK)
            end = cut.end() if cut else len(text)
            part = text[start:end]
            split = self.ascii if part.isascii() else self.careful if self.newer.search(part) else self.usual
            yield split.findall(part)
            start = end


class TokenTransducer:
    """Bytes in, token ids out.  States are made when a text first needs them.

    A state stands for the readings that are open after some bytes: for each, the last token (-1 at the
    start), the bytes since it, and its tokens that are not emitted yet.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # Every start of a token, as twice its rank (-1 if it has none), plus one if longer tokens start so.
        self.starts = {token: 2 * rank for token, rank in ranks.items()}
        for part in {token[:i] for token in ranks for i in range(1, len(token))}:
            self.starts[part] = self.starts.get(part, -2) + 1
        self.halves: dict[int, tuple[int, int] | None] = {}
        self._forget()

    def _forget(self) -> None:
        self.readings = [((-1, b"", ()),)]
        self.numbers = {self.readings[0]: 0}
        self.arcs: dict[int, tuple[int, tuple[int, ...]]] = {}  # by state and byte: the next state, and tokens
        self.apart: dict[tuple[int, int], bool] = {}

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a byte."""
        if token not in self.halves:
            text = self.tokens[token]
            parts = [text[i:i + 1] for i in range(len(text))]
            while len(parts) > 2:
                unions = [self.ranks.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
                at = unions.index(min(unions))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves these neighbours as they are.

        Merges are undone from the last to the first.  At each point, the parts that touch
        would have joined if their union ranks before the merges that took them away; of equal
        ranks, the place further left goes first.
        """
        left_taken = right_taken = _NEVER
        while True:
            union = self.ranks.get(self.tokens[left] + self.tokens[right], _NEVER)
            if union < left_taken and union <= right_taken and union != _NEVER:
                return False
            in_left, in_right = self._halves(left), self._halves(right)
            if in_left and (not in_right or left > right):
                left_taken, left = left, in_left[1]
            elif in_right:
                right_taken, right = right, in_right[0]
            else:
                return True

    def _may_follow(self, last: int, token: int) -> bool:
        pair = (last, token)
        known = self.apart.get(pair)
        if known is None:
            known = self.apart[pair] = last < 0 or self._stay_apart(last, token)
        return known

    def _arc(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The state after one more byte, and the tokens that are certain by then."""
        found, added = [], bytes((byte,))
        for last, part, waiting in self.readings[state]:
            part += added
            start = self.starts.get(part)
            if start is None:
                continue
            if start >= 0 and self._may_follow(last, start >> 1):
                found.append((start >> 1, b"", (*waiting, start >> 1)))
            if start & 1:
                found.append((last, part, waiting))
        open_tokens = [waiting for _, _, waiting in found]
        sure = tuple(commonprefix(open_tokens))
        if sure:
            found = [(last, part, waiting[len(sure):]) for last, part, waiting in found]
        readings = tuple(found)
        number = self.numbers.setdefault(readings, len(self.readings))
        if number == len(self.readings):
            self.readings.append(readings)
        arc = self.arcs[state << 8 | byte] = (number, sure)
        return arc

    def encode(self, piece: bytes) -> array:
        """The tokens of one piece of the split text."""
        if piece in self.ranks:
            return array("I", (self.ranks[piece],))
        if len(self.readings) > STATES_REMEMBERED:
            self._forget()
        state, found, arcs = 0, [], self.arcs
        for byte in piece:
            state, sure = arcs.get(state << 8 | byte) or self._arc(state, byte)
            if sure:
                found += sure
        found += next(waiting for _, part, waiting in self.readings[state] if not part)
        return array("I", found)


class TextDecoder:
    """Token ids in, text out, however the ids are cut into calls.

    The state is the unfinished character: its bytes so far, and the range its next byte must be in.
    Bytes that can't belong to any character come out as U+FFFD.
    """

    def __init__(self, tokens: dict[int, bytes]) -> None:
        self.tokens = tokens
        self.whole: dict[int, str] = {}  # tokens of complete characters, as text
        for token, label in tokens.items():
            try:
                self.whole[token] = label.decode()
            except UnicodeDecodeError:
                pass
        self.part = b""
        self.missing, self.low, self.high = 0, 0x80, 0xBF

    def _read(self, byte: int) -> str:
        if self.missing:
            if self.low <= byte <= self.high:
                self.part += bytes((byte,))
                self.missing, self.low, self.high = self.missing - 1, 0x80, 0xBF
                return "" if self.missing else self._take().decode()
            return self.finish() + self._read(byte)
        if byte < 0x80:
            return chr(byte)
        if not 0xC2 <= byte <= 0xF4:
            return "�"
        self.part, self.missing = bytes((byte,)), 1 + (byte >= 0xE0) + (byte >= 0xF0)
        # No overlong forms, no surrogates, nothing above U+10FFFF.
        self.low = {0xE0: 0xA0, 0xF0: 0x90}.get(byte, 0x80)
        self.high = {0xED: 0x9F, 0xF4: 0x8F}.get(byte, 0xBF)
        return ""

    def _take(self) -> bytes:
        part, self.part = self.part, b""
        self.missing, self.low, self.high = 0, 0x80, 0xBF
        return part

    def feed(self, ids: Iterable[int]) -> str:
        """The characters that these tokens complete."""
        if not self.missing:
            try:
                return "".join(map(self.whole.__getitem__, ids))
            except KeyError:  # some token holds part of a character
                pass
        out = []
        for token in ids:
            text = None if self.missing else self.whole.get(token)
            out.append("".join(map(self._read, self.tokens[token])) if text is None else text)
        return "".join(out)

    def finish(self) -> str:
        """What an unfinished character at the end stands for."""
        return "�" if self._take() else ""


class ByteBpe:
    """Encodes and decodes whole texts, and remembers the tokens of short pieces."""

    def __init__(self, vocabulary: bytes) -> None:
        self.splitter = Splitter()
        self.transducer = TokenTransducer(read_ranks(vocabulary))
        self.decoder = TextDecoder(self.transducer.tokens)
        self.known: dict[str, bytes] = {}

    def _learn(self, piece: str) -> bytes:
        ids = self.transducer.encode(piece.encode()).tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self.known) >= PIECES_REMEMBERED:
                self.known.clear()
            self.known[piece] = ids
        return ids

    def encode(self, text: str) -> Iterator[array]:
        """The token ids of a text, some at a time."""
        known = self.known
        for pieces in self.splitter.pieces(text):
            ids = array("I")
            ids.frombytes(b"".join([known.get(piece) or self._learn(piece) for piece in pieces]))
            yield ids

    def decode(self, parts: Iterable[Iterable[int]]) -> Iterator[str]:
        """The text of token ids that arrive some at a time."""
        for ids in parts:
            yield self.decoder.feed(ids)
        yield self.decoder.finish()


def _tokens(codec: ByteBpe, text: str) -> tuple[int, list[int], str]:
    ids = [i for part in codec.encode(text) for i in part]
    return len(ids), ids, "".join(codec.decode([ids]))


def _digests(codec: ByteBpe, text: str) -> tuple[int, str, str]:
    count, of_ids, of_text = 0, hashlib.sha256(), hashlib.sha256()

    def passed() -> Iterator[array]:
        nonlocal count
        for ids in codec.encode(text):
            count += len(ids)
            of_ids.update(ids if sys.byteorder == "little" else np.array(ids, "<u4"))
            yield ids

    for part in codec.decode(passed()):
        of_text.update(part.encode())
    return count, of_ids.hexdigest(), of_text.hexdigest()


def _run(docs: DataFrame, vocabulary: bytes, id_col: str, text_col: str, one: Callable, columns: dict[str, tuple[str, pa.DataType]]) -> DataFrame:
    """Apply ``one`` to every text; ``columns`` gives the type of each value for Spark and for Arrow."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = kept(ByteBpe, vocabulary)  # with the words it has learnt
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                found = [one(codec, text.as_py() or "") for text in part.column("text")]
                values = [pa.array(v, t) for v, (_, t) in zip(zip(*found), columns.values())]
                yield pa.record_batch([part.column("id"), *values], names=["id", *columns])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = ", ".join(["id long", *(f"{name} {kind}" for name, (kind, _) in columns.items())])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def encode_documents(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    ``vocabulary`` is the content of a file of ranks.  Returns one row per input row: the id,
    ``n_tokens``, ``tokens`` and ``decoded``, which is the text itself.  A null text has no tokens
    and decodes to an empty one.  Rows that repeat stay, as do rows with a null id.  Other columns are ignored.
    """
    return _run(docs, vocabulary, id_col, text_col, _tokens, {
        "n_tokens": ("long", pa.int64()), "tokens": ("array<int>", pa.list_(pa.int32())), "decoded": ("string", pa.string())})


def encode_digests(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Like ``encode_documents``, with SHA-256 digests of the token ids (little-endian, 32 bits each) and of
    the decoded text in UTF-8, so that results can be compared cheaply.  Holds one block of a text's tokens at a time."""
    return _run(docs, vocabulary, id_col, text_col, _digests, {
        "n_tokens": ("long", pa.int64()), "ids_sha256": ("string", pa.string()), "decoded_sha256": ("string", pa.string())})
