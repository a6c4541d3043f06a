"""Removal of passages that an earlier document already holds.

Works like a suffix array of the whole corpus that keeps only the suffixes needed.
Every string of ``length`` bytes has a leading token: of the short byte strings inside
it, the one with the least hash.  Equal strings have equal leading tokens.  Neighbouring
strings mostly share theirs and form a block, so a corpus has far fewer blocks than
suffixes.

1. The documents are scanned once for their blocks, and blocks meet by token.  Only those
   whose token stands in two documents matter.
2. Blocks are compared as wholes.  Inside a longer repeated passage they are equal, and the
   smallest document id of each decides.
3. Where one token has different blocks, the strings inside them are sorted and compared,
   one block of each kind.  Their bytes come from the documents by id.  A token with too many
   kinds for one task has its strings compared where they are; those left over are dealt out
   by their hash, many in a row, and compared again.
4. Where a smaller id holds a string, its bytes are cut.

So every step is a scan or a shuffle of the input, however much of it is repeated.  Exact
copies are recognised by their digest; only the first of them takes part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.members import bit_of, bitmap_of, chosen
from tradelens.llm.settings import STORED_STEPS, session_settings
from tradelens.llm.texts import range_hashes, span_hashes
from tradelens.session import new_run_dir

TOKEN_BYTES = 18
ROWS_AT_ONCE = 500  # texts that one task cuts before it hands them on
KINDS_PER_TASK = 500  # blocks of one token up to which one task compares their strings
STRINGS_AT_ONCE = 500_000  # strings of such tokens that are compared where they are
_BLOCK = 1 << 18  # bytes of text searched at a time
_TAG = 1 << 20
_BLOCK_COLUMNS = ("token", "block", "id", "place", "strings")
_BLOCK_SCHEMA = ", ".join(f"{name} long" for name in _BLOCK_COLUMNS)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _leading_tokens(text: bytes, length: int, token: int) -> np.ndarray:
    """The leading token of each string of ``length`` bytes, by start."""
    least = range_hashes(text, token)
    span, wide = 1, length - token + 1
    while span * 2 <= wide:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[:len(least) - (wide - span)], least[wide - span:]) if wide > span else least


def _runs(texts: pa.Array, length: int, token: int) -> Iterator[tuple]:
    """Runs of strings with the same leading token, for about a block of text at a time: the
    joined text, and for each run its row, its start in the joined text and in its own text,
    its number of strings and its token."""
    parts: list[tuple[int, int, bytes]] = []
    size = 0
    for row, text in enumerate(texts):
        data = (text.as_py() or "").encode()
        for start in range(0, len(data) - length + 1, _BLOCK):
            parts.append((row, start, data[start:start + _BLOCK + length - 1]))
            size += len(parts[-1][2])
            if size >= _BLOCK:
                yield _runs_of(parts, length, token)
                parts, size = [], 0
    if parts:
        yield _runs_of(parts, length, token)


def _runs_of(parts: list[tuple[int, int, bytes]], length: int, token: int) -> tuple:
    joined = b"".join(data for _, _, data in parts)
    sizes = np.array([len(data) for _, _, data in parts])
    ends = np.cumsum(sizes)
    # Strings must not cross from one text to the next.
    counts = sizes - (length - 1)
    at = np.arange(counts.sum()) + np.repeat(ends - sizes - (np.cumsum(counts) - counts), counts)
    leading = _leading_tokens(joined, length, token)[at]
    first = np.flatnonzero(np.concatenate([[True], (leading[1:] != leading[:-1]) | (np.diff(at) != 1)]))
    starts = at[first]
    part = np.searchsorted(ends, starts, side="right")
    rows, offsets = (np.array([p[i] for p in parts])[part] for i in (0, 1))
    return joined, rows, starts, starts - (ends - sizes)[part] + offsets, np.diff(np.concatenate([first, [len(at)]])), leading[first]


def _tag(content: np.ndarray) -> np.ndarray:
    """A few bits of a text's hash: they tell apart texts with the same id."""
    return content & (_TAG - 1)


def _blocks(length: int, token: int):
    """The blocks of each text: token, hash, id, place (start and tag) and number of strings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tags, own = _tag(batch.column("content").to_numpy()), batch.column("id").to_numpy()
            for text, rows, starts, places, counts, leading in _runs(batch.column("text"), length, token):
                hashes = span_hashes(text, starts, starts + counts + (length - 1))
                yield pa.record_batch(dict(zip(_BLOCK_COLUMNS, (
                    leading.view(np.int64), hashes.view(np.int64), own[rows], places * _TAG + tags[rows], counts))))
    return run


def _with_bytes(length: int):
    """The wanted blocks of each text with their bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            wanted = batch.column("wanted")
            blocks = wanted.flatten()
            token, place, strings, crowded = (blocks.field(name) for name in ("token", "place", "strings", "crowded"))
            rows = np.repeat(np.arange(batch.num_rows), wanted.value_lengths().to_numpy())
            # Rows with the same id share their list; the tag says whose block it is.
            own = np.flatnonzero(place.to_numpy() % _TAG == _tag(batch.column("content").to_numpy())[rows])
            starts = place.to_numpy()[own] // _TAG
            ends = starts + strings.to_numpy()[own] + (length - 1)
            data, last, text = [], -1, b""
            for row, start, end in zip(rows[own].tolist(), starts.tolist(), ends.tolist()):
                if row != last:
                    last, text = row, pa.decompress(batch.column("packed")[row].as_py(), batch.column("n_bytes")[row].as_py(), "zstd", asbytes=True)
                data.append(text[start:end])
            yield pa.record_batch({"token": token.take(pa.array(own)), "id": batch.column("id").take(pa.array(rows[own])), "place": place.take(pa.array(own)),
                                   "strings": strings.take(pa.array(own)), "bytes": pa.array(data, pa.binary()), "crowded": crowded.take(pa.array(own))})
    return run


def _strings(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, id and place of each string in a batch of blocks with their bytes."""
    counts = batch.column("strings").to_numpy()
    if not len(counts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = b"".join(batch.column("bytes").to_pylist())
    first = np.repeat(np.cumsum(counts + (length - 1)) - counts - (length - 1), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return (range_hashes(text, length)[first + within], np.repeat(batch.column("id").to_numpy(), counts),
            np.repeat(batch.column("place").to_numpy(), counts) + within * _TAG)


def _whole_groups(batches: Iterator[pa.RecordBatch], by: str) -> Iterator[list[pa.RecordBatch]]:
    """Small groups of batches that hold all rows of their values in ``by``, from rows sorted by it."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(by).to_numpy()
        last = int(np.searchsorted(values, values[-1])) if len(values) else 0
        if last:
            yield [*rest, batch.slice(0, last)]
            rest = []
        rest.append(batch.slice(last))
    if rest:
        yield rest


def _judge(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, id and place of the given strings, sorted, and whether a smaller id among them has the string."""
    strings, ids, places = (np.concatenate(values) for values in zip(*parts))
    order = np.lexsort((ids, strings))
    strings, ids, places = strings[order], ids[order], places[order]
    new = np.concatenate([[True], strings[1:] != strings[:-1]])[:len(strings)]
    return strings, ids, places, ids > ids[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(ids) else np.zeros(0, bool)


def _joined(ids: np.ndarray, places: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings."""
    order = np.lexsort((places, ids))
    ids, places = ids[order], places[order]
    starts = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (np.diff(places) != _TAG)])[:len(ids)])
    return {"id": ids[starts], "place": places[starts], "strings": np.diff(np.concatenate([starts, [len(ids)]]))}


def _compare(by: str, read: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]):
    """Sort the strings of a few groups at a time, and return runs of those that a smaller id has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_groups(batches, by):
            _, ids, places, repeated = _judge([read(batch) for batch in group])
            yield pa.record_batch(_joined(ids[repeated], places[repeated]))
    return run


def _deal_out(length: int, shares: int):
    """Compare the strings of many blocks at a time.  Returns runs of those that a smaller id
    has, and the others by share of the hashes: equal strings have the same ``share``, and all
    strings of one share stand in one ``pack``."""
    def dealt(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        strings, ids, places, repeated = _judge(parts)
        runs = _joined(ids[repeated], places[repeated])
        none = len(runs["id"])
        yield pa.record_batch(runs | {"share": pa.nulls(none, pa.int64()), "pack": pa.nulls(none, pa.binary())})
        left = np.stack([strings.view(np.int64), ids, places])[:, ~repeated]
        share = (left[0].view(np.uint64) % np.uint64(shares)).astype(np.int64)
        order = np.argsort(share, kind="stable")
        own, starts = np.unique(share[order], return_index=True)
        packs = [left[:, rows].tobytes() for rows in np.split(order, starts[1:])] if len(own) else []
        yield pa.record_batch({name: pa.nulls(len(own), pa.int64()) for name in runs} | {"share": own, "pack": pa.array(packs, pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            parts.append(_strings(batch, length))
            size += len(parts[-1][0])
            if size >= STRINGS_AT_ONCE:
                yield from dealt(parts)
                parts, size = [], 0
        if parts:
            yield from dealt(parts)
    return run


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, id and place of each string in a batch of packs."""
    packs = [np.frombuffer(pack.as_buffer(), np.int64).reshape(3, -1) for pack in batch.column("pack")]
    strings, ids, places = np.concatenate([np.zeros((3, 0), np.int64), *packs], 1)
    return strings, ids, places


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts well before they are shuffled."""
    for batch in _slices(batches):
        packed = [pa.compress(text.as_py().encode(), "zstd", asbytes=True) for text in batch.column("text")]
        yield pa.record_batch({"id": batch.column("id"), "content": batch.column("content"), "n_bytes": batch.column("n_bytes"),
                               "packed": pa.array(packed, pa.binary())})


def _cut(length: int):
    """Cut the given runs of strings out of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            kept, removed = [], []
            tags = _tag(batch.column("content").to_numpy())
            for text, size, places, copy, tag in zip(batch.column("packed"), batch.column("n_bytes").to_pylist(), batch.column("places"),
                                                     batch.column("copy").to_pylist(), tags):
                data = pa.decompress(text.as_py(), size, "zstd", asbytes=True)
                runs = [(r["place"] // _TAG, r["place"] // _TAG + r["strings"] + length - 1) for r in places.as_py() or []
                        if r["place"] % _TAG == tag]
                spans: list[tuple[int, int]] = []
                for start, end in [(0, len(data))] if copy and len(data) >= length else sorted(runs):
                    if spans and start <= spans[-1][1]:
                        spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
                    else:
                        spans.append((start, end))
                edges = [0, *(e for span in spans for e in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in spans])
            yield pa.record_batch({"id": batch.column("id"), "n_bytes": batch.column("n_bytes"), "kept": pa.array(kept, pa.binary()),
                                   "removed": pa.array(removed, _SPANS)})
    return run


def remove_repeated_text(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text",
                         token_bytes: int = TOKEN_BYTES) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts in a document
    with a smaller id.  Strings are judged on the given texts, and never cross documents.

    Returns one row per input row: the id, ``n_bytes``, ``kept`` (the remaining UTF-8 bytes;
    a cut may fall inside a character) and ``removed`` (maximal runs as start and end).

    A null text is empty.  Rows with a null id keep their whole text and are nobody's
    source.  Rows that repeat an id are not smaller than each other.  Other columns are
    ignored.  Strings are compared by 64-bit hashes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("content"))
    named = rows.where(F.col("id").isNotNull())

    with session_settings(docs.sparkSession, STORED_STEPS):
        # Of exact copies, all but the smallest id lose everything.
        digest = named.select("id", F.sha2("text", 256).alias("digest")).checkpoint()
        first = digest.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).checkpoint()
        copies = digest.join(first.where("first_id < last_id"), "digest").where("id > first_id").select("id", F.lit(True).alias("copy")).distinct()
        firsts = chosen(named.withColumn("bit", bit_of("id")), "bit", bitmap_of(first.select(bit_of("first_id"))), True)

        starts = _repeated_places(firsts, length, token_bytes).groupBy("id").agg(
            F.collect_list(F.struct("place", "strings")).alias("places")).checkpoint()
        changed = starts.join(copies, "id", "full").checkpoint()
        bitmap = bitmap_of(changed.select(bit_of("id")))

    marked = rows.withColumn("bit", bit_of("id"))
    cut = _packed(chosen(marked, "bit", bitmap, True)).join(changed, "id", "left").mapInArrow(
        _cut(length), "id long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>")
    whole = chosen(marked, "bit", bitmap, False).select(
        "id", F.octet_length("text").cast("long").alias("n_bytes"), F.encode("text", "UTF-8").alias("kept"),
        F.expr("CAST(array() AS array<struct<start:bigint,end:bigint>>)").alias("removed"))
    return cut.union(whole).withColumnRenamed("id", id_col)


def _packed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("n_bytes", F.octet_length("text").cast("long")).mapInArrow(_pack, "id long, content long, n_bytes long, packed binary")


def _stored(found: DataFrame, path: str) -> DataFrame:
    """Write a table that several steps read, so that the documents are scanned once for it."""
    found.write.parquet(path)
    return found.sparkSession.read.parquet(path)


def _repeated_places(named: DataFrame, length: int, token_bytes: int) -> DataFrame:
    """Runs of strings that a smaller id holds, too: id, place and number of strings."""
    out = new_run_dir(named.sparkSession, "repeated_text")
    same_token, same_block = Window.partitionBy("token"), Window.partitionBy("token", "block")
    met = named.mapInArrow(_blocks(length, token_bytes), _BLOCK_SCHEMA).select(
        "*", (F.min("id").over(same_token) < F.max("id").over(same_token)).alias("shared"),
        (F.min("block").over(same_token) < F.max("block").over(same_token)).alias("mixed"),
        (F.count("*").over(same_token) > KINDS_PER_TASK).alias("crowded")).where("shared")
    blocks = _stored(met.select("token", "id", "place", "strings", "mixed", "crowded", (F.col("id") > F.min("id").over(same_block)).alias("repeated"))
                     .where("repeated OR mixed"), f"{out}/blocks")
    whole = blocks.where("repeated").select("id", "place", "strings")

    wanted = blocks.where("NOT repeated").groupBy("id").agg(F.collect_list(F.struct("token", "place", "strings", "crowded")).alias("wanted"))
    different = _stored(_packed(named).join(wanted, "id").mapInArrow(
        _with_bytes(length), "token long, id long, place long, strings long, bytes binary, crowded boolean"), f"{out}/different")
    # Blocks of one token are compared in one task, unless there are too many of them.
    runs = "id long, place long, strings long"
    few = different.where("NOT crowded").drop("crowded").repartition("token").sortWithinPartitions("token")
    few = few.mapInArrow(_compare("token", lambda batch: _strings(batch, length)), runs)
    shares = int(named.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    many = _stored(different.where("crowded").mapInArrow(_deal_out(length, shares), f"{runs}, share long, pack binary"), f"{out}/dealt")
    packs = many.where("share IS NOT NULL").select("share", "pack").repartition("share").sortWithinPartitions("share")
    return whole.union(few).union(many.where("share IS NULL").select("id", "place", "strings")).union(
        packs.mapInArrow(_compare("share", _unpacked), runs))
