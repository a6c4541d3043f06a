"""Words that are one edit apart, and the usual spelling of each.

The vocabulary is sorted, so words that start alike are neighbours.  For each word, the sorted
list is scanned with the matrix of edit distances, of which only the band within one edit is kept.
Entries that share a prefix share its row of the matrix, and where every cell of a row exceeds one
edit, all entries with that prefix are skipped at once.

One edit leaves the first or the last half of a word intact.  The list is therefore sorted twice, by
words and by reversed words, and a word is only compared with entries that start with the same half.
The lists are cut into ranges of about equal size at places found from a sample; a word is
sent to each range that holds entries with its half.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = r"[A-Za-z\x{C0}-\x{FF}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORDS_IN_RANGE = 16_384
SAMPLED = 512  # one list entry in so many helps to find the ranges
_LAST = "\U0010FFFF"


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n`` for the words (runs of Latin letters, A-Z taken as a-z) of a least length and
    count.  Null texts have none."""
    runs = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(LETTERS), F.lit(0))).alias("run"))
    # Runs are counted as written first, which leaves little to lower.
    counted = runs.where(F.length("run") >= least_length).groupBy("run").agg(F.count("*").alias("n"))
    words = counted.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= least_count)


class SortedWords:
    """A range of the sorted list."""

    def __init__(self, words: list[str]) -> None:
        self.words = words
        self.lengths = np.array([len(w) for w in words])
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.letters = _codes(words)
        shared = np.array([0] + [_shared(a, b) for a, b in zip(words, words[1:])])
        # For each depth, the entries that first differ there from the one before.
        order = np.argsort(shared, kind="stable")
        self.depths, self.forks = shared[order], order

    def near(self, asked: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (place in ``asked``, place in the list) that are exactly one edit apart and share
        the first half of the shorter word."""
        size = np.array([len(w) for w in asked])
        start = np.cumsum(size) - size
        letters = _codes(asked)
        half = (size - 1) // 2
        low = np.array([bisect_left(self.words, w[:h]) for w, h in zip(asked, half)])
        high = np.array([bisect_left(self.words, w[:h] + _LAST) for w, h in zip(asked, half)])
        found = []
        # Open ranges by the length of the prefix they share; words enter at their own half.
        enter = np.argsort(half, kind="stable")
        entered = np.searchsorted(half[enter], np.arange(half.max(initial=0) + 2))
        word = first = last = np.zeros(0, np.int64)
        row = np.zeros((0, 3), np.int8)  # distances to the word's first depth - 1, depth and depth + 1 letters
        depth = 0
        while len(word) or depth <= half.max(initial=-1):
            if depth <= half.max(initial=-1):
                new = enter[entered[depth]:entered[depth + 1]]
                new = new[low[new] < high[new]]
                word, first, last = np.append(word, new), np.append(first, low[new]), np.append(last, high[new])
                row = np.vstack([row, np.tile(np.array([1, 0, 1], np.int8), (len(new), 1))])
            # An entry that ends here comes first in its range.
            ends = self.lengths[first] == depth
            gap = size[word] - depth
            hit = ends & (abs(gap) <= 1)
            hit[hit] = row[hit, gap[hit] + 1] == 1
            found.append((word[hit], first[hit]))
            first = first + ends
            some = first < last
            word, first, last, row = word[some], first[some], last[some], row[some]
            # Split each range by its next letter.
            forks = self.forks[slice(*np.searchsorted(self.depths, [depth, depth + 1]))]
            begin, end = np.searchsorted(forks, first, "right"), np.searchsorted(forks, last)
            parts = end - begin + 1
            parent = np.repeat(np.arange(len(word)), parts)
            place = np.arange(len(parent)) - np.repeat(np.cumsum(parts) - parts, parts)
            fork = np.append(forks, 0)
            starts = np.where(place == 0, first[parent], fork[np.minimum(begin[parent] + place - 1, len(forks))])
            stops = np.where(place == parts[parent] - 1, last[parent], fork[np.minimum(begin[parent] + place, len(forks))])
            word, row = word[parent], row[parent]
            letter = self.letters[self.offsets[starts] + depth]
            row = _next_row(row, letter, letters, start[word], size[word], depth)
            near = row.min(axis=1) <= 1 if len(row) else np.zeros(0, bool)
            word, first, last, row = word[near], starts[near], stops[near], row[near]
            depth += 1
        pairs = [np.concatenate(side) for side in zip(*found)] if found else [np.zeros(0, np.int64)] * 2
        return pairs[0], pairs[1]


def _next_row(row: np.ndarray, letter: np.ndarray, letters: np.ndarray, start: np.ndarray, size: np.ndarray, depth: int) -> np.ndarray:
    """The band of the edit matrix after one more letter; 2 stands for any larger distance."""
    new = np.full_like(row, 2)
    for cell in range(3):
        at = depth + cell - 1  # the word's letter that this cell compares
        inside = (at >= 0) & (at < size)
        same = np.zeros(len(row), bool)
        same[inside] = letters[start[inside] + at] == letter[inside]
        best = np.where(inside, row[:, cell] + ~same, 2)
        if cell < 2:
            best = np.minimum(best, row[:, cell + 1] + 1)
        if cell:
            best = np.where(inside, np.minimum(best, new[:, cell - 1] + 1), best)
        new[:, cell] = np.minimum(best, 2)
    return new


def _codes(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)


def _shared(a: str, b: str) -> int:
    """How many letters two words share at their start."""
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return i
    return min(len(a), len(b))


def _deal(bounds: list[list[str]]):
    """Send each word, as written and reversed, to its own range and to all that hold entries with its first half."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                half = (len(word) - 1) // 2
                for side, entry in enumerate((word, word[::-1])):
                    own = bisect_right(bounds[side], entry)
                    first, last = (bisect_right(bounds[side], entry[:half] + more) for more in ("", _LAST))
                    rows += [(side, part, entry, n, part == own) for part in range(first, last + 1)]
            if rows:
                yield pa.record_batch(list(map(pa.array, zip(*rows))), names=["side", "part", "entry", "n", "own"])
    return run


def _scan(key: tuple, rows: pa.Table) -> pa.Table:
    """For each word sent to a range: how many near words it has there, and the most frequent of them."""
    side = key[0].as_py()
    asked = rows.column("entry").to_pylist()
    entries = sorted((w, n) for w, n, own in zip(asked, rows.column("n").to_pylist(), rows.column("own").to_pylist()) if own)
    places = SortedWords([w for w, _ in entries]).near(asked)
    found: dict[str, tuple[int, int, str]] = {}
    for at, near in zip(*(side_.tolist() for side_ in places)):
        (other, n), word = entries[near], asked[at]
        if side:
            word, other = word[::-1], other[::-1]
        half = min(len(word), len(other)) // 2
        if (word[:half] != other[:half]) == bool(side):  # pairs that share both halves are found on both sides
            count, *best = found.get(word, (0, 0, ""))
            found[word] = (count + 1, *min((-n, other), tuple(best)))
    columns = zip(*((word, count, other, -less) for word, (count, less, other) in found.items())) if found else [[]] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64()))],
                    names=["word", "n_near", "form", "form_n"])


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``words`` (``word``, ``n``) that has any: the number of words one edit away
    (``n_near``), and the one of largest ``n`` (``form``, ``form_n``), of equal ones the first in code-point order."""
    entries = words.select(F.posexplode(F.array("word", F.reverse("word"))).alias("side", "entry"))
    sample = sorted(map(tuple, entries.where(F.pmod(F.xxhash64("entry"), F.lit(SAMPLED)) == 0).collect()))
    each = WORDS_IN_RANGE // SAMPLED
    bounds = [[entry for of, entry in sample if of == side][each::each] for side in (0, 1)]
    dealt = words.select("word", "n").mapInArrow(_deal(bounds), "side long, part long, entry string, n long, own boolean")
    found = dealt.groupBy("side", "part").applyInArrow(_scan, "word string, n_near long, form string, form_n long")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    return best.select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word's forms lead to.  Each step doubles how far a word looks; as each
    form is at least twice as frequent as its word, there are few."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further").checkpoint()
        roots = steps.select("word", "root")
        if steps.where("further IS NOT NULL").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Group the spelling variants in a corpus.

    Returns one row per word of at least ``least_length`` letters and ``least_count`` places: ``word``, ``form`` (its
    most frequent near word, if that is at least twice as frequent), ``root`` (where forms lead to; the word
    itself if it has none), ``n``, ``n_near`` and ``form_n``.

    Null and empty texts have no words, and an empty table gives none.  Repeated rows count each time.  Other columns are ignored.
    """
    words = count_words(docs, text_col, least_length, least_count).checkpoint()
    rated = words.join(near_words(words), "word", "left")
    usual = F.col("form_n") >= 2 * F.col("n")
    rated = rated.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                         F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")).checkpoint()
    roots = _roots(rated.where("form IS NOT NULL"))
    return rated.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
