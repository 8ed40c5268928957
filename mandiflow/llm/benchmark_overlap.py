"""Find passages of benchmark items in documents, by a prefix-filtered set join.

A window is a run of ``size`` words of an item; an item of fewer words is one window.
A document holds a window only if it holds every one of the window's shingles (runs of
three words), so the rarest one is enough to look for: it is the whole prefix that a
containment of 100 % needs.  The shingles of all windows are first counted in all
documents.  Then each window is looked up by its rarest shingle, the place of the shingle
gives the place of the window, windows that would start before the document or end after
it are dropped, and the rest are compared word by word.

Benchmark windows are the query set: they are sent to the tasks in blocks of bounded
size, and the documents are read once to count and once to search for each block.
Documents are not shuffled.

Words are runs of letters and digits after A-Z are lower-cased; every character outside
ASCII belongs to a word.  A null text has no words.  Windows of an item without an id
count as hits, but no item is named for them.  Items with the same id are one item.
Repeated documents each get their row.  Without items nothing is hit; without documents
the result is empty.  Only ``doc_id``, ``item_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandiflow.llm.tables import written

SHINGLE = 3
# Windows sent to the tasks at a time.  Their words must stay below 2 ** 21, so that a
# shingle fits 64 bits: at ten words a window they do.
BLOCK = 100_000
# Places of a document compared at a time.
CHUNK = 50_000

# Lower-cases A-Z, keeps 0-9, a-z and all bytes of other characters, blanks the rest.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

_MATCHES = "doc_id long, text_key long, n_words long, spans array<struct<start:long, end:long>>, items array<long>"


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """``item_id`` and ``window`` (its words with a space between them), each pair once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text")):
                found = words(text.as_py())
                for first in range(0, len(found) - size + 1 if len(found) > size else min(len(found), 1), CHUNK):
                    last = min(first + CHUNK, max(len(found) - size + 1, 1))
                    windows = [b" ".join(found[i : i + size]) for i in range(first, last)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item] * len(windows), pa.int64()), pa.array(windows, pa.binary())], ["item_id", "window"]
                    )

    text = F.col("text").cast("binary").alias("text")
    return items.select(F.col("item_id").cast("long"), text).mapInArrow(cut, "item_id long, window binary").distinct()


class WindowBlock:
    """A block of windows, searchable by their shingles."""

    def __init__(self, items: list[int | None], windows: list[bytes]) -> None:
        self.items = items
        split = [w.split() for w in windows]
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for ws in split for w in ws}), 1)}
        self.base = len(self.vocabulary) + 1
        self.lengths = np.array([len(ws) for ws in split])
        self.words = np.zeros((len(split), self.lengths.max()), np.int64)
        for row, ws in zip(self.words, split):
            row[: len(ws)] = [self.vocabulary[w] for w in ws]
        # All shingles of the windows: (window, place in it, shingle).
        parts = []
        for n in range(1, SHINGLE + 1):
            of_size = np.flatnonzero(self.lengths == n if n < SHINGLE else self.lengths >= n)
            for place in range(self.words.shape[1] - n + 1):
                inside = of_size[self.lengths[of_size] >= place + n]
                key = sum(self.words[inside, place + i] * self.base**i for i in range(n))
                parts.append((inside, np.full(len(inside), place), key + np.zeros(len(inside), np.int64)))
        self.window, self.place, self.shingle = (np.concatenate(p) for p in zip(*parts))
        self.sizes = sorted({min(n, SHINGLE) for n in set(self.lengths.tolist())})
        self.known = np.unique(self.shingle)

    def order_by_rarity(self, counts: np.ndarray) -> None:
        """Keep each window's rarest shingle, given the count of each of ``known``."""
        count = counts[np.searchsorted(self.known, self.shingle)]
        order = np.lexsort((self.place, self.shingle, count, self.window))
        rarest = order[np.r_[True, np.diff(self.window[order]) > 0]]
        rarest = rarest[np.argsort(self.shingle[rarest], kind="stable")]
        self.window, self.place, self.shingle = self.window[rarest], self.place[rarest], self.shingle[rarest]

    def word_numbers(self, text: bytes | None) -> np.ndarray:
        found = words(text)
        return np.fromiter(map(self.vocabulary.get, found, repeat(0)), np.int64, len(found))

    def shingles(self, numbers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places and shingles of a document, of those made of the block's words alone."""
        for n in self.sizes:
            known = numbers[: max(len(numbers) - n + 1, 0)] > 0
            for i in range(1, n):
                known &= numbers[i : i + len(known)] > 0
            places = np.flatnonzero(known)
            if len(places):
                yield places, sum(numbers[places + i] * self.base**i for i in range(n))

    def search(self, numbers: np.ndarray) -> tuple[list[dict], list[int]]:
        """The covered spans of a document's words, and the items they come from."""
        edges = np.zeros(len(numbers) + 1, np.int64)
        found = set()
        for all_places, all_keys in self.shingles(numbers):
            first = np.searchsorted(self.shingle, all_keys)
            hit = self.shingle[np.minimum(first, len(self.shingle) - 1)] == all_keys
            places, first, keys = all_places[hit], first[hit], all_keys[hit]
            many = np.searchsorted(self.shingle, keys, "right") - first
            # Windows with the same shingle one after another: the k-th of each at a time.
            for k in range(many.max(initial=0)):
                for part in range(0, len(places), CHUNK):
                    here = slice(part, part + CHUNK)
                    more = many[here] > k
                    row = first[here][more] + k
                    window = self.window[row]
                    start = places[here][more] - self.place[row]
                    fits = (start >= 0) & (start + self.lengths[window] <= len(numbers))
                    window, start = window[fits], start[fits]
                    at = start[:, None] + np.arange(self.words.shape[1])
                    same = numbers[np.minimum(at, len(numbers) - 1)] == self.words[window]
                    same |= np.arange(self.words.shape[1]) >= self.lengths[window][:, None]
                    right = same.all(axis=1)
                    window, start = window[right], start[right]
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + self.lengths[window], -1)
                    found.update(np.unique(window).tolist())
        if not found:
            return [], []
        covered = np.r_[False, np.cumsum(edges) > 0]
        turns = np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2).tolist()
        items = {self.items[w] for w in found} - {None}
        return [{"start": a, "end": b} for a, b in turns], sorted(items)


def _count(docs: DataFrame, block: WindowBlock) -> np.ndarray:
    """How often each shingle of the block occurs in all documents."""
    sent = docs.sparkSession.sparkContext.broadcast(block)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value.known
        counts = np.zeros(len(known), np.int64)
        for batch in batches:
            for text in batch.column("text"):
                for _, keys in sent.value.shingles(sent.value.word_numbers(text.as_py())):
                    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                    np.add.at(counts, at[known[at] == keys], 1)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["shingle", "n"])

    partial = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "shingle long, n long")
    rows = partial.groupBy("shingle").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(block.known), np.int64)
    counts[rows["shingle"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def _search(docs: DataFrame, block: WindowBlock | None) -> DataFrame:
    """Every document with its number of words, and the spans and items found."""
    sent = docs.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.int64())
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                if sent.value is None:
                    rows.append((len(words(text.as_py())), [], []))
                else:
                    numbers = sent.value.word_numbers(text.as_py())
                    rows.append((len(numbers), *sent.value.search(numbers)))
            sizes, spans, items = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(spans, lists[0]), pa.array(items, lists[1])],
                ["doc_id", "text_key", "n_words", "spans", "items"],
            )

    text = F.col("text").cast("binary").alias("text")
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), text).mapInArrow(search, _MATCHES)


def _add(found: DataFrame, more: DataFrame) -> DataFrame:
    """``found`` with the spans and items of ``more``, the next block, added."""
    key = F.struct("doc_id", "text_key")
    new = more.where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
    new = new.select(key.alias("key"), F.col("spans").alias("more_spans"), F.col("items").alias("more_items"))
    joined = found.withColumn("key", key).join(new, "key", "left")
    none = F.array()
    return joined.select(
        "doc_id",
        "text_key",
        "n_words",
        F.concat("spans", F.coalesce("more_spans", none)).alias("spans"),
        F.array_union("items", F.coalesce("more_items", none)).alias("items"),
    )


def covered_words(spans: str) -> F.Column:
    """Words inside any of the spans, which may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))

    def add(seen, span):
        end = F.greatest(seen["end"], span["end"])
        return F.struct((seen["n"] + end - F.greatest(seen["end"], F.least(span["start"], end))).alias("n"), end.alias("end"))

    return F.aggregate(F.array_sort(spans), start, add, lambda seen: seen["n"])


def find(docs: DataFrame, items: DataFrame, size: int = 10, block: int = BLOCK) -> DataFrame:
    """Every document with what it shares with ``items``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a window that occurs),
    ``spans`` (where these lie, counted in words) and ``items`` (their ids).
    """
    windows = written(item_windows(items, size), "benchmark_windows")
    blocks = -(-windows.count() // block)
    found = None
    for number in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == number).toArrow()
        if not len(rows):
            continue
        part = WindowBlock(rows["item_id"].to_pylist(), rows["window"].to_pylist())
        part.order_by_rarity(_count(docs, part))
        matches = written(_search(docs, part), "benchmark_matches")
        found = matches if found is None else _add(found, matches)
    if found is None:
        found = _search(docs, None)
    return found.select("doc_id", "n_words", covered_words("spans").alias("n_hit"), "spans", "items")
