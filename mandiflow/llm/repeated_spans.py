"""Passages that occur more than once, found by grouping hashes of sampled suffixes.

Two equal strings of ``length`` bytes have to be sampled at a common offset, so
that comparing sampled suffixes is enough.  The sample is chosen by content: of
the positions in the first half of each string, the one whose next 16 bytes hash
lowest is taken.  That keeps one suffix in about ``length / 4`` bytes.

Nothing is sorted: only equality of ``length`` bytes matters, not the order of the
suffixes, and groups of equal hashes give just that.

1. A sampled suffix stands for the strings that start in a short range before it.
   It is named by the bytes that all of them share (its core), and suffixes with a
   core of their own are done.
2. The others get a second name, from all bytes that their strings cover (the
   context).  Suffixes with equal contexts repeat in full.
3. Where cores are equal and contexts differ, some of the strings may repeat.  One
   range per context is cut into parts, at fixed distances from the sampled suffix,
   and the parts are named and compared in the same way; what still differs is cut
   into single strings.

Names are 128-bit hashes, so equal names mean equal bytes.  Every string is
judged on the input, overlaps and repeats within a document included; matches
never cross documents.  A null text is empty.  Only ``doc_id`` and ``text`` are
read.  A repeated row of a ``doc_id`` is the same document again: it makes none of
its strings a repeat and is cut like the first.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mandiflow.llm.rolling import SpanHashes, mix
from mandiflow.llm.tables import replace_text, written

LENGTH = 400
# A word: up to two characters of Chinese or Japanese, up to five of Thai, Lao, Burmese or
# Khmer, which are written without spaces, or else whatever stands between spaces.
_HAN = r"぀-ヿ㐀-䶿一-鿿豈-﫿\U00020000-\U0003fffd"
_THAI = r"฀-໿က-႟ក-៿"
_WORD = re.compile(rf"[{_HAN}]{{1,2}}|[{_THAI}]{{1,5}}|[^\s{_HAN}{_THAI}]+")
_GRAM = 16
_CHUNK = 1 << 20
_LOW = np.uint64(0xFFFFFFFF)


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, by doubling."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def sample_suffixes(data: np.ndarray, first: SpanHashes, second: SpanHashes, length: int) -> tuple[np.ndarray, ...]:
    """``low, more, ahead, core, context`` of each sampled suffix of ``data``: the first string
    start that it stands for, how many follow, its distance from the first, and its two names."""
    width = length // 2
    sums = first.sums(data)
    starts = np.arange(len(data) - length + width)
    grams = first.spans(sums, starts, starts + _GRAM)
    sample = (_window_minimum((grams & ~_LOW) | starts.astype(np.uint64), width) & _LOW).astype(np.int64)
    ends = np.flatnonzero(np.diff(sample))
    low, high = np.r_[0, ends + 1], np.r_[ends, len(sample) - 1]
    at = sample[low]
    core = first.spans(sums, at, at + length - width + 1)
    context = second.spans(second.sums(data), low, high + length) + mix((at - low).astype(np.uint64))
    return low, high - low, at - low, core.view(np.int64), context.view(np.int64)


def cut_range(
    data: np.ndarray, more: int, ahead: int, step: int, first: SpanHashes, second: SpanHashes, length: int
) -> tuple[np.ndarray, ...]:
    """The range of string starts 0 to ``more`` of ``data`` in parts of up to ``step`` starts, with
    the columns of ``sample_suffixes``.  Parts end at multiples of ``step`` before ``ahead``, so that
    equal strings fall into parts that share the same bytes."""
    part = (ahead - np.arange(more + 1)) // step
    ends = np.flatnonzero(np.diff(part))
    low, high = np.r_[0, ends + 1], np.r_[ends, more]
    at = ahead - part[low] * step
    core = first.spans(first.sums(data), at, at - step + 1 + length)
    context = second.spans(second.sums(data), low, high + length) + mix((at - low).astype(np.uint64))
    return low, high - low, ahead - low, core.view(np.int64), context.view(np.int64)


def _hashes(length: int) -> tuple[SpanHashes, SpanHashes]:
    return SpanHashes(_CHUNK + length, 1), SpanHashes(_CHUNK + length, 2)


_RANGES = "doc_id long, low long, more long, ahead long, core long, context long"


def sampled(docs: DataFrame, length: int) -> DataFrame:
    """All sampled suffixes of ``docs``."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _hashes(length)
        for batch in batches:
            parts: list[tuple[np.ndarray, ...]] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                for at in range(0, len(data) - length + 1, _CHUNK):
                    low, *rest = sample_suffixes(data[at : at + _CHUNK + length - 1], first, second, length)
                    parts.append((np.full(len(low), doc_id), low + at, *rest))
            columns = [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0, np.int64)] * 6
            names = ["doc_id", "low", "more", "ahead", "core", "context"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return docs.select("doc_id", "text").mapInArrow(sample, _RANGES)


def _cut_ranges(texts: DataFrame, ranges: DataFrame, step: int, length: int) -> DataFrame:
    """Each of ``ranges`` in parts of up to ``step`` string starts."""
    place = F.struct("low", "more", "ahead", "open")
    per_doc = ranges.groupBy("doc_id").agg(F.collect_list(place).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _hashes(length)
        for batch in batches:
            for doc_id, text, ranges in zip(*(batch.column(i) for i in range(3))):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                parts = []
                for r in ranges.as_py():
                    begin, more = r["low"], r["more"]
                    low, *rest = cut_range(data[begin : begin + more + length], more, r["ahead"], step, first, second, length)
                    parts.append((np.full(len(low), doc_id.as_py()), low + begin, *rest, np.full(len(low), r["open"])))
                names = ["doc_id", "low", "more", "ahead", "core", "context", "open"]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], names=names)

    return texts.join(per_doc, "doc_id").select("doc_id", "text", "ranges").mapInArrow(cut, f"{_RANGES}, open boolean")


def _elsewhere() -> Column:
    """Whether the rows of a group lie at two places or more."""
    return ((F.min("doc_id") != F.max("doc_id")) | (F.min("low") != F.max("low"))).alias("again")


def _compare(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Those of ``ranges`` whose core occurs again, and one range for each of their contexts.

    Ranges that are not ``open`` are known to repeat; they are there for others to match."""
    cores = ranges.groupBy("core").agg(_elsewhere(), F.max("open").alias("open")).where("again AND open")
    met = written(ranges.join(written(cores.select("core"), "suffix_cores"), "core"), "suffix_matches")
    one = F.min(F.struct("doc_id", "low", "more", "ahead", "open")).alias("one")
    return met, written(met.groupBy("core", "context").agg(_elsewhere(), one), "suffix_contexts")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> tuple[DataFrame, DataFrame]:
    """The byte ranges ``doc_id, begin, end`` covered by repeated strings (they may
    overlap), and ``doc_id, text`` of all documents that may have one."""
    ranges = written(sampled(docs, length), "suffix_samples").withColumn("open", F.lit(True))
    spans = texts = None
    # Parts of as many starts as there are parts in a range keep both steps short.
    for step in (math.isqrt(length // 2), 1, 0):
        met, contexts = _compare(ranges)
        if texts is None:
            texts = written(docs.select("doc_id", "text").join(met.select("doc_id").distinct(), "doc_id"), "suffix_texts")
        whole = met.where("open").join(contexts.where("again").select("core", "context"), ["core", "context"])
        found = whole.select("doc_id", F.col("low").alias("begin"), (F.col("low") + F.col("more") + length).alias("end"))
        spans = spans.unionByName(found) if spans else found
        if step:
            varied = contexts.groupBy("core").agg(F.count("*").alias("n")).where("n > 1")
            partly = contexts.join(varied, "core").select("one.*", "again").withColumn("open", F.expr("open AND NOT again"))
            ranges = written(_cut_ranges(texts, partly, step, length), "suffix_parts")
    return spans, texts


def is_long(passage: bytes, length: int, words: int) -> bool:
    """Whether ``passage`` has ``length`` characters or ``words`` words."""
    text = passage.decode(errors="ignore")
    return len(text) >= length or len(_WORD.findall(text)) >= words


def _covered(raw: bytes, spans: list[dict[str, int]], length: int, words: int) -> np.ndarray:
    """Which bytes of ``raw`` lie in ``spans``; with ``words``, only in passages that are long."""
    change = np.zeros(len(raw) + 1, np.int64)
    for span in spans:
        change[span["begin"]] += 1
        change[span["end"] - (length - 1 if words else 0)] -= 1
    inside = np.cumsum(change)[:-1] > 0
    if not words:
        return inside
    # Here ``inside`` tells where repeated strings start; a run of starts is one passage.
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False].astype(np.int8)))
    gone = np.zeros(len(raw), bool)
    for begin, last in zip(edges[::2], edges[1::2] + length - 1):
        if is_long(raw[begin:last], length, words):
            gone[begin:last] = True
    return gone


def _cut(texts: DataFrame, spans: DataFrame, length: int, words: int = 0) -> DataFrame:
    """``texts`` without ``spans``, as bytes and as text without broken characters."""
    per_doc = spans.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(batch.column(i) for i in range(3))):
                raw = text.as_py().encode()
                gone = _covered(raw, spans.as_py() or [], length, words)
                runs = int(np.count_nonzero(np.diff(np.r_[False, gone].astype(np.int8)) == 1))
                kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                rows.append((doc_id.as_py(), len(raw), int(gone.sum()), runs, kept, kept.decode(errors="ignore")))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            columns = list(zip(*rows)) or [()] * 6
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes", "kept_text"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    searched = texts.join(per_doc, "doc_id", "left").select("doc_id", "text", "spans")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary, kept_text string"
    return searched.mapInArrow(cut, schema)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept_bytes`` (what remains)."""
    spans, texts = repeated_spans(docs, length)
    text = F.coalesce("text", F.lit(""))
    none = F.lit(0).cast("long")
    others = docs.join(texts.select("doc_id"), "doc_id", "left_anti").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), text.cast("binary").alias("kept_bytes")
    )
    return _cut(texts, spans, length).drop("kept_text").unionByName(others)


def without_repeats(docs: DataFrame, length: int = LENGTH, words: int = 0) -> DataFrame:
    """The rows of ``docs`` with repeated strings cut out of their ``text``.

    With ``words``, a repeated passage of fewer than ``length`` characters stays unless
    it has so many words."""
    spans, texts = repeated_spans(docs, length)
    cut = _cut(texts.dropDuplicates(["doc_id"]), spans, length, words).where("n_removed > 0")
    changed = written(cut.select("doc_id", F.struct("kept_text").alias("_cut")), "cut_texts")
    joined = docs.join(changed, "doc_id", "left")
    return replace_text(joined, F.coalesce("_cut.kept_text", "text")).select(docs.columns)
