"""Best-fit packing of token sequences in bulk-synchronous rounds.

Documents are cut into pieces of at most ``window`` tokens.  Every round sorts
the open pieces and the gaps of the started sequences by size over the cluster
and gives each piece the nearest gap that holds it.  Pieces that want the same
gap queue up: read in size order, a piece opens a bracket and a gap closes one,
so a piece's rank in the queue is its bracket depth and its gap is the next one
at that depth.  The gaps then shrink and the next round starts; when no gap fits
any piece, the largest pieces start new sequences.  A gap that would hold several
of the largest open pieces takes part as several slots.

Sizes are whole numbers up to ``window``, which bounds what a round gathers: the
driver sees one count per size and partition, and a depth holds at most one
piece and one gap of each size, however many rows there are.

A null text is an empty document (its end token alone).  Equal rows are packed
as separate documents.  An empty table gives no pieces.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.llm.tables import written

WINDOW = 4096
END_ID = 1
# Distinct words whose ids a worker remembers from task to task; past this it starts afresh.
CACHED_WORDS = 600_000
_EDGE = "\x01"
_MARKS = '.,;:!?()[]{}"-*_/%'
_TOGETHER = 1000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())


def parts_of(word: str) -> tuple[str, str, str]:
    """``word`` as the marks before it, the word itself and the marks after it.

    The tokenizer parts letters and digits from marks and lower-cases them, so the parts have
    the ids of the whole, and "Word", "word," and "(word" are learned once."""
    if word.isascii():
        word = word.lower()
    core = word.strip(_MARKS)
    if core == word or not core or not (core[0].isalnum() and core[-1].isalnum()):
        return "", word, ""
    at = word.index(core)
    return word[:at], core, word[at + len(core) :]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str):
    """A function from text to its ids as little-endian 32-bit integers.

    For tokenizers that drop white space and case, so that words can be encoded alone.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    known: dict[str, bytes] = {"": b""}
    # Words are encoded many at a time, with a control character between them; its id tells them apart.
    (edge,) = tokenizer.encode(_EDGE, add_special_tokens=False).ids

    def learn(words: list[str]) -> None:
        coded = tokenizer.encode_batch_fast([f" {_EDGE} ".join(words)], add_special_tokens=False)[0]
        ids = np.array(coded.ids, "<u4")
        ends = np.flatnonzero(ids == edge)
        raw, at = ids.tobytes(), 0
        for word, end in zip(words, [*(4 * ends).tolist(), len(raw)], strict=True):
            known[word] = raw[at:end]
            at = end + 4

    def encode(text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        unseen = list(set(words).difference(known))
        if unseen:
            if len(known) + len(unseen) > CACHED_WORDS:
                known.clear()
                unseen = list(set(words))
            split = [(word, *parts_of(word)) for word in unseen]
            parts = list({part for _, *parts in split for part in parts}.difference(known))
            plain = [part for part in parts if _EDGE not in part]
            for at in range(0, len(plain), _TOGETHER):
                learn(plain[at : at + _TOGETHER])
            for part in parts if len(plain) < len(parts) else []:
                if _EDGE in part:
                    ids = tokenizer.encode(part, add_special_tokens=False).ids
                    known[part] = struct.pack(f"<{len(ids)}I", *ids)
            for word, head, core, tail in split:
                known[word] = known[head] + known[core] + known[tail]
        return b"".join(map(known.__getitem__, words))

    return encode


def cut_pieces(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Tokenize ``doc_id, text`` and cut each document into pieces of at most ``window`` ids.

    With ``keep_ids``, ``token_ids`` holds the ids of a piece as little-endian 32-bit integers.
    """
    schema = f"{_PIECES}, token_ids binary" if keep_ids else _PIECES
    names = [field.split()[0] for field in schema.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_file)
        end = struct.pack("<I", end_id)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * window)):
                    part = ids[at : at + 4 * window]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part)[: len(names)])
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], names=names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _sorted_by_size(items: DataFrame) -> DataFrame:
    """Written in size order, pieces before gaps, with each row's ``place`` in that order."""
    spread = F.xxhash64("doc_id", "piece", "sequence_id")
    placed = (
        items.withColumn("spread", spread)
        .repartitionByRange("size", "is_gap", "spread")
        .sortWithinPartitions("size", "is_gap")
        .drop("spread")
        .withColumn("place", F.monotonically_increasing_id())
    )
    return written(placed, "packing_round")


def _largest_left(runs: list[tuple]) -> int:
    """Size of the largest piece that finds no gap in this round, 0 if all do."""
    waiting: list[list[int]] = []
    for size, is_gap, _, n, _ in runs:
        if not is_gap:
            waiting.append([size, n])
        while is_gap and n and waiting:
            met = min(n, waiting[-1][1])
            n -= met
            waiting[-1][1] -= met
            if not waiting[-1][1]:
                waiting.pop()
    return waiting[-1][0] if waiting else 0


def _slots(gaps: DataFrame, largest: int) -> DataFrame:
    """The free space of each sequence, cut into as many slots as hold any piece up to ``largest``.

    Without slots, a gap would take one piece a round, and many short pieces
    would need as many rounds.
    """
    free = gaps.groupBy("sequence_id").agg(F.sum("size").cast("int").alias("free")).where("free > 0")
    cut = free.withColumn("slots", F.greatest(F.floor(F.col("free") / largest), F.lit(1)).cast("int"))
    rest = F.when(F.col("slot") == 1, F.col("free") % F.col("slots")).otherwise(0)
    return cut.withColumn("slot", F.explode(F.sequence(F.lit(1), "slots"))).select(
        (F.floor(F.col("free") / F.col("slots")) + rest).cast("int").alias("size"), F.lit(True).alias("is_gap"), "sequence_id"
    )


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``window``); its
    other columns are kept.
    """
    spark = pieces.sparkSession
    # A sort by range reads its input twice; written, the texts are tokenized once.
    pieces = written(pieces, "pieces")
    extra = [c for c in pieces.columns if c not in ("length", "sequence_id", "offset", "size", "is_gap", "place")]
    items = pieces.select(
        *extra,
        F.col("length").cast("int").alias("size"),
        F.lit(False).alias("is_gap"),
        F.lit(None).cast("long").alias("sequence_id"),
    )
    columns = items.columns
    placed = [items.where(F.lit(False))]
    started = 0
    while True:
        items = _sorted_by_size(items)
        part = F.shiftright("place", 33).alias("part")
        runs = sorted(
            (r["size"], r["is_gap"], r["part"], r["n"], r["first"])
            for r in items.groupBy("size", "is_gap", part).agg(F.count("*").alias("n"), F.min("place").alias("first")).collect()
        )
        pieces_left = sum(n for _, is_gap, _, n, _ in runs if not is_gap)
        if not pieces_left:
            break
        # Depth and number of pieces before each run of equal rows.
        table, depth, before = [], 0, 0
        for size, is_gap, at, n, first in runs:
            table.append((size, is_gap, at, first, depth, before))
            depth += -n if is_gap else n
            before += 0 if is_gap else n
        schema = "size int, is_gap boolean, part long, first long, depth long, before long"
        ranked = (
            items.withColumn("part", part)
            .join(F.broadcast(spark.createDataFrame(table, schema)), ["size", "is_gap", "part"])
            .withColumn("nth", F.col("place") - F.col("first"))
        )
        smallest = min(size for size, is_gap, *_ in runs if not is_gap)
        largest_gap = max((size for size, is_gap, *_ in runs if is_gap), default=0)
        if smallest > largest_gap:
            # No gap holds any piece that is left: the largest pieces start new sequences.
            new = -(-sum(size * n for size, is_gap, _, n, _ in runs if not is_gap) // window)
            rank = F.col("before") + F.col("nth") - (pieces_left - new)
            open_pieces = ranked.where(~F.col("is_gap")).withColumn("rank", rank)
            opened = open_pieces.where("rank >= 0").withColumn("sequence_id", F.col("rank") + started)
            placed.append(opened.select(columns))
            started += new
            left = open_pieces.where("rank < 0")
            gaps = opened.withColumn("size", window - F.col("size"))
            largest = max((size for size, is_gap, *_, first in table if not is_gap and first < pieces_left - new), default=0)
        else:
            queue = Window.partitionBy("queue").orderBy("place")
            depths = F.when(F.col("is_gap"), F.col("depth") - F.col("nth")).otherwise(F.col("depth") + F.col("nth") + 1)
            met = written(
                ranked.withColumn("queue", depths)
                .withColumn("after", F.lead(F.struct("is_gap", "sequence_id")).over(queue))
                .withColumn("ahead", F.lag(F.struct("is_gap", "size")).over(queue))
                .select(*columns, "after", "ahead"),
                "packing_matches",
            )
            fits = ~F.col("is_gap") & F.coalesce(F.col("after.is_gap"), F.lit(False))
            filled = F.col("is_gap") & ~F.coalesce(F.col("ahead.is_gap"), F.lit(True))
            placed.append(met.where(fits).withColumn("sequence_id", F.col("after.sequence_id")).select(columns))
            left = met.where(~F.col("is_gap") & ~fits)
            gaps = met.where("is_gap").withColumn("size", F.col("size") - F.when(filled, F.col("ahead.size")).otherwise(0))
            largest = _largest_left(runs)
        if not largest:
            break
        items = left.select(columns).unionByName(_slots(gaps, largest), allowMissingColumns=True).select(columns)
    packed = placed[0]
    for more in placed[1:]:
        packed = packed.unionByName(more)
    # A sequence holds at most ``window`` pieces.
    ahead = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "doc_id", "piece").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("size").over(ahead), F.lit(0)).cast("long").alias("offset")
    return packed.select(*extra, F.col("size").cast("long").alias("length"), "sequence_id", offset)


def training_pieces(docs: DataFrame, tokenizer_file: str, window: int = WINDOW) -> DataFrame:
    """Packed pieces with their ``token_ids``: in order of ``offset``, those of a sequence are its tokens.

    The ids stay out of the rounds and are joined to the places at the end.
    """
    numbered = cut_pieces(docs, tokenizer_file, window, keep_ids=True).withColumn("row", F.monotonically_increasing_id())
    pieces = written(numbered, "token_pieces")
    return pack(pieces.drop("token_ids"), window).join(pieces.select("row", "token_ids"), "row").drop("row")
