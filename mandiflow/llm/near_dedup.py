"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles.  Its sketch holds ``REGISTERS``
minima of exponentially distributed hashes, truncated to exponentially spaced
levels: sketches of parts merge by taking the larger level, and two documents
agree in a register about as often as their sets overlap.

1. Documents with the same set are collapsed to the one with the smallest id.
2. Bands of registers are hashed; sharing a band joins documents into a family.
3. Within a family, a maximum-likelihood estimate from the registers rules out
   documents that have no possible partner; all other pairs are compared on their
   full sets, in blocks of documents, as matrix products inside the tasks.
4. Connected documents form a group.

Nothing is capped: a large family is cut into blocks of bounded size.  Its documents are
compared with its first one; only those that are not linked with it, and those that could
link them, meet again, each pair of blocks in a task of its own.  So many copies of one text
with small changes need about one comparison each.  Tasks return the groups they see, not pairs.

White space is ASCII white space, and only A-Z are lower-cased.  A text with
fewer words than a shingle is one shingle; a null text or one without words has
none and is linked with nothing.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mandiflow.llm.links import components
from mandiflow.llm.rolling import SpanHashes, mix
from mandiflow.llm.tables import look_up, written

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# Documents at the 80 % threshold share none of the 40 bands 5 times in a million.
BAND_ROWS = 6
BANDS = 40
REGISTERS = BANDS * BAND_ROWS
LEVEL_BASE = 1.001
# A pair is compared unless its estimated similarity is this far below the threshold
# (over six standard deviations of the estimate).
ESTIMATE_MARGIN = 0.2
BLOCK_DOCUMENTS = 500
BLOCK_SHINGLES = 250_000

_CHUNK = 1 << 20
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Shingler:
    """Turns texts into sorted arrays of distinct shingle hashes."""

    def __init__(self, words: int) -> None:
        self.words = words
        self.hashes = SpanHashes(_CHUNK)
        self.factors = mix(np.arange(1, words + 1, dtype=np.uint64) * np.uint64(0x51ED2701)) | np.uint64(1)

    def word_hashes(self, text: str) -> np.ndarray:
        data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
        edges = np.flatnonzero(np.diff(np.r_[True, _SPACES[data], True].astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        found = [np.zeros(0, np.uint64)]
        first = 0
        while first < len(starts):
            # As many whole words as fit a chunk; a longer single word is hashed by itself.
            last = max(first + 1, int(np.searchsorted(ends, starts[first] + _CHUNK, "right")))
            low, high = starts[first], ends[last - 1]
            if high - low > _CHUNK:
                digest = hashlib.blake2b(data[low:high].tobytes(), digest_size=8).digest()
                found.append(np.frombuffer(digest, np.uint64))
            else:
                sums = self.hashes.sums(data[low:high])
                found.append(self.hashes.spans(sums, starts[first:last] - low, ends[first:last] - low))
            first = last
        return np.concatenate(found)

    def shingles(self, text: str | None) -> np.ndarray:
        words = self.word_hashes(text or "")
        if not len(words):
            return words
        size = min(self.words, len(words))
        joined = sum(words[i : len(words) - size + 1 + i] * self.factors[i] for i in range(size))
        return np.unique(mix(joined))


def registers(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set: one truncated level per register."""
    lowest = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 256):
        np.minimum(lowest, (shingles[at : at + 256, None] * factors).min(axis=0), out=lowest)
    exponential = -np.log1p(-(lowest.astype(float) + 0.5) / 2.0**64 * (1 - 2.0**-53))
    return np.clip(np.floor(1 - np.log(exponential) / np.log(LEVEL_BASE)), 0, 65535).astype(np.uint16)


def _register_factors() -> np.ndarray:
    return mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)) | np.uint64(1)


def sketch(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: ``n_shingles``, ``set_digest`` (null for an empty set) and its ``bands``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, factors = Shingler(words), _register_factors()
        places = np.arange(1, BAND_ROWS + 1, dtype=np.uint64)
        for batch in batches:
            counts, digests, bands = [], [], []
            for text in batch.column(1):
                found = shingler.shingles(text.as_py())
                counts.append(len(found))
                if not len(found):
                    digests.append(None)
                    bands.append([])
                    continue
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                rows = registers(found, factors).reshape(BANDS, BAND_ROWS).astype(np.uint64)
                keys = mix(mix(rows + (places << np.uint64(20))).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
                bands.append(keys.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_digest", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        sketch_batches, "doc_id long, n_shingles long, set_digest binary, bands array<long>"
    )


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely similarity of every row of ``a`` with every row of ``b``.

    Given the set sizes, the counts of larger, smaller and equal registers have
    probabilities linear in the similarity; the maximum solves a quadratic equation.
    """
    more = np.stack([(row > b).sum(axis=1) for row in a]).astype(float)
    same = np.stack([(row == b).sum(axis=1) for row in a]).astype(float)
    less = REGISTERS - more - same
    u = n_a[:, None] / (n_a[:, None] + n_b[None, :])
    v = 1 - u
    half = (u * u + v * v) * same + v * v * more + u * u * less
    root = np.sqrt(np.maximum(half * half - 4 * u * u * v * v * REGISTERS * same, 0))
    return (half - root) / (2 * u * v * REGISTERS)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the lowest position it is connected with by pairs that are
    at least ``percent`` similar."""
    n = np.array([len(s) for s in sets], float)
    factors = _register_factors()
    levels = np.stack([registers(s, factors) for s in sets])
    possible = np.concatenate(
        [estimate(levels[i : i + 64], levels, n[i : i + 64], n) >= percent / 100 - ESTIMATE_MARGIN for i in range(0, len(sets), 64)]
    )
    np.fill_diagonal(possible, False)
    near = np.flatnonzero(possible.any(axis=1))
    label = np.arange(len(sets))
    if not len(near):
        return label
    values, column = np.unique(np.concatenate([sets[i] for i in near]), return_inverse=True)
    row = np.repeat(np.arange(len(near)), n[near].astype(int))
    shared = np.bincount(column)[column] > 1
    row, column = row[shared], column[shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(near), len(near)), np.float32)
    # Only shingles of two or more documents count; they are taken some columns at a time.
    starts = np.flatnonzero(np.r_[True, np.diff(column) > 0]) if len(column) else np.zeros(0, int)
    dense = np.cumsum(np.r_[0, np.diff(column) > 0]) if len(column) else column
    for low in range(0, len(starts), 2048):
        high = low + 2048
        part = slice(starts[low], starts[high] if high < len(starts) else len(column))
        held = np.zeros((len(near), min(high, len(starts)) - low), np.float32)
        held[row[part], dense[part] - low] = 1
        common += held @ held.T
    size = n[near]
    similar = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    np.fill_diagonal(similar, True)
    local = np.arange(len(near))
    while True:
        lower = np.where(similar, local[None, :], len(near)).min(axis=1)
        if (lower == local).all():
            break
        local = lower
    label[near] = near[local]
    return label


def _blocks() -> Column:
    """Blocks of bounded size that a group of documents needs."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")


def _is_linked(percent: int) -> Column:
    return 100 * F.col("common") >= percent * F.col("either")


def distances_from_first(sets: DataFrame) -> DataFrame:
    """Compare every document of a family with the family's first one, which visits all blocks.

    Returns ``doc_id, family, n_shingles`` and how many shingles are ``common`` to both or in ``either``.
    """

    def measure(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("doc_id")
        is_first = block["doc_id"] == block["family"]
        first = np.frombuffer(block.loc[is_first, "shingles"].iloc[0], np.uint64)
        rest = block[~is_first]
        size = rest["shingles"].map(len).to_numpy(np.int64) // 8
        held = np.frombuffer(b"".join(rest["shingles"]), np.uint64)
        shared = first[np.minimum(np.searchsorted(first, held), len(first) - 1)] == held
        common = np.diff(np.r_[0, np.cumsum(shared)][np.r_[0, np.cumsum(size)]])
        either = len(first) + size - common
        return pd.DataFrame({"doc_id": rest["doc_id"], "family": rest["family"], "n_shingles": size, "common": common, "either": either})

    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    first = sets.where("doc_id = family").select("doc_id", "family", "shingles", every_block)
    rows = sets.where("doc_id != family").select("doc_id", "family", "shingles", "block").unionByName(first)
    return rows.groupBy("family", "block").applyInPandas(measure, "doc_id long, family long, n_shingles long, common long, either long")


def open_meetings(measured: DataFrame, percent: int) -> DataFrame:
    """The pairs of blocks, ``low`` and ``high``, in which documents of large families still have to meet.

    Documents linked with the first one are in its group and need no comparison with each
    other.  Those apart from it meet each other, and of the linked ones only those far enough
    from the first: the Jaccard distance obeys the triangle inequality, so a document closer
    to the first than the nearest one apart, less the distance of a link, has no link to any.
    """
    distance = 1 - F.col("common") / F.col("either")
    rows = measured.select("doc_id", "family", "n_shingles", distance.alias("distance"), (~_is_linked(percent)).alias("apart"))
    nearest = rows.where("apart").groupBy("family").agg(F.min("distance").alias("nearest"))
    reach = 1 - percent / 100 + 1e-9
    left = written(rows.join(nearest, "family").where(F.col("apart") | (F.col("distance") >= F.col("nearest") - reach)), "apart_from_first")
    sides = left.groupBy("family", "apart").agg(_blocks().alias("blocks"))
    counts = sides.groupBy("family").agg(
        F.max(F.when(F.col("apart"), F.col("blocks"))).alias("n_apart"),
        F.coalesce(F.max(F.when(~F.col("apart"), F.col("blocks"))), F.lit(0)).alias("n_linked"),
    )
    # Blocks of documents apart come first; blocks of linked ones follow and meet only those.
    own = F.when(F.col("apart"), F.pmod(F.xxhash64("doc_id"), F.col("n_apart"))).otherwise(
        F.col("n_apart") + F.pmod(F.xxhash64("doc_id"), F.greatest("n_linked", F.lit(1)))
    )
    last = F.when(F.col("apart"), F.col("n_apart") + F.col("n_linked")).otherwise(F.col("n_apart")) - 1
    met = left.join(written(counts, "open_blocks"), "family").withColumn("own", own.cast("int"))
    return met.select("doc_id", "family", "own", F.explode(F.sequence(F.lit(0), last)).alias("other")).select(
        "doc_id", "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )


def find_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    ``doc_id`` reachable over similar pairs) and ``kept`` (it is that document)."""
    sketches = written(sketch(docs, words), "sketches")
    found = sketches.where("set_digest IS NOT NULL").select("doc_id", "n_shingles", "set_digest")
    sets = written(found.groupBy("set_digest").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")), "distinct_sets")

    # One link from each member of a shared band to the band's smallest document.
    distinct = sketches.join(sets.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    banded = written(distinct.select("doc_id", F.explode("bands").alias("band")), "bands")
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    families = components(banded.join(written(shared, "shared_bands"), "band").select("doc_id", "first").where("doc_id != first"))

    # Cut each family into blocks of bounded size.
    sized = written(families.join(distinct.select(F.col("doc_id").alias("id"), "n_shingles"), "id"), "families")
    cut = sized.join(written(sized.groupBy("component_id").agg(_blocks().alias("blocks")), "family_blocks"), "component_id")
    members = cut.select(F.col("id").alias("doc_id"), F.col("component_id").alias("family"), "blocks")
    placed = members.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            raw = [shingler.shingles(text.as_py()).tobytes() for text in batch.column(4)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(raw, pa.binary())], names=["doc_id", "family", "blocks", "block", "shingles"])

    texts = placed.join(docs.select("doc_id", "text"), "doc_id").select("doc_id", "family", "blocks", "block", "text")
    full = written(texts.mapInArrow(read_sets, "doc_id long, family long, blocks int, block int, shingles binary"), "full_sets")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("doc_id").drop_duplicates("doc_id")
        ids = block["doc_id"].to_numpy()
        label = ids[linked([np.frombuffer(raw, np.uint64) for raw in block["shingles"]], percent)]
        joined = label != ids
        return pd.DataFrame({"doc_id": ids[joined], "first": label[joined]})

    large = full.where("blocks > 1")
    measured = written(distances_from_first(large), "distances")
    near_first = measured.where(_is_linked(percent)).select("doc_id", F.col("family").alias("first"))
    small = full.where("blocks = 1").select("doc_id", "family", "shingles", F.lit(0).alias("low"), F.lit(0).alias("high"))
    met = large.select("doc_id", "shingles").join(open_meetings(measured, percent), "doc_id")
    meetings = small.unionByName(met.select(small.columns))
    links = near_first.unionByName(meetings.groupBy("family", "low", "high").applyInPandas(compare, "doc_id long, first long"))
    groups = written(
        sets.join(components(links), "id", "left").select(
            "set_digest", "copies", F.coalesce("component_id", "id").alias("component_id")
        ),
        "near_groups",
    )
    alone = sketches.where("set_digest IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    grouped = look_up(found, groups, "set_digest", "copies").select("doc_id", "n_shingles", "component_id")
    return grouped.unionByName(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_one(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The rows of ``docs`` with one document of each group, the one with the smallest id."""
    kept = find_groups(docs, words, percent).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
