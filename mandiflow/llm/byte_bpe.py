"""Byte-level BPE: ranked merges folded over distinct words, and decoding.

A task splits its texts into words and encodes each distinct word once: the word
starts as single bytes, and each step joins the adjacent pair with the lowest
rank until no pair has one.  Documents are the concatenation of their words' ids,
so a repeated word costs one lookup, and nothing is shuffled.  Decoding
concatenates the pieces that the ids stand for.

A null text counts as empty and has no tokens.  Only ``doc_id`` and ``text`` are
read, so other columns may have any name.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Contractions, letters, digits, other marks, and white space, as the rank files expect.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Each merge looks at the whole word.  In longer ones (unbroken runs of letters
# or marks, rare in text) that would be slow, and the library's heap does the merges.
FOLD_BYTES = 100
# Distinct words whose ids a worker remembers from task to task; past this it starts afresh.
CACHED_WORDS = 300_000


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Pieces and their ranks from a ``.tiktoken`` file: base64 and number per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def _known_words(path: str, pattern: str) -> dict[str, bytes]:
    """The words that this worker has encoded so far."""
    return {}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: join the lowest-ranked adjacent pair until none has a rank."""
    if word in ranks:
        return [ranks[word]]
    pieces = [word[i : i + 1] for i in range(len(word))]
    none = len(ranks)
    joined = [ranks.get(a + b, none) for a, b in pairwise(pieces)]
    while joined and (lowest := min(joined)) < none:
        at = joined.index(lowest)
        pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]
        del joined[at]
        if at:
            joined[at - 1] = ranks.get(pieces[at - 1] + pieces[at], none)
        if at < len(joined):
            joined[at] = ranks.get(pieces[at] + pieces[at + 1], none)
    return [ranks[piece] for piece in pieces]


def encode(docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``token_ids``: the ids as little-endian unsigned 32-bit integers."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex
        import tiktoken

        ranks = read_ranks(ranks_file)
        split = regex.compile(pattern).findall
        long_words = tiktoken.Encoding("long words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        known = _known_words(ranks_file, pattern)
        for batch in batches:
            coded = []
            for text in batch.column(1):
                words = split(text.as_py() or "")
                for word in set(words).difference(known):
                    raw = word.encode()
                    ids = merge_word(raw, ranks) if len(raw) <= FOLD_BYTES else long_words._core_bpe.encode_single_piece(raw)
                    known[word] = struct.pack(f"<{len(ids)}I", *ids)
                coded.append(b"".join(map(known.__getitem__, words)))
                if len(known) > CACHED_WORDS:
                    known.clear()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(coded, pa.binary())], names=["doc_id", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(encode_batches, "doc_id long, token_ids binary")


def decode(token_ids: Column, ranks_file: str) -> Column:
    """The bytes that ``token_ids`` (as ``encode`` gives them) stand for."""

    @F.pandas_udf("binary")
    def join_pieces(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = {rank: piece for piece, rank in read_ranks(ranks_file).items()}
        for column in columns:
            yield column.map(lambda ids: b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())), na_action="ignore")

    return join_pieces(token_ids)
