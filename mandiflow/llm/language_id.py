"""Language identification with a string kernel.

Two texts are as similar as the character n-grams they share: each text is the
set of its n-grams (lengths 1 to 4 of its lower-cased letters, other characters
count as a space), and the kernel is the size of the intersection over the
geometric mean of the sizes.  A ridge regression per language, one against the
rest, is fitted in the space of a few landmark texts (Nyström).  All its matrices
fold into one of n-gram slots by languages, so a batch of texts is scored by one
matrix product.

The model is fitted on a sample of every language that has labelled rows: at most
``PER_LANGUAGE`` texts each, and fewer where there are many languages.

A long text would fill all slots, whatever its language.  It is therefore scored in
pieces of ``PIECE_CHARS`` that cover all of it, and their votes are averaged; for
fitting, the piece with the most n-grams stands for the text.  A text
that is null or has no letter is ``und`` with score 0, and so is every text when
there was nothing to learn from.  Only the columns named are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PER_LANGUAGE = 250
LANDMARKS_PER_LANGUAGE = 50
# With more languages than these allow for, each gives fewer texts and landmarks, but at least one.
SAMPLE_TEXTS = 25_000
LANDMARKS = 5_000
PIECE_CHARS = 4096
LONGEST_GRAM = 4
# N-grams are kept as hash slots; two that share a slot count as one.
SLOTS = 1 << 15
RIDGE = 1e-2
UNKNOWN = "und"
_BATCH = 128
_ROWS = 1000


class GramSets:
    """Turns texts into rows of n-gram slots that are present."""

    def __init__(self) -> None:
        self.is_letter = np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)

    def pieces(self, text: str | None) -> Iterator[np.ndarray]:
        """The characters of ``text`` in pieces of about equal length that have a letter.
        They overlap, so that every n-gram is in one."""
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = self.is_letter[codes]
        codes = np.where(letters, codes, np.uint32(32))
        bounds = np.linspace(0, len(codes), -(-len(codes) // PIECE_CHARS) + 1).astype(int)
        for start, end in zip(bounds, bounds[1:]):
            if letters[start:end].any():
                yield codes[start : end + LONGEST_GRAM - 1]

    def mark(self, codes: np.ndarray, row: np.ndarray) -> None:
        """Set the slots of a piece in ``row``."""
        grams = np.zeros(len(codes), np.uint32)
        for n in range(min(LONGEST_GRAM, len(codes))):
            # Multiply-and-add over one more character, then take well-mixed high bits.
            grams = (grams[: len(codes) - n] + codes[n:] + np.uint32(1)) * np.uint32(0x9E3779B1)
            row[grams >> np.uint32(17)] = 1


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-gram slots by languages

    def score(self, present: np.ndarray) -> np.ndarray:
        size = np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
        return present @ self.weights / size


def _gram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams = GramSets()
    for batch in batches:
        packed, labels = [], []
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            fullest, most = None, 0
            for piece in grams.pieces(text.as_py()):
                row = np.zeros(SLOTS, np.uint8)
                grams.mark(piece, row)
                if (size := int(row.sum())) > most:
                    fullest, most = row, size
            if fullest is not None:
                packed.append(np.packbits(fullest).tobytes())
                labels.append(label)
        yield pa.RecordBatch.from_arrays([pa.array(labels, pa.string()), pa.array(packed, pa.binary())], names=["lang", "grams"])


def fit(labelled: DataFrame) -> LanguageModel:
    """Fit on a bounded sample of ``doc_id, text, lang``; rows without a lang are left out."""
    known = labelled.where("lang IS NOT NULL")
    n_languages = max(known.select("lang").distinct().count(), 1)
    per_language = max(min(PER_LANGUAGE, SAMPLE_TEXTS // n_languages), 1)
    landmarks_each = max(min(LANDMARKS_PER_LANGUAGE, LANDMARKS // n_languages), 1)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        known.select("doc_id", "lang")
        .withColumn("nth", F.row_number().over(order))
        .where(F.col("nth") <= per_language)
        .select("doc_id")
    )
    texts = known.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")
    rows = sorted(tuple(r) for r in texts.mapInArrow(_gram_rows, "lang string, grams binary").collect())
    if not rows:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))
    languages = sorted({lang for lang, _ in rows})
    labels = np.searchsorted(languages, [lang for lang, _ in rows])
    target = np.where(labels[:, None] == np.arange(len(languages)), 1.0, -1.0)

    def unit(some: list[tuple[str, bytes]]) -> np.ndarray:
        present = np.array([np.unpackbits(np.frombuffer(grams, np.uint8)) for _, grams in some], np.float32)
        return present / np.sqrt(present.sum(axis=1, keepdims=True))

    # The rows are in the order of their languages.
    nth = np.arange(len(rows)) - np.searchsorted(labels, labels)
    landmarks = unit([rows[i] for i in np.flatnonzero(nth < landmarks_each)])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    mapped = np.concatenate([unit(rows[at : at + _ROWS]) @ landmarks.T for at in range(0, len(rows), _ROWS)]) @ root
    ridge = np.linalg.solve(mapped.T @ mapped + RIDGE * len(rows) * np.eye(mapped.shape[1]), mapped.T @ target)
    return LanguageModel(languages, (landmarks.T @ (root @ ridge)).astype(np.float32))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = GramSets()
        present = np.zeros((_BATCH, SLOTS), np.float32)
        for batch in batches:
            votes = np.zeros((batch.num_rows, max(len(model.languages), 1)))
            n_pieces = np.zeros(batch.num_rows, int)
            pieces = ((i, piece) for i, text in enumerate(batch.column(1)) for piece in grams.pieces(text.as_py()) if model.languages)
            while some := list(islice(pieces, _BATCH)):
                present[:] = 0
                for (_, piece), row in zip(some, present):
                    grams.mark(piece, row)
                texts = [i for i, _ in some]
                np.add.at(votes, texts, model.score(present[: len(some)]))
                np.add.at(n_pieces, texts, 1)
            votes /= np.maximum(n_pieces, 1)[:, None]
            sure = np.clip((votes.max(axis=1) + 1) / 2, 0, 1)
            names = [model.languages[b] if n else UNKNOWN for n, b in zip(n_pieces, votes.argmax(axis=1))]
            scores = np.where(n_pieces > 0, sure, 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(label, "doc_id long, lang_pred string, score double")
