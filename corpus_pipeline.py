"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept.  All but the last return documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mandiflow.llm import exact_dedup, jobs, line_quality, near_dedup, packing, repeated_spans
from mandiflow.llm.tables import documents, written

# Bytes of the shortest repeated passage that is looked for.  It is cut out if it also has
# as many characters, or the words of a few sentences: other scripts than Latin take up to
# four bytes for a character, and a short quotation in them is no repeated passage.
PASSAGE_BYTES = 240
PASSAGE_WORDS = 45


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return line_quality.keep_clean(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return exact_dedup.keep_first(docs, jobs.new_digest_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return near_dedup.keep_one(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return repeated_spans.without_repeats(docs, PASSAGE_BYTES, PASSAGE_WORDS)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.training_pieces(docs, tokenizer)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table, each written before the next one reads it."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
