"""Published text queries: one function per query, taking (spark, tables_dir)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.llm import (
    benchmark_overlap,
    byte_bpe,
    centroids,
    chat_format,
    exact_dedup,
    html_text,
    language_id,
    line_quality,
    near_dedup,
    packing,
    repeated_spans,
)
from mandiflow.llm.tables import documents
from mandiflow.session import run_dir


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def new_digest_index(spark: SparkSession) -> str:
    """An empty digest index of its own in the shared folder."""
    path = run_dir(spark, "digest_index")
    return exact_dedup.open_index(spark, f"digest_index_{path.rsplit('/', 1)[-1]}", path)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document, tokenized and packed into sequences of at most 4096 tokens."""
    packed = packing.pack(packing.cut_pieces(documents(spark, root), _tokenizer("word_bpe_49k.json")))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def deduplicate_exactly(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    rows = exact_dedup.deduplicate(documents(spark, root), new_digest_index(spark))
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return rows.select("doc_id", "keep_id", "group_size", "kept", digest)


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return line_quality.judge(documents(spark, root)).drop("clean_text", "lost")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of them is never learned from."""
    docs = documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.fit(docs.where(~held_out))
    found = language_id.predict(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the text that they decode to, as digests."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    coded = byte_bpe.encode(documents(spark, root), ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("token_ids"), ranks), 256).alias("decoded_sha256"),
    )


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85 % the same."""
    return near_dedup.find_groups(documents(spark, root), words=3, percent=85)


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur again."""
    cut = repeated_spans.remove_repeats(documents(spark, root))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def render_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation that no longer one begins with, rendered for training."""
    return chat_format.render(spark.read.parquet(f"{root}/conversations.parquet"))


def extract_page_text(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every stored web page, laid out as a reader sees it."""
    return html_text.extract(spark.read.parquet(f"{root}/pages.parquet"))


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The nearest of 16 centroids to every embedding, and how tight the clusters are."""
    rows, centres = centroids.cluster(spark.read.parquet(f"{root}/embeddings.parquet"))
    texts = [",".join(map(str, c)).encode() for c in centres]
    digests = spark.createDataFrame(
        [(i, hashlib.sha256(t).hexdigest()) for i, t in enumerate(texts)], "cluster int, centroid_sha256 string"
    )
    sums = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = rows.agg(F.sum("distance").alias("inertia"))
    # One row per cluster.
    summary = digests.join(sums, "cluster").crossJoin(total)
    return rows.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """What every document shares with the benchmark: words inside common ten-word windows, and items."""
    found = benchmark_overlap.find(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
