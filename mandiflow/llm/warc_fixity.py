"""WARC archives in Spark, and a Merkle audit of two copies of one.

An archive is a folder of gzipped WARC 1.1 files, written by Spark's text writer: a
record is one string, and the blank lines that end it are the line separator.  Offsets
are those in the unpacked file.  Where a file can't be unpacked further, it ends.

The audit hashes every record.  Records are matched by their WARC-Record-ID (equal
IDs in a file by their order), and their places in the tree follow from the ID, so a
lost or added record moves no other.  The hashes of up to about ``FANOUT`` neighbours
are hashed again, and so on up to one root per file.  Only where roots differ are the
children compared, so the work after hashing follows the damage, not the archive.

A record ends where its length says, if its content then has the digest of its header
or, without a digest, if another record follows.  Otherwise its header or content is
damaged, and it ends where the next record begins.  Blank lines between records are
not compared.  A null payload is an empty record, equal rows are records of their own, and
an empty table makes an archive without records.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.llm.tables import written

FANOUT = 16
RECORDS_PER_FILE = 10_000
_BLOCK = 1 << 16
_CRLF = "\r\n"
_LENGTH = re.compile(rb"^content-length:\s*(\d+)", re.I | re.M)
_DIGEST = re.compile(rb"^warc-block-digest:\s*sha256:([0-9a-f]{64})\s", re.I | re.M)
_ID = re.compile(rb"^warc-record-id:[ \t]*([^\r\n]*)", re.I | re.M)
_BEGIN = re.compile(rb"WARC/1\.\d\r\n[\w-]+:")
_BLANK = re.compile(rb"(?:\r\n)*")


def resource_record(uri: str, payload: str) -> Column:
    """A resource record with target ``uri`` and content ``payload``, without the blank lines that end it."""
    body = F.coalesce(F.col(payload), F.lit(""))
    digest = F.sha2(body, 256)
    header = F.concat_ws(
        _CRLF,
        F.lit("WARC/1.1"),
        F.lit("WARC-Type: resource"),
        F.concat(F.lit("WARC-Record-ID: <urn:sha256:"), F.sha2(F.concat_ws(" ", uri, digest), 256), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.coalesce(F.col(uri), F.lit("unknown:"))),
        F.concat(F.lit("WARC-Block-Digest: sha256:"), digest),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    )
    return F.concat(header, F.lit(_CRLF * 2), body)


def write_records(rows: DataFrame, record: Column, path: str) -> str:
    """Write the ``record`` of every row."""
    rows.select(record.alias("value")).write.option("lineSep", _CRLF * 2).option("maxRecordsPerFile", RECORDS_PER_FILE).text(
        path, compression="gzip"
    )
    return path


def write_archive(payloads: DataFrame, uri: str, payload: str, path: str) -> str:
    """Write a resource record for every row: target ``uri``, content ``payload``."""
    return write_records(payloads, resource_record(uri, payload), path)


def _unpacked(content: bytes) -> bytes:
    """``content`` without its gzip packing, as far as it is sound."""
    if not content.startswith(b"\x1f\x8b"):
        return content
    parts = []
    while content:
        unpack = zlib.decompressobj(wbits=31)
        try:
            for at in range(0, len(content), _BLOCK):
                parts.append(unpack.decompress(content[at : at + _BLOCK]))
                if unpack.eof:
                    break
        except zlib.error:
            break
        content = unpack.unused_data + content[at + _BLOCK :]
    return b"".join(parts)


def _record_end(whole: bytes, at: int) -> tuple[int, int]:
    """Where the header and the whole of the record at ``at`` end."""
    body, sound_to = whole.find(b"\r\n\r\n", at) + 4, at + 1
    if body > 3:
        other = _BEGIN.search(whole, at + 1, body)
        if other:
            return other.start(), other.start()
        size, digest = _LENGTH.search(whole, at, body), _DIGEST.search(whole, at, body)
        end = body + int(size[1]) if size else len(whole) + 1
        if end <= len(whole):
            if digest:
                fits = hashlib.sha256(memoryview(whole)[body:end]).hexdigest().encode() == digest[1].lower()
            else:
                after = _BLANK.match(whole, end).end()
                fits = after == len(whole) or bool(_BEGIN.match(whole, after))
            if fits and whole.startswith(b"\r\n\r\n", end):
                return body, end + 4
            if fits:
                sound_to = end
    following = _BEGIN.search(whole, sound_to)
    end = following.start() if following else len(whole)
    return (min(body, end) if body > 3 else end), end


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: ``file``, ``number`` in it, ``offset``, ``length``, ``hash``,
    ``key`` (its ID, and how many records of the file had it before) and ``after`` (the key before it)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                whole, rows, key = _unpacked(content.as_py()), [], ""
                data, seen = memoryview(whole), Counter()
                at = _BLANK.match(whole).end()
                while at < len(whole):
                    header, end = _record_end(whole, at)
                    found = _ID.search(whole, at, header)
                    record_id = found[1].decode(errors="replace") if found else ""
                    before, key = key, f"{record_id} {seen[record_id]}"
                    seen[record_id] += 1
                    rows.append((name.as_py(), len(rows), at, end - at, hashlib.sha256(data[at:end]).hexdigest(), key, before))
                    at = _BLANK.match(whole, end).end()
                columns = list(zip(*rows)) or [()] * 7
                types = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
                names = ["file", "number", "offset", "length", "hash", "key", "after"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    # Part and file number are the same in every copy; the rest of the name is not.
    name = F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"^(part-\d+)-.*?(-c\d+)?\.[a-z.]+$", "$1$2")
    files = spark.read.format("binaryFile").load(path).select(name.alias("file"), "content")
    return files.mapInArrow(split, "file string, number long, offset long, length long, hash string, key string, after string")


def _parents(nodes: DataFrame) -> DataFrame:
    """One node over the nodes in each ``FANOUT`` neighbouring slots."""
    children = F.array_sort(F.collect_list(F.struct("slot", "hash")))
    return nodes.groupBy("file", F.floor(F.col("slot") / FANOUT).alias("slot")).agg(
        F.sha2(F.array_join(F.transform(children, lambda c: c["hash"]), ""), 256).alias("hash")
    )


def _tree(records: DataFrame, levels: int) -> list[DataFrame]:
    """The records and all levels above them, up to the roots of the files."""
    tree = [records.withColumn("slot", F.pmod(F.xxhash64("key"), F.lit(FANOUT**levels)))]
    for _ in range(levels):
        tree.append(written(_parents(tree[-1]), "merkle_level"))
    return tree


def audit(spark: SparkSession, archive: str, copy: str) -> DataFrame:
    """The records in which ``copy`` differs from ``archive``: ``file``, ``number``,
    ``offset``, ``length``, both hashes, and ``damage`` (changed, missing or added).
    An added record has its place in the copy, all others theirs in the archive."""
    ours, theirs = (written(read_records(spark, path), "warc_records") for path in (archive, copy))
    most = ours.unionByName(theirs).agg(F.max("number")).first()[0] or 0
    levels = 0
    while FANOUT**levels <= most:
        levels += 1
    trees = [_tree(records, levels) for records in (ours, theirs)]
    suspects = None
    for level in range(levels, -1, -1):
        mine, other = (tree[level] for tree in trees)
        if suspects is not None:
            parent = F.floor(F.col("slot") / FANOUT).alias("parent")
            mine, other = (side.select("*", parent).join(suspects, ["file", "parent"], "left_semi").drop("parent") for side in (mine, other))
        if level:
            pairs = mine.join(other.withColumnRenamed("hash", "copy_hash"), ["file", "slot"], "full")
            differing = pairs.where(~F.col("hash").eqNullSafe(F.col("copy_hash")))
            suspects = written(differing.select("file", F.col("slot").alias("parent")), "merkle_mismatch")

    place = ["number", "offset", "length", "hash", "after"]
    copied = other.select("file", "key", *[F.col(c).alias(f"copy_{c}") for c in place])
    pairs = mine.select("file", "key", *place).join(copied, ["file", "key"], "full")
    differing = written(pairs.where(~F.col("hash").eqNullSafe(F.col("copy_hash"))), "record_mismatch")
    # A lost and a new ID behind the same record are one record whose ID was damaged.
    lost = differing.where("copy_hash IS NULL").select("file", *place)
    new = differing.where("hash IS NULL").select("file", F.col("copy_after").alias("after"), *[f"copy_{c}" for c in place[:-1]])
    found = differing.where("hash IS NOT NULL AND copy_hash IS NOT NULL").drop("key", "copy_after").unionByName(lost.join(new, ["file", "after"], "full"))
    damage: Column = F.when(F.col("hash").isNull(), "added").when(F.col("copy_hash").isNull(), "missing").otherwise("changed")
    return found.select(
        "file",
        F.coalesce("number", "copy_number").alias("number"),
        F.coalesce("offset", "copy_offset").alias("offset"),
        F.coalesce("length", "copy_length").alias("length"),
        "hash",
        "copy_hash",
        damage.alias("damage"),
    )
