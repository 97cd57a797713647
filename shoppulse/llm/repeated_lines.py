"""Removal of lines that many documents share.

Two Bloom filters hold the hashes of lines seen in one document and in at least
two.  Each partition fills its own pair; merging keeps a line that was seen once
in each of two partitions (the overlap of their first filters) in the second
filter.  Only lines that the second filter knows are shuffled, to count their
documents exactly and to choose the one that keeps them.  The filters' size
follows the number of documents up to ``MAX_FILTER_BITS``; a full filter lets
more lines through to the exact count, and never loses one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoppulse.llm.common import SLICE_BYTES, assemble, count_rows, merged_sketch, power_of_two

FILTER_BITS_PER_DOCUMENT = 128
MAX_FILTER_BITS = 1 << 30
BLANKS = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The 128-bit hash of a trimmed, lower-cased line, or None if it is too short to count."""
    key = line.strip(BLANKS)
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key.lower())


def document_keys(text: bytes | None, min_chars: int) -> set[bytes]:
    keys = {line_key(x, min_chars) for x in (text or b"").split(b"\n")}
    keys.discard(None)
    return keys


def _positions(keys: list[bytes], bits: int) -> np.ndarray:
    """Two filter positions for each key."""
    halves = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
    return (halves % np.uint64(bits)).astype(np.int64)


def _known(bitmap: np.ndarray, at: np.ndarray) -> np.ndarray:
    return ((bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=1)


def _add(bitmap: np.ndarray, at: np.ndarray) -> None:
    at = at.ravel()
    np.bitwise_or.at(bitmap, at >> 3, np.left_shift(1, at & 7).astype(np.uint8))


def seen_twice_filter(docs: DataFrame, bits: int, min_chars: int) -> np.ndarray:
    """The merged filter of lines that may occur in two or more documents."""
    def fill(batches):
        once, twice = np.zeros((2, bits // 8), np.uint8)
        for batch in batches:
            keys = [k for text in batch.column("text").to_pylist() for k in document_keys(text, min_chars)]
            if not keys:
                continue
            at, counts = np.unique(_positions(keys, bits), axis=0, return_counts=True)
            _add(twice, at[(counts > 1) | _known(once, at)])
            _add(once, at)
        return np.stack([once, twice])

    slices = merged_sketch(docs.select("text"), fill,
                           combine=lambda x, y: np.stack([x[0] | y[0], x[1] | y[1] | (x[0] & y[0])]),
                           finish=lambda x: x[1])
    return assemble(slices, bits // 8, SLICE_BYTES)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """Drop long lines found in ``min_documents`` or more documents, except in the largest ``doc_id``.

    Lines are compared trimmed of white space and with A-Z lower-cased; shorter
    lines always stay.  Returns the input's rows and columns with the new
    ``text``, ``n_lines`` and ``n_dropped``, which replace columns of these names.
    A null or empty text is one empty line; documents without an id keep all
    their lines, and rows that repeat an id count as one document.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped", "drops").withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("binary")})
    bits = power_of_two(FILTER_BITS_PER_DOCUMENT * count_rows(docs), 8 * SLICE_BYTES, MAX_FILTER_BITS)
    repeated = spark.sparkContext.broadcast(seen_twice_filter(docs, bits, min_chars))

    def suspects(batches):
        for batch in batches:
            ids, keys = [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                own = list(document_keys(text, min_chars))
                ids += [doc] * len(own)
                keys += own
            if keys:
                known = pa.array(_known(repeated.value, _positions(keys, bits)))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()).filter(known),
                                                  pa.array(keys, pa.binary()).filter(known)], ["doc_id", "key"])

    found = docs.where("doc_id is not null").mapInArrow(suspects, "doc_id long, key binary").distinct()
    shared = (found.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper"))
              .where(F.col("n") >= min_documents).drop("n"))
    drops = (found.join(shared, "key").where("doc_id < keeper")
             .groupBy("doc_id").agg(F.collect_list("key").alias("drops")))

    def rewrite(batches):
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, keys in zip(batch.column("text").to_pylist(), batch.column("drops").to_pylist()):
                own = (text or b"").split(b"\n")
                gone = set(keys or ())
                kept = [x for x in own if line_key(x, min_chars) not in gone] if gone else own
                texts.append(b"\n".join(kept))
                lines.append(len(own))
                dropped.append(len(own) - len(kept))
            columns = dict(zip(batch.schema.names, batch.columns)) | {
                "text": pa.array(texts, pa.binary()), "n_lines": pa.array(lines, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
            del columns["drops"]
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    joined = docs.join(drops, "doc_id", "left").select(*docs.columns, "drops")
    done = joined.mapInArrow(rewrite, StructType([
        *docs.schema, StructField("n_lines", LongType()), StructField("n_dropped", LongType())]))
    return done.withColumn("text", F.col("text").cast("string"))


def line_report(docs: DataFrame) -> DataFrame:
    """Per document: its lines, how many were dropped, and the SHA-256 of what is left."""
    kept = drop_repeated_lines(docs.select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
