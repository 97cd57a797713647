"""Helpers shared by the corpus operators: documents, words, stored tables and merged sketches."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.sources.tables import read_table

SLICE_BYTES = 1 << 16


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def texts_as_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the UTF-8 bytes of ``text``; other columns are dropped, whatever their names."""
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("binary").alias("text"))


def split_words(text: bytes | None, lower: bool = True) -> list[bytes]:
    """Runs of anything but ASCII white space; ``bytes.lower`` changes only A-Z."""
    if not text:
        return []
    return (text.lower() if lower else text).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def power_of_two(least: int, low: int, high: int) -> int:
    return min(high, max(low, 1 << max(0, int(least) - 1).bit_length()))


def merged_sketch(rows: DataFrame, make: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
                  combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
                  finish: Callable[[np.ndarray], np.ndarray]) -> list[tuple[int, bytes]]:
    """Build one byte sketch per partition of ``rows`` and merge them slice by slice.

    ``make`` returns a (layers, bytes) array for a partition.  Its slices travel
    compressed, so sparse sketches are small; each slice is merged by one task,
    which holds only that slice.  ``finish`` reduces a merged slice to the bytes
    to keep.  The result, whose size is that of the finished sketch, comes back
    as (slice number, bytes).
    """
    def per_partition(batches):
        sketch = make(batches)
        step = SLICE_BYTES
        for i in range(0, sketch.shape[1], step):
            part = np.ascontiguousarray(sketch[:, i:i + step])
            if part.any():
                yield pa.RecordBatch.from_pydict({"slice": pa.array([i // step], pa.int32()),
                                                  "layers": pa.array([len(part)], pa.int32()),
                                                  "data": pa.array([zlib.compress(part.tobytes(), 1)], pa.binary())})

    def merge(batches):
        kept: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, layers, data in zip(*(c.to_pylist() for c in batch.columns)):
                part = np.frombuffer(zlib.decompress(data), np.uint8).reshape(layers, -1)
                kept[number] = combine(kept[number], part) if number in kept else part
        for number, part in kept.items():
            done = finish(part)
            if done.any():
                yield pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int32()),
                                                  "data": pa.array([zlib.compress(done.tobytes(), 1)], pa.binary())})

    parts = rows.mapInArrow(per_partition, "slice int, layers int, data binary")
    merged = parts.repartition("slice").mapInArrow(merge, "slice int, data binary")
    # Fetched by one job; a local iterator starts one for every partition.
    numbers, data = merged.toArrow().columns
    return [(number.as_py(), zlib.decompress(part.as_buffer())) for number, part in zip(numbers, data)]


def assemble(slices: list[tuple[int, bytes]], total_bytes: int, slice_bytes: int) -> np.ndarray:
    out = np.zeros(total_bytes, np.uint8)
    for number, data in slices:
        out[number * slice_bytes:number * slice_bytes + len(data)] = np.frombuffer(data, np.uint8)
    return out


def count_rows(df: DataFrame) -> int:
    return df.select(F.count(F.lit(1))).first()[0]
