"""Removal of long word sequences that already occur in an earlier document.

A window of ``size`` words is known by its fingerprint: the smallest hash among
the runs of ``RUN`` words inside it.  Equal windows have equal fingerprints, and
neighbouring windows mostly share theirs, so a document falls into few stretches
of windows with one fingerprint.  Each partition counts in how many of its
documents a fingerprint occurs in a count-min sketch; the merged counts can only
be too high.  Only stretches whose fingerprint is counted at least twice go on:

1. Equal stretches are grouped exactly.  All but those in the smallest
   ``doc_id`` are repeats as a whole, which settles most windows of copies.
2. Windows can also repeat between different stretches, where a passage starts
   or ends.  Those of one document for each stretch, and only where several
   stretches have one fingerprint, are grouped exactly, window by window.

Both choices of step 2 are made with sketches that err towards more windows, so
no repeat is lost.  The sketches' size follows the number of documents up to
``MAX_COUNTERS``; a crowded sketch sends more windows to the exact steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.common import (SLICE_BYTES, assemble, count_rows, merged_sketch, mix,
                                  power_of_two, split_words, texts_as_bytes, word_hashes)
from shoppulse.sources.intermediate import stored

RUN = 8
ROWS = 2
COUNTERS_PER_DOCUMENT = 256
MAX_COUNTERS = 1 << 27
BATCH_ROWS = 200_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
OTHER_FACTOR = np.uint64(0xC2B2AE3D27D4EB4F)
STRETCH = "head long, tail long, n int, fingerprint long, doc_id long, text_id long, start int"
WINDOW = "head long, tail long, doc_id long, text_id long, start int"


def run_hashes(h: np.ndarray, length: int, factor: np.uint64) -> np.ndarray:
    """Hash every run of ``length`` words by doubling: a run is two shorter ones side by side."""
    out, done, power = h, 1, np.array([factor])  # one element: array products wrap around silently
    total, size = None, 0
    while length:
        if length & 1:
            total = out if total is None else total[:len(total) - done] * power + out[size:size + len(total) - done]
            size += done
        length >>= 1
        if length:
            out = out[:-done] * power + out[done:]
            done *= 2
            power = power * power
    return mix(total)


def window_fingerprints(h: np.ndarray, size: int) -> np.ndarray:
    """The smallest run hash within each window, from the hashes of a document's words."""
    runs = run_hashes(h, min(RUN, size), FACTOR)
    span, done = size - min(RUN, size) + 1, 1
    while done < span:
        step = min(done, span - done)
        runs = np.minimum(runs[:-step], runs[step:])
        done += step
    return runs


def window_hashes(h: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of each window."""
    return run_hashes(h, size, FACTOR).view(np.int64), run_hashes(mix(h), size, OTHER_FACTOR).view(np.int64)


def stretches(fingerprints: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each stretch of up to ``size`` neighbouring windows with one fingerprint.

    With that limit the first and the last window together hold all words of the stretch.
    """
    at = np.arange(len(fingerprints))
    new = np.concatenate([[True], fingerprints[1:] != fingerprints[:-1]])
    start = np.flatnonzero((at - np.maximum.accumulate(np.where(new, at, 0))) % size == 0)
    return start, np.diff(start, append=len(fingerprints))


def _cells(keys: np.ndarray, counters: int) -> np.ndarray:
    """A counter in each of the sketch's rows."""
    mask = np.uint64(counters - 1)
    return np.stack([keys & mask, (keys >> np.uint64(32)) & mask]).astype(np.int64)


def counted(rows: DataFrame, keys: Callable[[pa.RecordBatch], Iterable[np.ndarray]], least: int,
            counters: int) -> np.ndarray:
    """For each row of the merged count-min sketch of ``keys``, the bits of counters that reached ``least`` (1 or 2)."""
    def count(batches):
        sketch = np.zeros((ROWS, counters), np.uint8)
        for batch in batches:
            for some in keys(batch):
                for row, cells in zip(sketch, _cells(some, counters)):
                    at, times = np.unique(cells, return_counts=True)
                    row[at] = np.minimum(row[at] + times, 2)
        return sketch

    slices = merged_sketch(rows, count, combine=lambda x, y: np.minimum(x + y, 2),
                           finish=lambda x: np.packbits(x >= least, axis=1, bitorder="little").ravel())
    width = SLICE_BYTES // 8
    both = assemble(slices, ROWS * counters // 8, ROWS * width).reshape(-1, ROWS, width)
    return np.ascontiguousarray(both.transpose(1, 0, 2)).reshape(ROWS, -1)


def is_counted(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys have all their counters set in the bits that ``counted`` returns."""
    first, second = ((row[at >> 3] >> (at & 7).astype(np.uint8)) & 1 for row, at in zip(bits, _cells(keys, len(bits[0]) * 8)))
    return (first & second).astype(bool)


def stretch_keys(head: np.ndarray, tail: np.ndarray, doc: np.ndarray | int) -> np.ndarray:
    """One hash for a stretch in a document."""
    doc = np.atleast_1d(np.asarray(doc, np.int64)).view(np.uint64)
    return mix(mix(head.view(np.uint64) + doc * FACTOR) + tail.view(np.uint64))


def remove_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """Remove every word covered by a window of ``size`` words that also starts in a smaller ``doc_id``.

    Windows are judged on the input, not on what is left.  Returns ``doc_id,
    text, n_words, n_removed``, one row per input row; the kept words are joined
    by one space.  Null texts and texts without words are empty.  Rows without an
    id keep all words, and rows that repeat an id count as one document.
    """
    spark = docs.sparkSession
    docs = texts_as_bytes(docs).withColumn("text_id", F.xxhash64("text"))
    with_id = docs.where("doc_id is not null")
    counters = power_of_two(COUNTERS_PER_DOCUMENT * count_rows(docs), SLICE_BYTES, MAX_COUNTERS)

    def long_texts(batch):
        """Id, text id, word hashes and window fingerprints of each text that has a window."""
        for doc, text_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_id", "text"))):
            words = split_words(text, lower=False)
            if len(words) >= size:
                h = word_hashes(words)
                yield doc, text_id, h, window_fingerprints(h, size)

    repeated = spark.sparkContext.broadcast(
        counted(docs, lambda batch: (np.unique(f) for *_, f in long_texts(batch)), 2, counters))

    def find_stretches(batch):
        for doc, text_id, h, f in long_texts(batch):
            start, n = stretches(f, size)
            hit = is_counted(repeated.value, f[start])
            if hit.any():
                start, n = start[hit], n[hit]
                a, b = window_hashes(h, size)
                yield (a[start], b[start + n - 1], n, f[start].view(np.int64), np.full(len(n), doc),
                       np.full(len(n), text_id), start)

    found = stored(with_id.mapInArrow(lambda batches: _rows(map(find_stretches, batches), STRETCH), STRETCH), "stretches")
    same = ["head", "tail", "n", "fingerprint"]
    distinct = stored(found.groupBy(*same).agg(F.min("doc_id").alias("first")), "distinct-stretches")
    copied = found.join(distinct, same).where("first < doc_id").select("doc_id", "text_id", "start", "n")

    def column(batch, name):
        return batch.column(name).to_numpy(zero_copy_only=False)

    shared = spark.sparkContext.broadcast(counted(
        distinct.select("fingerprint"), lambda batch: [column(batch, "fingerprint").view(np.uint64)], 2, counters))
    chosen = spark.sparkContext.broadcast(counted(
        distinct.select("head", "tail", "first"),
        lambda batch: [stretch_keys(*(column(batch, c) for c in ("head", "tail", "first")))], 1, counters))

    def find_windows(batch):
        for doc, text_id, h, f in long_texts(batch):
            start, n = stretches(f, size)
            hit = is_counted(repeated.value, f[start]) & is_counted(shared.value, f[start])
            if hit.any():
                start, n = start[hit], n[hit]
                a, b = window_hashes(h, size)
                hit = is_counted(chosen.value, stretch_keys(a[start], b[start + n - 1], doc))
                start, n = start[hit], n[hit]
                at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
                yield a[at], b[at], np.full(len(at), doc), np.full(len(at), text_id), at

    windows = stored(with_id.mapInArrow(lambda batches: _rows(map(find_windows, batches), WINDOW), WINDOW), "windows")
    first = (windows.groupBy("head", "tail").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first < last").drop("last"))
    single = (windows.join(first, ["head", "tail"]).where("first < doc_id")
              .select("doc_id", "text_id", "start", F.lit(1).alias("n")))
    covered = (copied.unionByName(single).groupBy("doc_id", "text_id")
               .agg(F.collect_list("start").alias("starts"), F.collect_list(F.col("start") + F.col("n")).alias("ends")))

    def rewrite(batches):
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            for text, starts, ends in zip(batch.column("text").to_pylist(), batch.column("starts"), batch.column("ends")):
                words = split_words(text, lower=False)
                n_words.append(len(words))
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, np.int32)
                    np.add.at(change, starts.values.to_numpy(zero_copy_only=False), 1)
                    np.add.at(change, ends.values.to_numpy(zero_copy_only=False) + size - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()), pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    done = docs.join(covered, ["doc_id", "text_id"], "left").mapInArrow(
        rewrite, "doc_id long, text binary, n_words long, n_removed long")
    return done.withColumn("text", F.col("text").cast("string"))


def _rows(found: Iterable[Iterable[tuple[np.ndarray, ...]]], schema: str) -> Iterator[pa.RecordBatch]:
    """What was found in each text, as batches of ``BATCH_ROWS`` or slightly more rows with the columns of ``schema``."""
    names, types = zip(*(c.split() for c in schema.split(", ")))
    kinds = [{"long": pa.int64(), "int": pa.int32()}[t] for t in types]
    parts, held = [], 0

    def batch():
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)).cast(k) for x, k in zip(zip(*parts), kinds)],
                                          list(names))

    for part in chain.from_iterable(found):
        parts.append(part)
        held += len(part[0])
        if held >= BATCH_ROWS:
            yield batch()
            parts, held = [], 0
    if parts:
        yield batch()


def passage_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, how many were removed, and the SHA-256 of what is left."""
    kept = remove_repeated_passages(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
