"""Phrases whose words occur together more often than apart.

Words are numbered by frequency within all languages, so that the most frequent
pairs of numbers fill a small corner of the table of all pairs.  Each
task cuts that table into tiles.  Tiles with many pairs are counted by direct address
in a dense array, the others by sorting.  The frequent pairs are then numbered
by frequency themselves and the texts written again in those numbers, where two
numbers side by side are a phrase of three words, and so on.  A
phrase can only be frequent if both phrases it consists of are, so rare ones
never come back.

Only the ``NUMBERED`` most frequent words or phrases of a length get such small numbers, so the
table that every task needs has a bounded size.  If there are more frequent ones,
all others are known by a 61-bit hash instead and counted by sorting.

Odd rows: a null text counts as empty, a null language as ``und``.  Every row
counts, also repeated ones.  An empty table gives no phrases.  Only the columns
``text`` and ``lang`` are used.
"""

from __future__ import annotations

from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.common import mix
from shoppulse.sources.intermediate import discard, stored

LONGEST = 5
LEAST = 100
TOP = 2000
NUMBERED = 1 << 18
TILE_BITS = 10
DENSE = 1 << 15  # pairs that make a tile of 2^20 cells worth a dense array
BLOCK = 1 << 19  # numbers counted at once
# Numbers in a stored row.  Parquet and Arrow hold thousands of rows at once, whatever their size.
ROW = 1 << 11
ROWS = 1 << 8  # written at once
HELD_WORDS = 1 << 18
SALTS = 64

SPARK_SEED = 42  # of Spark's xxhash64, which hashes words in the same way
# Lower-case A-Z and turn what ends a piece into a full stop, which no word can contain.
PIECE_END = b".,;:!?\n\x0b\x0c\r"
FOLD = bytes(0x2E if c in PIECE_END else c + 32 if 65 <= c <= 90 else c for c in range(256))


def piece_words(text: bytes | None) -> list[bytes]:
    """The words of a text, with a full stop between its pieces."""
    return (text or b"").translate(FOLD).replace(b".", b" . ").split()


def _count_words(batches):
    counts: dict[str, Counter] = {}

    def emit():
        for lang, words in counts.items():
            total = sum(words.values()) - words.pop(b".", 0)
            items = [*words.items(), (b"", total)]
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(items), pa.string()),
                                              "word": pa.array([w for w, _ in items], pa.binary()),
                                              "n": pa.array([n for _, n in items], pa.int64())})
        counts.clear()

    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            counts.setdefault(lang, Counter()).update(piece_words(text))
        if sum(map(len, counts.values())) > HELD_WORDS:
            yield from emit()
    yield from emit()


class Numbers:
    """Numbers of words or phrases by their codes: the most frequent one is 0."""

    def __init__(self, codes: np.ndarray, complete: bool):
        self.order = np.argsort(codes)
        self.codes = codes[self.order]
        self.complete = complete  # no frequent code is missing

    def of(self, codes: np.ndarray) -> np.ndarray:
        """The number of each code; -1 if it is rare, or a hash if that isn't known."""
        other = np.full(len(codes), -1) if self.complete else (mix(codes.view(np.uint64)) >> np.uint64(3)).view(np.int64) | 1 << 61
        if not len(self.codes):
            return other
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.order[at], other)


def number_by_frequency(counted: DataFrame, numbered: int) -> Numbers:
    """Numbers for the most frequent of ``code, n``."""
    top = counted.orderBy(F.desc("n"), "code").select("code").limit(numbered + 1).toPandas()["code"].to_numpy(np.int64)
    return Numbers(top[:numbered], len(top) <= numbered)


def _pair_codes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    small = (a < 1 << 31) & (b < 1 << 31)
    hashed = (mix(mix(a.view(np.uint64)) + b.view(np.uint64)) >> np.uint64(2)).view(np.int64) | 1 << 62
    return np.where(small, a << 31 | b, hashed)


def _blocks(arrays, size: int = BLOCK):
    held, length = [], 0
    for array in arrays:
        held.append(array)
        length += len(array)
        if length >= size:
            yield np.concatenate(held)
            held, length = [], 0
    if held:
        yield np.concatenate(held)


def _written(arrays):
    rows: list[tuple[bool, int, bytes]] = []

    def emit():
        small, size, ids = zip(*rows)
        rows.clear()
        return pa.RecordBatch.from_pydict({"small": small, "size": pa.array(size, pa.int32()), "ids": pa.array(ids, pa.binary())})

    for block in _blocks(arrays, ROW):
        small = not len(block) or block.max() < 1 << 31
        data = block.astype(np.int32 if small else np.int64).tobytes()
        rows.append((bool(small), len(data), pa.compress(data, "zstd", asbytes=True)))
        if len(rows) == ROWS:
            yield emit()
    if rows:
        yield emit()


def _read(batches):
    for batch in batches:
        for small, size, ids in zip(*batch.columns):
            data = pa.decompress(ids.as_buffer(), size.as_py(), "zstd")
            yield np.frombuffer(data, np.int32 if small.as_py() else np.int64).astype(np.int64)


WRITTEN = "small boolean, size int, ids binary"


def write_in_numbers(texts: DataFrame, numbers: Numbers) -> DataFrame:
    """The texts as word numbers, with -1 for rare words and the ends of pieces."""
    def hashes(batches):
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                seed = xxhash.xxh64_intdigest(lang.encode(), SPARK_SEED)
                words = piece_words(text)
                codes = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(seed)), np.uint64, len(words)).view(np.int64)
                ids = numbers.of(codes)
                ids[codes == np.uint64(xxhash.xxh64_intdigest(b".", seed)).view(np.int64)] = -1
                yield np.append(ids, -1)

    return texts.mapInArrow(lambda batches: _written(hashes(batches)), WRITTEN)


def _neighbours(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
    return at, ids[at], ids[at + 1]


def write_in_phrases(written: DataFrame, numbers: Numbers) -> DataFrame:
    """Replace each number by that of the phrase which it begins with the next one."""
    def longer(batches):
        for ids in _read(batches):
            at, a, b = _neighbours(ids)
            out = np.full(len(ids), -1)
            out[at] = numbers.of(_pair_codes(a, b))
            yield out

    return written.mapInArrow(lambda batches: _written(longer(batches)), WRITTEN)


def _sum_equal(parts: list[np.ndarray]) -> np.ndarray:
    """Rows ``a, b, n`` added up by (a, b)."""
    rows = np.concatenate(parts, axis=1)
    rows = rows[:, np.lexsort((rows[1], rows[0]))]
    new = np.flatnonzero(np.r_[True, (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])])
    return np.stack([rows[0, new], rows[1, new], np.add.reduceat(rows[2], new)]) if rows.size else rows


def count_block(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Count pairs by tiles: ``a, b, n`` of dense tiles, and of all others sorted."""
    side = NUMBERED >> TILE_BITS
    within = (a < NUMBERED) & (b < NUMBERED)
    tile = ((a[within] >> TILE_BITS) * side + (b[within] >> TILE_BITS)).astype(np.uint16)
    sizes = np.bincount(tile, minlength=side * side)
    dense = np.flatnonzero(sizes >= DENSE)
    parts = []
    rest = ~within
    rest[within] = sizes[tile] < DENSE
    order = np.argsort(tile, kind="stable")
    starts = np.cumsum(sizes) - sizes
    low = (1 << TILE_BITS) - 1
    cell = ((a[within] & low) << TILE_BITS | (b[within] & low))[order]
    for t in dense:
        counts = np.bincount(cell[starts[t]:starts[t] + sizes[t]])
        hit = np.flatnonzero(counts)
        parts.append(np.stack([(t // side << TILE_BITS) + (hit >> TILE_BITS), (t % side << TILE_BITS) + (hit & low), counts[hit]]))
    if rest.any():
        parts.append(_sum_equal([np.stack([a[rest], b[rest], np.ones(int(rest.sum()), np.int64)])]))
    return parts


def count_pairs(written: DataFrame) -> DataFrame:
    """``a, b, n``: how often each two numbers stand side by side, counted by task."""
    def count(batches):
        held: list[np.ndarray] = []
        for ids in _blocks(_read(batches)):
            _, a, b = _neighbours(ids)
            held += count_block(a, b)
            if sum(p.shape[1] for p in held) > BLOCK:
                held = [_sum_equal(held)]
                if held[0].shape[1] > BLOCK // 2:
                    yield from emit(held.pop())
        if held:
            yield from emit(_sum_equal(held))

    def emit(rows):
        for i in range(0, rows.shape[1], 1 << 16):
            yield pa.RecordBatch.from_pydict(dict(zip("abn", rows[:, i:i + (1 << 16)])))

    return written.mapInArrow(count, "a long, b long, n long")


def _with_code(pairs: DataFrame) -> DataFrame:
    def add(batches):
        for batch in batches:
            a, b = (batch.column(i).to_numpy() for i in range(2))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_pair_codes(a, b))], [*batch.schema.names, "code"])

    return pairs.mapInArrow(add, "a long, b long, n long, code long")


def _with_id(rows: DataFrame, numbers: Numbers) -> DataFrame:
    """Add the ``id`` under which the written texts know a ``code``."""
    ids = rows.select("code").mapInArrow(lambda batches: (
        pa.RecordBatch.from_arrays([b.column(0), pa.array(numbers.of(b.column(0).to_numpy()))], ["code", "id"]) for b in batches),
        "code long, id long")
    return rows.join(ids, "code").drop("code")


def _longer_phrases(pairs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Spell out pairs of overlapping phrases, with the counts of all their beginnings and ends."""
    first = shorter.select(F.col("id").alias("a"), "lang", F.col("phrase").alias("begin"), F.col("n").alias("n_a"), "begins")
    rest = shorter.select(F.col("id").alias("b"), F.substring_index("phrase", " ", -1).alias("last"), F.col("n").alias("n_b"), "ends")
    return pairs.join(first, "a").join(rest, "b").select(
        "id", "lang", F.concat_ws(" ", "begin", "last").alias("phrase"), "n",
        F.concat("begins", F.array("n_a")).alias("begins"), F.concat("ends", F.array("n_b")).alias("ends"), "a", "b")


def _scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """The weakest cut of each phrase: ``l, r, score``."""
    big = lambda c: c.cast("decimal(19,0)")
    words = F.size("begins")

    def cut(left, i):  # after i + 1 words
        right = F.element_at("ends", (words - i).cast("int"))
        exact = F.lit(1000).cast("decimal(4,0)") * big(F.col("a_count")) * big(F.col("total"))
        return F.struct(F.call_function("div", exact, big(left) * big(right)).alias("score"), i.alias("k"), left.alias("l"), right.alias("r"))

    weakest = F.array_min(F.transform("begins", cut))
    return (phrases.withColumnRenamed("n", "a_count").join(totals, "lang").withColumn("cut", weakest)
            .select("lang", "phrase", F.col("a_count").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), F.col("cut.score").cast("long").alias("score")))


def best_by_language(phrases: DataFrame, top: int) -> DataFrame:
    """Rank within each language, first in salted parts so that no task ranks a whole large language."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))
    few = phrases.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).withColumn("rank", part).where(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP, numbered: int = NUMBERED) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases of 2 to ``longest`` words.

    A phrase occurs ``a`` times, at least ``least``.  Cut in two it has parts that occur
    ``l`` and ``r`` times; its score is 1000 a n / (l r) at its weakest cut, where n is
    the number of words in the language.  A phrase that only occurs inside a longer one is left out.
    """
    texts = docs.select(F.coalesce(docs["lang"], F.lit("und")).alias("lang"), docs["text"].cast("binary").alias("text"))
    counts = stored(texts.mapInArrow(_count_words, "lang string, word binary, n long").groupBy("lang", "word")
                    .agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.octet_length("word") == 0)), "words")
    totals = counts.where(F.octet_length("word") == 0).select("lang", F.col("n").alias("total"))
    words = counts.where(F.octet_length("word") > 0).select(
        F.xxhash64("lang", "word").alias("code"), "lang", F.col("word").cast("string").alias("phrase"), "n")
    numbers = number_by_frequency(words, numbered)
    none = F.array().cast("array<long>")
    phrases = stored(_with_id(words, numbers).withColumns({"begins": none, "ends": none}), "phrases")
    written = stored(write_in_numbers(texts, numbers), "numbers")
    found = None
    for length in range(2, longest + 1):
        pairs = count_pairs(written).groupBy("a", "b").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        pairs = stored(_with_code(pairs), "pairs")
        numbers = number_by_frequency(pairs, numbered)
        longer = stored(_longer_phrases(_with_id(pairs, numbers), phrases), "phrases")
        if length > 2:
            inside = longer.select(F.explode(F.array(F.when(F.col("n") == F.element_at("begins", -1), F.col("a")),
                                                     F.when(F.col("n") == F.element_at("ends", -1), F.col("b")))).alias("id"))
            free = _scored(phrases.join(inside, "id", "left_anti"), totals)
            found = free if found is None else found.union(free)
        if length < longest:
            before, written = written, stored(write_in_phrases(written, numbers), "numbers")
            discard(before)
        phrases = longer
    discard(written)
    last = _scored(phrases, totals)
    return best_by_language(last if found is None else found.union(last), top)
