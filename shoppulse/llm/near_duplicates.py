"""Near-duplicate documents by bottom-k sketches.

One hash function maps every shingle to 64 bits; a document's sketch is its
``SKETCH`` smallest values.  Documents with equal shingle sets form a class, and
only one member of each class is compared.

* Inverted lists are kept for pairs of values that are neighbours in a sketch,
  of which each document files its ``LISTS`` smallest.  Two documents with a
  similarity of 0.8 miss all common lists with a probability below 0.001, and
  much closer ones practically never.
* A list of any length yields few pairs: every member is paired with the list's
  first ``PIVOTS`` members only, in one order that holds for all lists.
* The sketch of the union (the smallest values of both sketches) estimates each
  pair's similarity; pairs that may matter are computed exactly on full sets.
* Some links avoid all pivots, so what the pivots leave apart is compared as well.
  Similar documents share one of the rarest values of their sketches.  Lists by
  those values join documents of different groups that may be similar to
  neighbourhoods, and all of a neighbourhood's documents in different groups are
  compared exactly, in blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.common import (SLICE_BYTES, assemble, count_rows, merged_sketch, mix,
                                  power_of_two, split_words, texts_as_bytes, word_hashes)
from shoppulse.operators.components import connected_components
from shoppulse.sources.intermediate import stored

SKETCH = 64
LISTS = 12
PIVOTS = 6
BLOCK = 256
#: In percent, over three standard deviations of an estimate at a similarity of 0.8.
ESTIMATE_MARGIN = 18
MAX_FILTER_BITS = 1 << 30
MAX_TABLE_BYTES = 1 << 25
#: Bits of the map that stands for a sketch where many are compared.
MAP_BITS = 256
COLUMNS_AT_ONCE = 4096
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles of ``size`` words.

    A text with fewer words is one shingle; one without words has none.
    """
    words = split_words(text)
    if not words:
        return np.empty(0, np.uint64)
    h = word_hashes(words)
    n = max(1, len(h) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(min(size, len(h))):
        total = total * FACTOR + h[i:i + n]
    return np.unique(mix(total + np.uint64(min(size, len(h)))))


def list_keys(sketch: np.ndarray) -> np.ndarray:
    """The lists in which a sketch is filed."""
    if len(sketch) < 2:
        return sketch
    return np.unique(mix(sketch[:-1] * FACTOR + sketch[1:]))[:LISTS]


def union_estimate(a: np.ndarray, b: np.ndarray) -> float:
    """The share of common values in the sketch of the union of both sets."""
    size = SKETCH if max(len(a), len(b)) >= SKETCH else len(a) + len(b)
    both = np.union1d(a, b)[:size]
    common = np.intersect1d(a, b, assume_unique=True)
    return float((common <= both[-1]).sum() / len(both))


def _as_sets(column) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in column.to_pylist()]


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, digest`` (of the whole set) and ``sketch``; input as from ``texts_as_bytes``."""
    def sketch(batches):
        for batch in batches:
            sets = [shingle_set(x, size) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in sets], pa.binary()),
                 pa.array([x[:SKETCH].tobytes() for x in sets], pa.binary())],
                ["doc_id", "n_shingles", "digest", "sketch"])

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, sketch binary")


def listed_pairs(reps: DataFrame) -> DataFrame:
    """Candidate pairs ``doc, pivot`` from the inverted lists of ``doc_id, sketch``."""
    def file(batches):
        for batch in batches:
            keys = [list_keys(x) for x in _as_sets(batch.column("sketch"))]
            if keys:
                docs = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), [len(x) for x in keys])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(docs)],
                                                 ["key", "doc"])

    lists = reps.select("doc_id", "sketch").mapInArrow(file, "key long, doc long")
    lists = lists.withColumn("place", F.struct(F.xxhash64("doc").alias("rank"), "doc"))
    # Ranked before the shuffle, so a very common key sends few rows, and a join that Spark can split brings them to the others.
    number = F.row_number().over(Window.partitionBy("key").orderBy("place"))
    pivots = lists.withColumn("number", number).where(F.col("number") <= PIVOTS).select("key", F.col("place").alias("pivot_place"))
    return (lists.join(pivots, "key").where("place > pivot_place")
            .select("doc", F.col("pivot_place.doc").alias("pivot")).distinct())


def id_filter(ids: DataFrame) -> np.ndarray:
    """A Bloom filter of the ids in ``doc_id``, of bounded size."""
    bits = power_of_two(16 * count_rows(ids), 8 * SLICE_BYTES, MAX_FILTER_BITS)

    def fill(batches):
        known = np.zeros((1, bits // 8), np.uint8)
        for batch in batches:
            for at in _id_positions(batch.column("doc_id"), bits):
                np.bitwise_or.at(known[0], at >> 3, np.left_shift(1, at & 7).astype(np.uint8))
        return known

    return assemble(merged_sketch(ids, fill, np.bitwise_or, lambda x: x[0]), bits // 8, SLICE_BYTES)


def _id_positions(ids, bits: int) -> list[np.ndarray]:
    h = mix(ids.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) + FACTOR)
    return [(x & np.uint64(bits - 1)).astype(np.int64) for x in (h, h >> np.uint64(32))]


def _attach(pairs: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Add ``column`` of both documents of each pair, as ``x`` and ``y``."""
    return (pairs.join(rows.select(F.col("doc_id").alias("doc"), F.col(column).alias("x")), "doc")
            .join(rows.select(F.col("doc_id").alias("pivot"), F.col(column).alias("y")), "pivot"))


def likely_pairs(pairs: DataFrame, reps: DataFrame, least: float) -> DataFrame:
    def keep(batches):
        for batch in batches:
            good = [union_estimate(a, b) >= least for a, b in zip(_as_sets(batch.column("x")), _as_sets(batch.column("y")))]
            yield batch.select(["doc", "pivot"]).filter(pa.array(good, pa.bool_()))

    return _attach(pairs, reps, "sketch").select("doc", "pivot", "x", "y").mapInArrow(keep, "doc long, pivot long")


def exact_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``doc, pivot, common, total``: sizes of the intersection and union of the full sets."""
    def measure(batches):
        for batch in batches:
            a, b = _as_sets(batch.column("x")), _as_sets(batch.column("y"))
            common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)], np.int64)
            total = np.array([len(x) + len(y) for x, y in zip(a, b)], np.int64) - common
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("pivot"), pa.array(common), pa.array(total)],
                                             ["doc", "pivot", "common", "total"])

    return _attach(pairs, sets, "shingles").select("doc", "pivot", "x", "y").mapInArrow(
        measure, "doc long, pivot long, common long, total long")


def full_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``doc_id, shingles`` of the documents in ``ids``."""
    # The filter drops most other documents before their texts are hashed, and no text is shuffled.
    wanted = docs.sparkSession.sparkContext.broadcast(id_filter(ids))

    def whole_sets(batches):
        known = wanted.value
        for batch in batches:
            at = _id_positions(batch.column("doc_id"), 8 * len(known))
            batch = batch.filter(pa.array(np.logical_and(*[(known[x >> 3] >> (x & 7).astype(np.uint8)) & 1 for x in at])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array([shingle_set(x, size).tobytes() for x in batch.column("text").to_pylist()], pa.binary())],
                ["doc_id", "shingles"])

    return stored(docs.where("doc_id is not null").mapInArrow(whole_sets, "doc_id long, shingles binary")
                  .join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "shingles")


def value_counts(reps: DataFrame) -> np.ndarray:
    """How many sketches hold a value, in a table of bounded size where values may share a place."""
    total = power_of_two(SKETCH * count_rows(reps), SLICE_BYTES, MAX_TABLE_BYTES)

    def count(batches):
        table = np.zeros(total // 4, np.uint32)
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64)
            np.add.at(table, _places(values, len(table)), np.uint32(1))
        return table.view(np.uint8)[None]

    add = lambda a, b: (a.view(np.uint32) + b.view(np.uint32)).view(np.uint8)
    return assemble(merged_sketch(reps.select("sketch"), count, add, lambda x: x[0]), total, SLICE_BYTES).view(np.uint32)


def _places(values: np.ndarray, size: int) -> np.ndarray:
    return (mix(values) & np.uint64(size - 1)).astype(np.int64)


def rare_lists(reps: DataFrame, percent: int) -> DataFrame:
    """``key, doc, label, room, bits``: each sketch of ``doc_id, label, sketch`` in the lists of its rarest values.

    Two sketches that have ``percent`` of their values in common share a list.
    ``room`` is how many values a sketch may have that the other lacks, and
    ``bits`` has a bit set for each value.
    """
    table = reps.sparkSession.sparkContext.broadcast(value_counts(reps))

    def file(batches):
        counts = table.value
        for batch in batches:
            sets = _as_sets(batch.column("sketch"))
            if not sets:
                continue
            sizes = np.array([len(x) for x in sets])
            values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            room = sizes - -(-percent * sizes // 100)
            order = np.lexsort((values, counts[_places(values, len(counts))], owner))
            rank = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            kept = rank <= room[owner]
            bits = np.zeros((len(sets), MAP_BITS), np.uint8)
            bits[owner, _places(values, MAP_BITS)] = 1
            bits = [x.tobytes() for x in np.packbits(bits, axis=1)]
            owner = pa.array(owner[kept])
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[order][kept].view(np.int64)), batch.column("doc_id").take(owner), batch.column("label").take(owner),
                 pa.array(room.astype(np.int32)).take(owner), pa.array(bits, pa.binary()).take(owner)],
                ["key", "doc", "label", "room", "bits"])

    return reps.select("doc_id", "label", "sketch").mapInArrow(file, "key long, doc long, label long, room int, bits binary")


def in_blocks(members: DataFrame) -> DataFrame:
    """Deal ``key, doc, label, ...`` so that any two members of a key with different labels meet in a ``block``.

    A key's most frequent label needs no comparison with itself: its members
    only meet blocks of the others.  Keys with a single label are dropped.
    """
    sizes = (members.groupBy("key", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("key")
             .agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("n")).where("n > most")
             .select("key", "main", F.expr(f"int(ceil(most / {BLOCK}))").alias("mains"),
                     F.expr(f"int(ceil((n - most) / {BLOCK}))").alias("others")))
    own = F.pmod(F.xxhash64("doc"), F.when(F.col("label") == F.col("main"), F.col("mains")).otherwise(F.col("others"))).cast("int")
    blocks = F.expr("""case when label = main then transform(sequence(0, others - 1), x -> struct(own as a, x as b))
        else concat(transform(sequence(0, mains - 1), x -> struct(x as a, own as b)),
                    transform(filter(sequence(0, others - 1), x -> x <> own),
                              x -> struct(mains + least(x, own) as a, greatest(x, own) as b))) end""")
    return (members.join(sizes, "key").withColumn("own", own).withColumn("block", F.explode(blocks))
            .select("block", *members.columns).repartition("key", "block").sortWithinPartitions("key", "block"))


def whole_blocks(batches):
    """Tables of whole blocks, and the number of each row's block, from batches sorted by ``key, block``."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = (pa.concat_tables([rest, table]) if rest is not None else table).combine_chunks()
        if not len(table):
            continue
        number = _block_numbers(table)
        end = int(np.searchsorted(number, number[-1]))
        rest = table.slice(end)
        if end:
            yield table.slice(0, end), number[:end]
    if rest is not None and len(rest):
        yield rest, _block_numbers(rest)


def _block_numbers(table: pa.Table) -> np.ndarray:
    columns = [table.column(x).to_numpy() for x in ("key", "a", "b")]
    return np.concatenate([[0], np.cumsum(np.any([x[1:] != x[:-1] for x in columns], axis=0))])


def neighbourhoods(lists: DataFrame) -> DataFrame:
    """``node, component``: documents that may be similar to one with another label share a component."""
    def join(batches):
        for table, number in whole_blocks(batches):
            doc, label, room = (table.column(x).to_numpy() for x in ("doc", "label", "room"))
            bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64).reshape(len(doc), -1)
            hit = np.zeros(len(doc), bool)
            left = np.arange(len(doc))
            for step in range(1, len(doc)):
                left = left[left + step < len(doc)]
                left = left[number[left] == number[left + step]]
                if not len(left):
                    break
                i = left[label[left] != label[left + step]]
                j = i + step
                both = np.bitwise_count(bits[i] & bits[j]).sum(axis=1, dtype=np.int64)
                lacking = [np.bitwise_count(bits[x]).sum(axis=1, dtype=np.int64) - both <= room[x] for x in (i, j)]
                likely = lacking[0] & lacking[1]
                hit[i[likely]] = hit[j[likely]] = True
            at = np.flatnonzero(hit)
            _, first, group = np.unique(number[at], return_index=True, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(doc[at]), pa.array(doc[at[first]][group])], ["a", "b"])

    rows = in_blocks(lists).select("key", "block.a", "block.b", "doc", "label", "room", "bits")
    return connected_components(rows.mapInArrow(join, "a long, b long"))


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets have in common."""
    values, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    shared = holders > 1
    column = np.where(shared, np.cumsum(shared) - 1, -1)[column]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, int(shared.sum()), COLUMNS_AT_ONCE):
        start, stop = np.searchsorted(column, [first, first + COLUMNS_AT_ONCE])
        has = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        has[owner[start:stop], column[start:stop] - first] = 1
        common += (has @ has.T).astype(np.int64)
    return common


def links_across(members: DataFrame, percent: int) -> DataFrame:
    """``a, b``: the labels of linked documents with different labels, from ``key, doc, label, shingles``."""
    def compare(batches):
        for table, number in whole_blocks(batches):
            label, found = table.column("label").to_numpy(), [np.empty((0, 2), np.int64)]
            starts = np.append(np.flatnonzero(np.diff(number, prepend=-1)), len(number))
            for start, stop in zip(starts[:-1], starts[1:]):
                own = label[start:stop]
                if (own == own[0]).all():
                    continue
                sets = _as_sets(table.column("shingles").slice(start, stop - start))
                common, sizes = common_counts(sets), np.array([len(x) for x in sets])
                linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
                i, j = np.nonzero(linked & (own[:, None] < own))
                found.append(np.unique(np.stack([own[i], own[j]], axis=1), axis=0))
            a, b = np.concatenate(found).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    rows = in_blocks(members).select("key", "block.a", "block.b", "label", "shingles")
    return rows.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns ``doc_id, n_shingles, component_id, kept``, one row per input row:
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the document that has it.  Texts that are null or have no words have no
    shingles and link with nothing.  A row without an id is kept on its own.
    """
    docs = texts_as_bytes(docs)
    all_docs = stored(sketches(docs, shingle_words), "sketches")
    classes = (all_docs.where("doc_id is not null and digest is not null").groupBy("digest")
               .agg(F.min("doc_id").alias("rep"), F.first("sketch").alias("sketch")))
    reps = classes.select(F.col("rep").alias("doc_id"), "sketch")
    likely = max(5, percent - ESTIMATE_MARGIN)
    pairs = stored(likely_pairs(listed_pairs(reps), reps, likely / 100), "pairs")
    ends = stored(pairs.select(F.explode(F.array("doc", "pivot")).alias("doc_id")).distinct(), "compared")
    links = exact_pairs(pairs, full_sets(docs, ends, shingle_words)).where(f"100 * common >= {percent} * total")
    groups = connected_components(links.select(F.col("doc").alias("a"), F.col("pivot").alias("b")))
    labelled = stored(classes.join(groups, F.col("rep") == F.col("node"), "left").select(
        "digest", F.col("rep").alias("doc_id"), F.coalesce("component", "rep").alias("label"), "sketch"), "groups")

    near = stored(neighbourhoods(rare_lists(labelled, likely)), "neighbourhoods")
    sets = full_sets(docs, near.select(F.col("node").alias("doc_id")), shingle_words)
    members = (near.select(F.col("node").alias("doc_id"), F.col("component").alias("key")).join(labelled.select("doc_id", "label"), "doc_id")
               .join(sets, "doc_id").select("key", F.col("doc_id").alias("doc"), "label", "shingles"))
    joined = connected_components(links_across(members, percent))
    named = labelled.join(joined, F.col("label") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "label").alias("component_id"))
    digest = F.when(F.col("doc_id").isNotNull(), F.col("digest"))
    return (all_docs.select("doc_id", "n_shingles", digest.alias("digest")).join(named, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Near duplicates by pairs of words."""
    return near_duplicates(docs, shingle_words=2)
