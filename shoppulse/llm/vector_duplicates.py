"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

Vectors are projected on many random directions and each projection is sorted.
Two vectors collide on a projection if both lie in one of its tails and within a
window around each other.  Tails are thin, so that unrelated vectors rarely meet
in one, whereas two similar vectors that are extreme in a direction mostly are so
together.  The number of directions is calibrated: a pair exactly at the
similarity wanted reaches ``COLLISIONS`` collisions with probability ``RECALL``.
Pairs that do are verified in double precision.

Sign bits of 64 further directions travel with each vector and skip pairs that
are far apart before they are counted.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.common import count_rows
from shoppulse.operators.components import connected_components
from shoppulse.sources.intermediate import stored

COLLISIONS = 3
RECALL = 0.9995
DIRECTIONS_AT_ONCE = 512


def normal_cdf(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.vectorize(math.erf)(np.asarray(x) / math.sqrt(2)))


def tail_start(share: float) -> float:
    """The value that a standard normal variable exceeds with probability ``share``."""
    low, high = 0.0, 40.0
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if math.erfc(mid / math.sqrt(2)) / 2 > share else (low, mid)
    return low


def collision_chance(start: float, window: float, cosine: float) -> float:
    """Chance that two vectors with this cosine collide in one tail of a random direction."""
    x = np.linspace(start, start + 6, 4001)
    spread = math.sqrt(1 - cosine ** 2)
    both = normal_cdf((x + window - cosine * x) / spread) - normal_cdf((np.maximum(start, x - window) - cosine * x) / spread)
    density = np.exp(-x ** 2 / 2) / math.sqrt(2 * math.pi)
    return float(np.sum(density * both) * (x[1] - x[0]))


def tails_needed(chance: float) -> int:
    """How many tails give ``COLLISIONS`` collisions with probability ``RECALL``."""
    mean = float(COLLISIONS)
    while sum(math.exp(-mean) * mean ** k / math.factorial(k) for k in range(COLLISIONS)) > 1 - RECALL:
        mean += 0.1
    return math.ceil(mean / chance)


def directions(dim: int, block: int, count: int) -> np.ndarray:
    return np.random.default_rng([dim, block]).standard_normal((dim, count)).astype(np.float32)


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, dim, vector, key``: unit vectors as doubles; those that can't be compared have null values."""
    def unit(batches):
        for batch in batches:
            out = []
            for row in batch.column("embedding").to_pylist():
                x = np.array(row if row and None not in row else [], np.float64)
                largest = np.abs(x).max() if len(x) else 0.0
                good = np.isfinite(largest) and largest > 0
                if good:
                    x = x / largest
                    x = x / np.sqrt(x @ x)
                out.append(x.tobytes() if good else None)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(out, pa.binary())], ["vec_id", "vector"])

    return (rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
            .mapInArrow(unit, "vec_id long, vector binary")
            .select("vec_id", "vector", F.sha2("vector", 256).alias("key")))


def colliding_pairs(reps: DataFrame, start: float, window: float, tails: int, cosine: float) -> DataFrame:
    """Pairs ``a < b`` of representatives with enough collisions."""
    blocks = math.ceil(tails / 2 / DIRECTIONS_AT_ONCE)
    per_block = math.ceil(tails / 2 / blocks)
    share = math.acos(cosine) / math.pi
    most_bits = math.ceil(64 * share + 5 * math.sqrt(64 * share * (1 - share)))

    def project(batches):
        for batch in batches:
            raw, ids = batch.column("vector").to_pylist(), batch.column("vec_id").to_numpy(zero_copy_only=False)
            sizes = np.array([len(x) // 8 for x in raw])
            for dim in np.unique(sizes):
                own = np.flatnonzero(sizes == dim)
                x = np.frombuffer(b"".join(raw[i] for i in own), np.float64).reshape(len(own), dim).astype(np.float32)
                signs = np.packbits(x @ directions(dim, blocks, 64) > 0, axis=1).view(np.int64).ravel()
                for block in range(blocks):
                    at = x @ directions(dim, block, per_block)
                    row, column = np.nonzero(np.abs(at) > start)
                    value = at[row, column]
                    tail = (int(dim) << 40) + 2 * (block * per_block + column) + (value < 0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(tail.astype(np.int64)), pa.array(np.abs(value)), pa.array(ids[own[row]]), pa.array(signs[row])],
                        ["tail", "value", "vec_id", "signs"])

    def collide(batches):
        kept = [np.empty(0, t) for t in (np.int64, np.float32, np.int64, np.int64)]
        for batch in batches:
            old = len(kept[0])
            tail, value, ids, signs = kept = [np.concatenate([k, c.to_numpy(zero_copy_only=False)]) for k, c in zip(kept, batch.columns)]
            # Rows are sorted: once a row's partner at some distance is too far, so are all later ones.
            at, step = np.arange(len(tail)), 1
            while True:
                at = at[at + step < len(tail)]
                at = at[(tail[at] == tail[at + step]) & (value[at + step] - value[at] <= window)]
                if not len(at):
                    break
                new = at[at + step >= old]
                new = new[np.bitwise_count(signs[new] ^ signs[new + step]) <= most_bits] if len(new) else new
                if len(new):
                    a, b = ids[new], ids[new + step]
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
                step += 1
            if len(tail):
                near = (tail == tail[-1]) & (value >= value[-1] - window)
                kept = [k[near] for k in kept]

    hits = reps.select("vec_id", "vector").mapInArrow(project, "tail long, value float, vec_id long, signs long")
    pairs = (hits.repartition("tail").sortWithinPartitions("tail", "value", "vec_id")
             .mapInArrow(collide, "a long, b long"))
    return pairs.groupBy("a", "b").count().where(F.col("count") >= COLLISIONS).select("a", "b")


def similar_pairs(pairs: DataFrame, reps: DataFrame, cosine: float) -> DataFrame:
    def verify(batches):
        for batch in batches:
            good = [float(np.frombuffer(x) @ np.frombuffer(y)) >= cosine
                    for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return (pairs.join(reps.select(F.col("vec_id").alias("a"), F.col("vector").alias("x")), "a")
            .join(reps.select(F.col("vec_id").alias("b"), F.col("vector").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(verify, "a long, b long"))


def vector_duplicates(rows: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine``.

    Returns ``vec_id, n_links, component_id, kept``, one row per input row: the
    other vectors linked directly, the smallest id reachable over links, and
    whether that is the vector itself.  Equal vectors are compared once.  Vectors
    that are null, empty, zero or hold null or non-finite values, and vectors of
    different lengths, do not link; rows without an id link with nothing.
    """
    vectors = stored(usable_vectors(rows), "vectors")
    usable = vectors.where("vec_id is not null and vector is not null")
    classes = stored(usable.groupBy("key").agg(F.min("vec_id").alias("vec_id"), F.first("vector").alias("vector"),
                                               F.count(F.lit(1)).alias("copies")), "vector-classes")
    share = min(0.02, max(1e-5, 0.5 / math.sqrt(max(1, count_rows(classes)))))
    start, window = tail_start(share), 3 * math.sqrt(2 * (1 - cosine))
    tails = tails_needed(collision_chance(start, window, cosine))
    links = stored(similar_pairs(colliding_pairs(classes, start, window, tails, cosine), classes, cosine), "vector-links")
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = (both.join(classes.select(F.col("vec_id").alias("b"), "copies"), "b")
              .groupBy(F.col("a").alias("vec_id")).agg(F.sum("copies").alias("others")))
    groups = connected_components(links).withColumnRenamed("node", "vec_id")
    named = (classes.join(linked, "vec_id", "left").join(groups, "vec_id", "left")
             .select("key", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component")))
    known = vectors.withColumn("key", F.when(F.col("vec_id").isNotNull(), F.col("key")))
    return (known.join(named, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
