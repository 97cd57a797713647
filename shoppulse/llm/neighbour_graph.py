"""Approximate nearest neighbours by inner product, over a graph built by descent.

*Descent.*  Every vector starts with the best of the vectors beside it in some
random orders.  Then, again and again, the neighbours of each vector (those it
links to and those that link to it) are introduced to each other, as neighbours
of neighbours are often neighbours, and each keeps the best it has met.

*Search.*  A query holds the best vectors it has found, its beam.  It follows the
links of those it hasn't followed yet until its beam has no such vector left.

Both run as Spark joins.  The graph, the vectors and the beams stay in tables; a
task gets a bounded number of meetings or queries and the vectors that these
need, as one byte a component.  The nearest found are measured again on the
original vectors.

To make large inner products mean near vectors whatever their lengths, the
graph compares vectors that have one more component, which brings each to the
length of the longest; a query has 0 there.

Odd rows: vectors that are null, empty, all zero or hold a null or non-finite
component take no part.  A shorter vector counts as filled up with zeros.  Equal
vectors all take part, ties going to the smaller id.  Of rows with the same id
one counts.  An empty table gives no rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.sources.intermediate import discard, stored


LINKS = 40  # links a vector keeps
MEETING = 64  # vectors introduced to each other at once
ORDERS = 8  # random orders that give the first links
PASSED_ON = 12  # new links of a vector that one task reports
ROUNDS = 5
SETTLED = 0.01  # descent ends when a round renews less than this share of links
BEAM = 192
FOLLOWED = 32  # vectors of its beam that a query follows in a round
TASK_MEETINGS = 8192
TASK_QUERIES = 512
SEEN_BITS = 1024


def usable_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id, vector``: rows that can be compared, as doubles, one for each id."""
    v = vectors.select(vectors[id_column].cast("long").alias("id"), vectors[vector_column].cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))  # NaN is above infinity
    good = v.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    return good.groupBy("id").agg(F.min("vector").alias("vector"))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out = np.zeros((len(sizes), width))
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return out


def byte_codes(usable: DataFrame, width: int, length: float) -> DataFrame:
    """``id, scale, code``: a vector of one byte a component, filled up to ``length``."""
    def encode(batches):
        for batch in batches:
            x = _matrix(batch.column(1), width)
            rest = np.sqrt(np.maximum(0, length ** 2 - (x ** 2).sum(1)))
            x = np.column_stack([x, rest])
            scale = np.abs(x).max(1) / 127
            code = np.rint(x / scale[:, None]).astype(np.int8)
            yield pa.RecordBatch.from_pydict({"id": batch.column(0), "scale": scale, "code": [c.tobytes() for c in code]})

    return usable.mapInArrow(encode, "id long, scale double, code binary")


def _decode(table: pa.Table) -> np.ndarray:
    """Components as whole numbers in floats, whose products and sums are exact, so equal vectors tie."""
    return np.frombuffer(b"".join(table.column("code").to_pylist()), np.int8).reshape(table.num_rows, -1).astype(np.float32)


def _seen_bit(ids: np.ndarray, salt: int) -> np.ndarray:
    x = (ids.astype(np.uint64) + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    return ((x >> np.uint64(32)) % np.uint64(SEEN_BITS)).astype(np.int64)


def best_of(rows: DataFrame, count: int) -> DataFrame:
    """``id, links``: each id's ``count`` best different links, from rows ``id, score, link``.

    The ranking starts before the shuffle, so an id with very many rows sends few.
    """
    rank = F.dense_rank().over(Window.partitionBy("id").orderBy(F.desc("score"), "link"))
    kept = rows.withColumn("rank", rank).where(F.col("rank") <= count)
    links = F.transform(F.array_sort(F.collect_set(F.struct("rank", "link", "score"))),
                        lambda x: F.struct(x["link"].alias("link"), x["score"].alias("score")))
    return kept.groupBy("id").agg(links.alias("links"))


def _needed(asked: DataFrame, cards: DataFrame) -> DataFrame:
    """The rows of ``cards`` whose ids each task asks for, once a task."""
    wanted = asked.select(F.col("task").alias("for_task"), F.col("id").alias("wanted")).distinct()
    return wanted.join(cards, F.col("wanted") == cards["id"]).drop("wanted")


def introduce(meetings: DataFrame, members: DataFrame, salt: int) -> DataFrame:
    """``id, score, link``: the best new links between vectors of the same meeting.

    ``meetings`` has ``task, meeting, id`` with a bounded number of ids in each
    meeting; ``members`` has ``id, scale, code, least, links``.  A task reports a
    few links of each vector that are no worse than its ``least`` and not among
    its ``links``; a filter that differs by round tells which those are.
    """
    def meet(key, pairs: pa.Table, cards: pa.Table) -> pa.Table:
        ids = cards.column("id").to_numpy()
        order = np.argsort(ids)
        ids, table = ids[order], cards.take(order)
        codes, scale, least = _decode(table), table.column("scale").to_numpy(), table.column("least").to_numpy()
        links = table.column("links").combine_chunks()
        seen = np.zeros((len(ids), SEEN_BITS), bool)
        owner = np.repeat(np.arange(len(ids)), links.value_lengths().to_numpy(zero_copy_only=False))
        seen[owner, _seen_bit(links.flatten().to_numpy(), salt)] = True
        bit = _seen_bit(ids, salt)

        at = np.unique(np.column_stack([pairs.column("meeting").to_numpy(), np.searchsorted(ids, pairs.column("id").to_numpy())]), axis=0)
        starts = np.flatnonzero(np.r_[True, at[1:, 0] != at[:-1, 0]])
        sizes = np.diff(np.r_[starts, len(at)])
        found: list[tuple] = []

        def reduce() -> tuple:
            a, b, s = (np.concatenate(x) for x in zip(*found))
            _, one = np.unique(a * len(ids) + b, return_index=True)
            a, b, s = a[one], b[one], s[one]
            o = np.lexsort((b, -s, a))
            a, b, s = a[o], b[o], s[o]
            best = np.arange(len(a)) - np.searchsorted(a, a) < PASSED_ON
            return a[best], b[best], s[best]

        held = 0
        for size in np.unique(sizes):  # meetings of equal size are compared together
            mine = starts[sizes == size]
            step = max(1, (1 << 22) // int(size * max(size, codes.shape[1])))
            for i in range(0, len(mine), step):
                m = at[mine[i:i + step, None] + np.arange(size), 1]
                score = (codes[m] @ codes[m].transpose(0, 2, 1)) * (scale[m][:, :, None] * scale[m][:, None, :])
                g, x, y = np.nonzero((score >= least[m][:, :, None]) & ~np.eye(size, dtype=bool))
                a, b = m[g, x], m[g, y]
                new = ~seen[a, bit[b]]
                found.append((a[new], b[new], score[g, x, y][new]))
                held += int(new.sum())
                if held > 1 << 23:
                    found = [reduce()]
                    held = len(found[0][0])
        a, b, s = reduce()
        return pa.table({"id": ids[a], "score": s.astype(np.float64), "link": ids[b]})

    return (meetings.groupBy("task").cogroup(_needed(meetings, members).groupBy("for_task"))
            .applyInArrow(meet, "id long, score double, link long"))


def _first_meetings(usable: DataFrame, width: int, tasks: int, seed: int) -> DataFrame:
    """Vectors that lie beside each other on random lines, cut into meetings."""
    lines = np.random.default_rng(seed).normal(size=(width, ORDERS))

    def project(batches):
        for batch in batches:
            places = _matrix(batch.column(1), width) @ lines
            for line in range(ORDERS):
                yield pa.RecordBatch.from_pydict({"line": pa.array([line] * batch.num_rows, pa.int32()),
                                                  "place": places[:, line], "id": batch.column(0)})

    placed = usable.mapInArrow(project, "line int, place double, id long")
    # Ranges of a sort over all lines, so that no task holds a whole line.
    ranged = placed.repartitionByRange(max(1, tasks), "line", "place", "id").sortWithinPartitions("line", "place", "id")
    number = F.monotonically_increasing_id()
    return ranged.select(F.floor(number / MEETING).alias("meeting"), "id").withColumn(
        "task", F.pmod(F.xxhash64("meeting"), F.lit(tasks)))


def _meetings(graph: DataFrame, tasks: int, salt: int) -> DataFrame:
    """Each vector's neighbours in both directions, split where one has very many."""
    links = graph.select(F.col("id").alias("host"), F.explode("links.link").alias("id"))
    both = links.union(links.select(F.col("id").alias("host"), F.col("host").alias("id")))
    many = both.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / MEETING).alias("parts")).where("parts > 1")
    split = F.pmod(F.xxhash64("id", F.lit(salt)), F.coalesce("parts", F.lit(1)))
    return (both.join(many, "host", "left").select(F.xxhash64("host", split).alias("meeting"), "id")
            .withColumn("task", F.pmod("meeting", F.lit(tasks))))


def build_graph(usable: DataFrame, codes: DataFrame, width: int, rounds: int = ROUNDS, seed: int = 7) -> DataFrame:
    """``id, links``: up to ``LINKS`` of the nearest vectors found for each vector, nearest first."""
    rows = codes.count()
    tasks = math.ceil(rows / TASK_MEETINGS)
    nobody = codes.select("*", F.lit(-math.inf).alias("least"), F.array().cast("array<long>").alias("links"))
    # Stored, as a second run could cut the sorted rows at other places.
    first = stored(_first_meetings(usable, width, max(1, tasks), seed), "meetings")
    graph = stored(best_of(introduce(first, nobody, 0), LINKS), "links")
    discard(first)
    for number in range(1, rounds + 1):
        full = F.size("links") >= LINKS
        known = graph.select("id", F.when(full, F.element_at("links.score", -1)).otherwise(-math.inf).alias("least"),
                             F.col("links.link").alias("links"))
        met = introduce(_meetings(graph, max(1, tasks), number), codes.join(known, "id"), number)
        old = graph.select("id", F.inline("links")).select("id", "score", "link")
        merged = stored(best_of(old.union(met), LINKS), "links")
        kept = (merged.select("id", F.col("links.link").alias("now")).join(graph.select("id", F.col("links.link").alias("before")), "id")
                .agg(F.sum(F.size(F.array_except("now", "before"))), F.sum(F.size("now"))).first())
        discard(graph)
        graph = merged
        if not kept[1] or kept[0] < SETTLED * kept[1]:
            break
    return graph


def _roads(graph: DataFrame) -> DataFrame:
    """``id, to``: links to follow from a vector, its own and the best of those that lead to it."""
    links = graph.select("id", F.inline("links"))
    back = best_of(links.select(F.col("link").alias("id"), "score", F.col("id").alias("link")), LINKS)
    return (links.select("id", "link").union(back.select("id", F.explode("links.link"))).groupBy("id")
            .agg(F.collect_set("link").alias("to")))


def search_graph(queries: DataFrame, graph: DataFrame, codes: DataFrame, width: int, count: int, beam: int = BEAM) -> DataFrame:
    """``query_id, id``: the best vectors of each query's last beam, three times ``count``.

    ``queries`` has ``query_id, vector``.  A query whose id is in the graph starts
    at its own links, any other at some fixed vectors.
    """
    roads = stored(_roads(graph), "roads")
    targets = codes.select("id", "scale", "code")
    fixed = graph.orderBy(F.xxhash64("id")).limit(FOLLOWED).agg(F.collect_set("id").alias("start"))
    starts = queries.join(roads.withColumnRenamed("id", "query_id"), "query_id", "left").crossJoin(fixed)
    tasks = max(1, math.ceil(queries.count() / TASK_QUERIES))
    found = "array<struct<id:long,score:double,followed:boolean>>"
    state = stored(starts.select("query_id", "vector", F.array().cast(found).alias("beam"), F.coalesce("to", "start").alias("next")), "beams")

    def look(key, askers: pa.Table, cards: pa.Table) -> pa.Table:
        ids = cards.column("id").to_numpy()
        order = np.argsort(ids)
        ids, codes_, scale = ids[order], _decode(cards)[order, :-1], cards.column("scale").to_numpy()[order]
        vectors = _matrix(askers.column("vector"), width)
        beams = []
        for query, vector, held, reached in zip(askers.column("query_id").to_pylist(), vectors, askers.column("beam").to_pylist(),
                                                askers.column("next").to_pylist()):
            held = {h["id"]: h for h in held}
            new = np.array([i for i in set(reached) if i != query and i not in held], np.int64)
            at = np.searchsorted(ids, new)
            scores = (codes_[at] @ vector) * scale[at]
            everyone = list(held.values()) + [{"id": i, "score": s, "followed": False} for i, s in zip(new.tolist(), scores.tolist())]
            everyone.sort(key=lambda h: (-h["score"], h["id"]))
            beams.append(everyone[:beam])
        return pa.table({"query_id": askers.column("query_id"), "vector": askers.column("vector"),
                         "beam": pa.array(beams, pa.list_(pa.struct([("id", pa.int64()), ("score", pa.float64()), ("followed", pa.bool_())])))})

    done = None
    while True:
        asked = state.where(F.size("next") > 0).withColumn("task", F.pmod(F.xxhash64("query_id"), F.lit(tasks)))
        needed = _needed(asked.select("task", F.explode("next").alias("id")), targets)
        looked = asked.groupBy("task").cogroup(needed.groupBy("for_task")).applyInArrow(look, f"query_id long, vector array<double>, beam {found}")
        turn = F.slice(F.filter("beam", lambda h: ~h["followed"]), 1, FOLLOWED)
        looked = stored(looked.withColumn("turn", F.transform(turn, lambda h: h["id"])), "looked")
        ended = looked.where(F.size("turn") == 0).select("query_id", "beam")
        done = ended if done is None else done.union(ended)
        going = looked.where(F.size("turn") > 0)
        if going.isEmpty():
            break
        reached = (going.select("query_id", F.explode("turn").alias("id")).join(roads, "id")
                   .groupBy("query_id").agg(F.array_distinct(F.flatten(F.collect_list("to"))).alias("next")))
        followed = F.transform("beam", lambda h: F.struct(h["id"].alias("id"), h["score"].alias("score"),
                                                          (h["followed"] | F.array_contains("turn", h["id"])).alias("followed")))
        before, state = state, stored(going.join(reached, "query_id").select("query_id", "vector", followed.alias("beam"), "next"), "beams")
        discard(before)
    return done.select("query_id", F.explode(F.slice("beam", 1, 3 * count)).alias("hit")).select("query_id", F.col("hit.id").alias("id"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` vectors with the largest inner product found for each query.

    ``queries`` has the columns of ``vectors``.  A query isn't its own neighbour.
    The score is the inner product of the original vectors in double precision.
    """
    usable = stored(usable_vectors(vectors, id_column, vector_column), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    width, length = usable.agg(F.max(F.size("vector")), F.sqrt(F.max(square))).first()
    asked = usable_vectors(queries, id_column, vector_column).withColumnRenamed("id", "query_id")
    if width is None:
        return asked.select("query_id", F.lit(0).alias("rank"), F.col("query_id").alias("vec_id"), F.lit(0.0).alias("score")).where("false")
    codes = stored(byte_codes(usable, width, length), "codes")
    graph = build_graph(usable, codes, width)
    hits = search_graph(asked, graph, codes, width, count)
    product = F.aggregate(F.zip_with("asked", "vector", lambda a, b: F.coalesce(a * b, F.lit(0.0))), F.lit(0.0), lambda s, x: s + x)
    measured = (hits.join(usable, "id").join(asked.withColumnRenamed("vector", "asked"), "query_id")
                .select("query_id", F.col("id").alias("vec_id"), product.alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return measured.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
