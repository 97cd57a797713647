"""Benchmark items that documents contain, found with SimHash fingerprints.

1. Only places that share a run of words with a benchmark item can contain it.
   Such a run suggests where the item would start, and gives a window of the
   item's size.
2. Each window and each item gets a 64-bit SimHash of its shingles.  Fingerprints
   are cut into ``RADIUS`` + 1 blocks: two that differ in at most ``RADIUS`` bits
   agree in at least one whole block, so a join on (size, block, value) finds
   every item within the radius.
3. The weighted Jaccard similarity of the shingles, each weighing as often as it
   occurs, decides.

Everything runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.sources.intermediate import stored


RADIUS = 19
SHINGLE = 5


def plain_words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, r"[\x20\x09-\x0D]+"), "")


def shingle_hashes(words: Column, size: Column | int) -> Column:
    """Hashes of all runs of ``size`` words; none if there are fewer words."""
    size = F.lit(size) if isinstance(size, int) else size
    last = F.size(words) - size
    return F.when(last < 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(words, i + 1, size))))


def simhash(shingles: Column) -> Column:
    """Bit b is set if most shingle hashes have bit b."""
    def bit(total: Column, b: Column) -> Column:
        votes = F.size(F.filter(shingles, lambda h: F.getbit(h, b) == 1))
        return F.when(2 * votes > F.size(shingles), total.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), b))
                      ).otherwise(total)

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), bit)


def blocks(fingerprint: Column) -> Column:
    """The fingerprint's ``RADIUS`` + 1 blocks, numbered, which together cover all 64 bits."""
    bounds = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*[F.struct(F.lit(i).alias("block"),
                              F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("bits"))
                     for i, (low, high) in enumerate(zip(bounds, bounds[1:]))])


def weighted_similarity(a: Column, b: Column) -> Column:
    count = lambda values, x: F.size(F.filter(values, lambda y: y == x))
    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(count(a, x), count(b, x)))
    return common / (F.size(a) + F.size(b) - common)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """Places where a document contains a benchmark item with a similarity of ``least`` or more.

    Returns ``doc_id, item_id, first_word, similarity``, one row per document and
    item (its most similar place, the first of equals).  Words are compared with
    A-Z lower-cased; shingles have five words, or all words of a shorter item.
    Null and empty texts contain nothing, and empty items are in no document.
    Rows without an id are left out, as no result could name them.
    """
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.where("item_id is not null").select(
        F.col("item_id").cast("long").alias("item_id"), F.explode(F.array(plain_words(F.col("text")))).alias("item")).where("size(item) > 0")
    items = (items.withColumn("length", F.size("item")).withColumn("run", F.least("length", F.lit(SHINGLE)))
             .withColumn("item_shingles", shingle_hashes(F.col("item"), F.col("run"))).drop("item").distinct())
    items = stored(items.withColumn("item_print", simhash(F.col("item_shingles"))), "benchmark-items")
    runs = [r["run"] for r in items.select("run").distinct().orderBy("run").collect()]

    known = items.select("run", "length", F.posexplode("item_shingles").alias("offset", "hash")).distinct()
    words = texts.select("doc_id", F.explode(F.array(plain_words(F.col("text")))).alias("words"))
    places = None
    for run in runs:
        own = words.select("doc_id", F.size("words").alias("n"), F.posexplode(shingle_hashes(F.col("words"), run)).alias("at", "hash"))
        start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset"), F.col("n") - F.col("length")))
        own = own.join(known.where(F.col("run") == run), "hash").select("doc_id", "run", "length", start.alias("start"))
        places = own if places is None else places.union(own)
    if places is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, first_word int, similarity double")
    places = stored(places.groupBy("doc_id").agg(F.collect_set(F.struct("run", "length", "start")).alias("places")), "windows")

    windows = (texts.join(places, "doc_id")
               .select("doc_id", "places", F.explode(F.array(plain_words(F.col("text")))).alias("words"))
               .select("doc_id", F.explode(F.transform("places", lambda p: F.struct(
                   p["run"].alias("run"), p["length"].alias("length"), p["start"].alias("start"),
                   F.slice("words", p["start"] + 1, p["length"]).alias("window")))).alias("w")).select("doc_id", "w.*")
               .withColumn("shingles", F.explode(F.array(shingle_hashes(F.col("window"), F.col("run"))))).drop("window")
               .withColumn("print", F.explode(F.array(simhash(F.col("shingles"))))))
    left = windows.withColumn("b", F.explode(blocks(F.col("print")))).select("*", "b.*").drop("b")
    right = items.withColumn("b", F.explode(blocks(F.col("item_print")))).select("*", "b.*").drop("b", "run")
    close = (left.join(right, ["length", "block", "bits"])
             .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
             .dropDuplicates(["doc_id", "item_id", "start"]))
    scored = close.withColumn("similarity", weighted_similarity(F.col("shingles"), F.col("item_shingles"))).where(F.col("similarity") >= least)
    return scored.groupBy("doc_id", "item_id").agg(
        F.max_by("start", F.struct("similarity", -F.col("start"))).alias("first_word"), F.max("similarity").alias("similarity"))
