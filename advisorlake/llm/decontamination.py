"""Find benchmark items inside training documents.

Documents are read in windows as long as each benchmark item; a document that is
shorter than an item is one window. A window and an item match if the weighted Jaccard similarity of their five-word shingles
(repeats weigh) is at least 0.8. Candidates come from SimHash fingerprints of
the shingles: 64 bits in five blocks, and whatever pair differs in at most
``RADIUS`` bits differs in at most three bits of some block. Items are indexed
under every such variant of each block, so the join finds all windows within
the radius, and the similarity itself decides.

Only windows that can match get a fingerprint: one of ``n`` shingles needs at
least ``(n + m) * 0.8 / 1.8`` of them among the shingles of items of ``m``. That
bound follows from the similarity and loses nothing.

Words are runs of letters and digits in lower case, so punctuation, case and
line breaks do not hide an item. Everything runs as DataFrame expressions.

Defined results for odd input: NULL and blank texts match nothing; an item of
fewer than five words is one shingle and found in documents that consist of
exactly its words, as elsewhere it is ordinary language; equal items are reported each; repeated document rows give
one result; empty tables give an empty result. Other columns are ignored.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import floor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorlake.llm.common import materialize, packed, read_stored, small_side, with_text_key

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At similarity 0.8, ten of 64 bits differ on average and three is one deviation.
RADIUS = 19
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
SEPARATORS = "[^\\p{L}\\p{N}]+"


def _bound(value: Column, use) -> Column:
    """Evaluate ``value`` once and use it in an expression, as a let-binding."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingles(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Hashes of all shingles of a text in order; fewer words make one shingle."""
    hashed = F.transform(F.array_remove(F.split(F.lower(text), SEPARATORS), ""), lambda w: F.xxhash64(w))
    return _bound(hashed, lambda h: F.transform(
        F.slice(h, F.lit(1), F.greatest(F.size(h) - (words - 1), F.least(F.size(h), F.lit(1)))),
        lambda first, i: F.xxhash64(first, *[F.get(h, i + n) for n in range(1, words)])))


def fingerprint(grams: Column) -> Column:
    """SimHash of an array of hashes; a bit is 1 if set in more than half of them."""
    def bit(i: Column) -> Column:
        ones = F.aggregate(grams, F.lit(0), lambda n, g: n + F.getbit(g, i).cast("int"))
        return F.when(ones * 2 > F.size(grams), F.lit("1")).otherwise(F.lit("0"))

    bits = F.array_join(F.transform(F.sequence(F.lit(63), F.lit(0), F.lit(-1)), bit), "")
    # Two halves, as a signed long cannot be parsed from 64 binary digits.
    halves = [F.conv(F.substring(bits, start, 32), 2, 10).cast("long") for start in (1, 33)]
    return F.shiftleft(halves[0], 32).bitwiseOR(halves[1])


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays as multisets."""
    def times(grams: Column, gram: Column) -> Column:
        return F.size(F.filter(grams, lambda g: g == gram))

    common = F.aggregate(F.array_distinct(a), F.lit(0), lambda n, g: n + F.least(times(a, g), times(b, g)))
    return common / (F.size(a) + F.size(b) - common)


def _block(value: Column, start: int, width: int) -> Column:
    return F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << width) - 1))


def _variants(width: int, changes: int) -> Column:
    """Array of all masks of a block with at most so many bits set."""
    masks = [sum(1 << b for b in bits) for n in range(changes + 1) for bits in combinations(range(width), n)]
    return F.from_json(F.lit(str(masks)), "array<long>")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                    radius: int = RADIUS) -> DataFrame:
    """The best window of each document for each item that it contains.

    Returns ``doc_id``, ``item_id``, ``word_start`` (0 for the first word),
    ``words``, ``similarity`` and ``bits`` (fingerprint distance), with the
    keys of :func:`with_text_key`.
    """
    items = materialize(
        benchmark.select("item_id", shingles(F.col("text")).alias("item_grams"),
                         F.size(F.array_remove(F.split(F.lower("text"), SEPARATORS), "")).alias("item_words"))
        .where(F.size("item_grams") > 0)
        .withColumns({"length": F.size("item_grams"), "item_print": fingerprint(F.col("item_grams"))}), "items")
    known = materialize(items.select(F.explode("item_grams").alias("gram"), "length").groupBy("gram")
                        .agg(F.collect_set("length").alias("lengths")), "item-shingles")
    keyed = with_text_key(docs.select("doc_id", "text"))

    # Windows with enough shingles of items of one length.
    places = (keyed.select("_text_key", "_text_key2", shingles(F.col("text")).alias("grams"))
              .select("_text_key", "_text_key2", F.size("grams").alias("size"), F.posexplode("grams").alias("place", "gram")))
    needed = F.ceil((F.col("length") + F.least("length", "size")) * (similarity / (1 + similarity)) - 1e-9).cast("int")
    hits = (places.join(small_side(known), "gram")
            .select("_text_key", "_text_key2", "size", "place", F.explode("lengths").alias("length"))
            .groupBy("_text_key", "_text_key2", "size", "length").agg(F.sort_array(F.collect_set("place")).alias("places"))
            .withColumn("needed", needed).where(F.size("places") >= F.col("needed")))
    # The first hit of such a window has at most (length - needed) misses before it.
    dense = F.filter("places", lambda p, i: F.get("places", i + F.col("needed") - 1) - p < F.col("length"))
    starts = F.array_distinct(F.flatten(F.transform(dense, lambda p: F.sequence(
        F.greatest(p - F.col("length") + F.col("needed"), F.lit(0)), p))))
    windows = materialize(hits.select("_text_key", "_text_key2", "length", starts.alias("starts")).where(F.size("starts") > 0), "windows")

    found = keyed.join(small_side(windows, "starts"), ["_text_key", "_text_key2"]).dropDuplicates(["_text_key", "_text_key2", "length"])
    printed = materialize(
        found.select("doc_id", "_text_key", "_text_key2", "length", "starts", shingles(F.col("text")).alias("grams"))
        .select("doc_id", "_text_key", "_text_key2", "length", "grams", F.explode("starts").alias("word_start"))
        .where(F.col("word_start") + F.least(F.col("length"), F.size("grams")) <= F.size("grams"))
        .withColumn("grams", F.slice("grams", F.col("word_start") + 1, F.col("length")))
        .withColumn("print", fingerprint(F.col("grams"))), "window-prints")

    changes = floor(radius / len(BLOCKS))
    index = reduce(DataFrame.unionByName, [
        items.select("item_id", "length", "item_print", F.lit(n).alias("block"),
                     F.explode(_variants(width, changes)).alias("mask"))
        .withColumn("value", _block(F.col("item_print"), start, width).bitwiseXOR(F.col("mask"))).drop("mask")
        for n, (start, width) in enumerate(BLOCKS)])
    blocks = F.array(*[_block(F.col("print"), start, width) for start, width in BLOCKS])
    pairs = (printed.select("_text_key", "_text_key2", "length", "word_start", "print", F.posexplode(blocks).alias("block", "value"))
             .join(index, ["length", "block", "value"])
             .withColumn("bits", F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))))
             .where(F.col("bits") <= radius)
             .select("_text_key", "_text_key2", "length", "word_start", "item_id", "bits").distinct())
    return (pairs.join(printed, ["_text_key", "_text_key2", "length", "word_start"])
            .join(small_side(items.select("item_id", "length", "item_words", "item_grams"), "item_grams"), ["item_id", "length"])
            .withColumn("similarity", weighted_similarity(F.col("grams"), F.col("item_grams")))
            .where(F.col("similarity") >= similarity)
            .groupBy("doc_id", "_text_key", "_text_key2", "item_id", "length", "item_words")
            .agg(F.max(F.struct("similarity", (-F.col("word_start")).alias("from"), "bits", F.size("grams").alias("size"))).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.from")).alias("word_start"),
                    F.when(F.col("item_words") < SHINGLE_WORDS, F.col("item_words"))
                    .otherwise(F.col("best.size") + SHINGLE_WORDS - 1).alias("words"), "best.similarity", "best.bits", "_text_key", "_text_key2"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with their columns."""
    leaking = materialize(benchmark_leaks(docs, benchmark).select("_text_key", "_text_key2").distinct(), "leaking")
    return packed(docs).join(small_side(leaking), ["_text_key", "_text_key2"], "left_anti").select("document.*")


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All benchmark items found in all stored documents."""
    return benchmark_leaks(read_stored(spark, folder, "documents"), read_stored(spark, folder, "benchmark")).drop("_text_key", "_text_key2")
