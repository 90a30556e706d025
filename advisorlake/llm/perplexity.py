"""Text quality by perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated modified Kneser-Ney model of word pairs, words and
spelling. Spark counts every pair of neighbouring words of the documents that it
learns from; a border stands before the first and after the last word. What a word's pairs leave over goes to single words, which count in how
many different words they follow. What those leave over goes to their spelling, a
model of character sequences of order ``ORDER`` over ``SYMBOLS`` symbols (letters
a-z, a word gap, digits, and classes of other letters and signs). It counts in how
many words a sequence occurs and fits one table of ``SYMBOLS ** ORDER`` entries.

A document's log probability is that of spelling all its words, plus a gain for
each word and each pair of words that was counted. Tasks hold the spelling table
and the gains of at most ``FREQUENT`` frequent words and pairs. The others of a
document are counted and joined with the table of gains, which stays distributed;
none in that join is frequent in trusted text, and one that is frequent elsewhere
occurs once per document. A Bloom filter of fixed size over that table first drops
words and pairs that it cannot hold, and which would add nothing. As the table
grows, the filter lets more of them through; the result stays the same.

The model counts every trusted document but those withheld for the ranges below,
every document is scored as a whole, and the ranges come from all trusted ones.

Each language has its own range of accepted perplexities. It starts at the
``QUANTILE`` of its trusted documents; repetition lies below. It ends at the
``1 - QUANTILE`` of those withheld from training, as texts look less surprising to
a model that has counted their own words; noise lies above.

Defined results for odd input: NULL and blank texts have no perplexity and are
not kept; a NULL language has a range of its own, and languages without trusted
documents take the range of all; labels may repeat or lack their document;
repeated documents are scored each; empty tables give an empty result, and
without trusted documents nothing is rejected. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorlake.llm.characters import CODE_POINTS, chunks, letters
from advisorlake.llm.common import materialize, read_stored, short_lived_tables, small_side, small_text_batches

ORDER = 4
SYMBOLS = 40
FREQUENT = 1 << 22
QUANTILE = 0.005
GAP = " " * (ORDER - 1)
WORD_GAPS = "[\\t-\\r \\u00a0]+"
BASE = np.uint64(0x9E3779B97F4A7C15)
# Bits of the Bloom filter over the table of gains (16 MB), and the parts of a hash that set them.
FILTER_BITS = 1 << 27
FILTER_SHIFTS = (0, 32)
# Most words whose figures every task holds to compute the gains of pairs.
COMMON = 1 << 18
# Turns in which documents are scored; the files that one turn needs are there at a time.
TURNS = 4
# Stands for a word before the first and after the last one.
BORDER = 0
# Writes a result under a name, if asked in buckets by a column, and reads it back.
Store = Callable[..., DataFrame]


@cache
def _symbol_table() -> np.ndarray:
    """Symbol of each code point: 0 gap, 1 digit, 2-27 a-z, 28-35 other letters, 36-39 signs."""
    points = np.arange(CODE_POINTS)
    table = np.where(letters(), 28 + points % 8, 36 + points % 4).astype(np.int32)
    table[ord("a"):ord("z") + 1] = np.arange(2, 28)
    table[ord("0"):ord("9") + 1] = 1
    table[[9, 10, 11, 12, 13, 32, 160]] = 0
    return table


def _sequences(codes: np.ndarray) -> np.ndarray:
    """Number of the sequence that starts at each character; 0 if it only ends a longer gap.

    What stands before a gap is left out, so a word is spelled alike everywhere.
    """
    symbols = _symbol_table()[np.append(codes, np.full(ORDER - 1, 32, codes.dtype))]
    number, inside = symbols[ORDER - 1:].copy(), True
    for i in range(1, ORDER):
        before = symbols[ORDER - 1 - i:len(symbols) - i]
        inside = inside & (before > 0)
        number += before * inside * SYMBOLS ** i
    return number


def _words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and a 64-bit hash of it."""
    place = np.flatnonzero(_symbol_table()[codes])
    if not len(place):
        return place, place.astype(np.int64)
    first = np.flatnonzero(np.append(True, np.diff(place) > 1))
    sizes = np.diff(np.append(first, len(place)))
    powers = np.multiply.accumulate(np.full(sizes.max(), BASE))
    mixed = (codes[place].astype(np.uint64) + np.uint64(1)) * BASE
    mixed ^= mixed >> np.uint64(29)
    value = np.add.reduceat(mixed * powers[np.arange(len(place)) - np.repeat(first, sizes)], first)
    value = (value ^ (value >> np.uint64(32))) * BASE
    return place[first], (value ^ (value >> np.uint64(29))).view(np.int64)


def _pairs(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in each text, as the word before, the word after and the text's number.

    ``owner`` is the sorted text number of each word.
    """
    begins = np.flatnonzero(np.diff(owner, prepend=-1))
    ends = np.append(begins[1:], len(words))[:len(begins)]
    return np.insert(words, begins, BORDER), np.insert(words, ends, BORDER), np.insert(owner, begins, owner[begins])


def _pair_hash(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """A hash of two words' hashes, which are well mixed; :func:`_pair_hash_of` agrees."""
    before, after = before.view(np.uint64), after.view(np.uint64)
    left, right = ((value << np.uint64(turn)) | (value >> np.uint64(64 - turn)) for value, turn in ((before, 13), (after, 37)))
    return (left ^ right).view(np.int64)


def _pair_hash_of(before: str, after: str) -> Column:
    left, right = (F.shiftleft(name, turn).bitwiseOR(F.shiftrightunsigned(name, 64 - turn)) for name, turn in ((before, 13), (after, 37)))
    return left.bitwiseXOR(right)


def count_pairs(texts: DataFrame) -> DataFrame:
    """Hashes of the words ``before`` and ``after`` and their pair's ``count`` over the one column ``text``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, starts, codes in chunks(batch["text"], GAP):
                place, words = _words(codes)
                before, after, _ = _pairs(words, np.searchsorted(starts, place, side="right") - 1)
                _, at, times = np.unique(_pair_hash(before, after), return_index=True, return_counts=True)
                yield pd.DataFrame({"before": before[at], "after": after[at], "count": times})

    return texts.mapInPandas(count, "before long, after long, count long").groupBy("before", "after").agg(F.sum("count").alias("count"))


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and its ``count`` over all rows of the one column ``text``."""
    return (texts.select(F.explode(F.split(F.lower("text"), WORD_GAPS)).alias("word")).where("word != ''")
            .groupBy("word").agg(F.count("*").alias("count")))


def count_sequences(words: DataFrame) -> DataFrame:
    """``sequence`` and in how many rows of the one column ``word`` it occurs, repeats included."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS ** ORDER, np.int64)
        for batch in batches:
            for _, _, codes in chunks(batch["word"], GAP):
                total += np.bincount(_sequences(codes), minlength=len(total))
        total[0] = 0
        found = np.flatnonzero(total)
        yield pd.DataFrame({"sequence": found, "count": total[found]})

    return words.mapInPandas(count, "sequence long, count long").groupBy("sequence").agg(F.sum("count").alias("count"))


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many sequences have counts of 1 to 4."""
    if min(n1, n2, n3, n4) == 0:
        return np.array([0, 0.5, 1, 1.5])
    y = n1 / (n1 + 2 * n2)
    # Something is always taken off, so that every context leaves some probability over.
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


def smoothed(counts: np.ndarray) -> np.ndarray:
    """Interpolated modified Kneser-Ney probabilities of the last symbol after the others.

    ``counts`` has one axis per symbol of the sequence. Lower orders count in how
    many contexts a sequence occurs instead of how often.
    """
    if counts.ndim == 0:
        return np.array(1 / SYMBOLS)
    lower = smoothed((counts > 0).sum(axis=0))
    discount = discounts(*((counts == n).sum() for n in (1, 2, 3, 4)))[np.minimum(counts, 3)]
    seen = counts.sum(axis=-1, keepdims=True)
    some = np.maximum(seen, 1)
    left_over = np.where(seen > 0, discount.sum(axis=-1, keepdims=True) / some, 1.0)
    return (counts - discount) / some + left_over * lower


def train_spelling(words: DataFrame) -> np.ndarray:
    """Log probabilities by sequence number; at most ``SYMBOLS ** ORDER`` counts are gathered."""
    counts = np.zeros(SYMBOLS ** ORDER, np.int64)
    found = count_sequences(words).toPandas()
    counts[found["sequence"].to_numpy(np.int64)] = found["count"]
    table = np.log(smoothed(counts.reshape((SYMBOLS,) * ORDER))).astype(np.float32).ravel()
    table[0] = 0
    return table


@dataclass
class TextModel:
    """A trained model: ``gains`` by hash of a word or pair is a stored table, the rest has a fixed size."""

    spelling: np.ndarray
    unseen: float
    border: float
    frequent: np.ndarray
    frequent_gains: np.ndarray
    bloom: np.ndarray
    gains: DataFrame


def _discount(counts: DataFrame, name: str) -> Column:
    """What is taken off each count in the column ``name``."""
    of = {r[0]: r[1] for r in counts.where(F.col(name) <= 4).groupBy(name).agg(F.count("*")).collect()}
    off = discounts(*(of.get(n, 0) for n in (1, 2, 3, 4)))
    return F.get(F.array(*[F.lit(float(x)) for x in off]), F.least(F.col(name), F.lit(3)).cast("int"))


def _gain(odds: Column) -> Column:
    """log(1 + exp(odds)) without leaving the range of doubles."""
    return F.greatest(odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(odds)))


def bloom_filter(hashes: DataFrame) -> np.ndarray:
    """A filter of ``FILTER_BITS`` bits over the one column ``hash``, for :func:`may_hold`."""
    bit = F.explode(F.array(*[F.shiftrightunsigned("hash", shift).bitwiseAND(F.lit(FILTER_BITS - 1)) for shift in FILTER_SHIFTS]))
    # Buckets and positions count from 1.
    place = F.col("bit") + 1
    parts = hashes.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for part in parts.collect():
        octets = np.frombuffer(part["bits"], np.uint8)
        found[(part["bucket"] - 1) * len(octets):][:len(octets)] = octets
    return found


def may_hold(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes that are certainly not in the filter."""
    found = np.ones(len(hashes), bool)
    for shift in FILTER_SHIFTS:
        bit = (hashes.view(np.uint64) >> np.uint64(shift)) & np.uint64(FILTER_BITS - 1)
        found &= (bloom[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found


def among(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are in a sorted table, and their places in it.

    The table is large and each task's Python process has one, so it is never
    copied. Hashes that are in order are found several times faster.
    """
    at = np.searchsorted(table, hashes)
    found = at < len(table)
    found[found] = table[at[found]] == hashes[found]
    return found, at[found]


def _frequent_from(counts: DataFrame, most: int) -> int:
    """A least ``count`` that at most ``most`` rows reach."""
    # Levels of counts, so few that the driver can hold them.
    levels = counts.groupBy(F.floor(16 * F.log2("count"))).agg(
        F.min("count").alias("least"), F.count("*").alias("entries")).orderBy(F.desc("least")).collect()
    held = np.cumsum([r["entries"] for r in levels]) <= most
    return min((r["least"] for r, fits in zip(levels, held, strict=True) if fits), default=1 << 62)


def _with_figure(pairs: DataFrame, side: str, known: DataFrame, figure: str, common_from: int) -> DataFrame:
    """Add the ``figure`` of the word in the column ``side``.

    Nearly all pairs find it among the common words, which reach every task. Only
    those of other words are shuffled.
    """
    figures = known.select(F.col("word").alias(side), figure)
    common = F.coalesce(F.col("count") >= common_from, F.col("word") == BORDER)
    joined = pairs.join(F.broadcast(figures.where(common)), side, "left")
    others = joined.where(F.col(figure).isNull()).drop(figure).join(figures.where(~common).hint("merge"), side)
    return joined.where(F.col(figure).isNotNull()).unionByName(others)


def _gains(texts: DataFrame, store_counts: Store, store: Store) -> tuple[DataFrame, np.ndarray, float, float]:
    """The stored ``hash``, ``count`` and ``gain`` of all words and pairs, and the model's spelling, unseen and border."""
    spark = texts.sparkSession
    words = store_counts(count_words(texts), "words")
    # In order, equal words take little space.
    pairs = store_counts(count_pairs(texts).sortWithinPartitions("before"), "pairs")
    spelling = train_spelling(words.select("word"))
    shared = spark.sparkContext.broadcast(spelling)

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [(_words(codes)[1], np.add.reduceat(shared.value[_sequences(codes)].astype(float), starts))
                     for _, starts, codes in chunks(batch["word"], GAP)]
            yield pd.DataFrame({"word": np.concatenate([p[0] for p in parts] or [np.empty(0, np.int64)]),
                                "spelled": np.concatenate([p[1] for p in parts] or [np.empty(0)]), "count": batch["count"].to_numpy()})

    # Single words: in how many different words' company they follow, and what their own pairs leave over.
    pair_discount = _discount(pairs, "count")
    followed = pairs.groupBy(F.col("before").alias("word")).agg(F.sum("count").alias("total"), F.sum(pair_discount).alias("left"))
    preceded = store_counts(pairs.groupBy(F.col("after").alias("word")).agg(F.count("*").alias("contexts")), "contexts")
    discount = _discount(preceded, "contexts")
    sums = preceded.agg(F.sum("contexts").alias("contexts"), F.sum(discount).alias("left")).first()
    unseen = float(np.log(sums["left"] / sums["contexts"])) if sums["contexts"] else 0.0
    # As a column, it would be computed twice: a join also asks whether its key is NULL.
    spelled = words.mapInPandas(spell, "word long, spelled double, count long")
    counted = F.log((F.col("contexts") - discount) / F.lit(float(sums["contexts"] or 1)))
    gain = _gain(counted - unseen - F.col("spelled"))
    known = store_counts(
        preceded.join(followed, "word").join(spelled, "word", "left")
        .select("word", "count", "left", F.log(F.col("left") / F.col("total")).alias("back_off"), gain.alias("gain"),
                # A border has no spelling.
                F.coalesce(gain + unseen + F.col("spelled"), counted).alias("chance")), "vocabulary")
    shared.destroy()
    border = known.where(F.col("word") == BORDER).select(F.col("chance") + F.col("back_off")).first()

    odds = F.log(F.col("count") - pair_discount) - F.log("left") - F.col("chance")
    common_from = _frequent_from(known.where("count IS NOT NULL"), COMMON)
    of_pairs = (_with_figure(_with_figure(pairs, "after", known, "chance", common_from), "before", known, "left", common_from)
                .select("count", _pair_hash_of("before", "after").alias("hash"), _gain(odds).cast("float").alias("gain")))
    of_words = known.where("count IS NOT NULL").select("count", F.col("word").alias("hash"), (F.col("gain") + F.col("back_off")).cast("float").alias("gain"))
    gains = store(of_words.unionByName(of_pairs), "gains", "hash")
    return gains, spelling, unseen, border[0] if border else 0.0


def _in_order(gains: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and gains by hash. Spark sorts them, which spares the driver copies."""
    found = gains.select("hash", "gain").orderBy("hash").toArrow()
    return found["hash"].to_numpy(), found["gain"].to_numpy()


def train(texts: DataFrame, store: Store = materialize) -> TextModel:
    """Learn from all rows of the one column ``text``; ``store`` keeps the table of gains."""
    with short_lived_tables(texts.sparkSession) as store_counts:
        gains, spelling, unseen, border = _gains(texts, store_counts, store)
    frequent_from = _frequent_from(gains, FREQUENT)
    hashes, values = _in_order(gains.where(F.col("count") >= frequent_from))
    rare = gains.where(F.col("count") < frequent_from).select("hash", "gain")
    return TextModel(spelling, unseen, border, hashes, values, bloom_filter(rare.select("hash")), rare)


def _look_up(text: Column, shared: Broadcast) -> Column:
    """Log probability and length of each text, and the words and pairs whose gains are still to be added."""
    @F.pandas_udf("struct<chance:double,symbols:long,hashes:array<long>,times:array<long>>")
    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        spelling, unseen, border, frequent, gains, bloom = shared.value
        for texts in batches:
            rows = []
            for count, starts, codes in chunks(texts, GAP):
                numbers = _sequences(codes)
                chance = np.add.reduceat(spelling[numbers].astype(float), starts)
                symbols = np.add.reduceat(numbers > 0, starts, dtype=np.int64)
                place, words = _words(codes)
                owner = np.searchsorted(starts, place, side="right") - 1
                chance += np.bincount(owner, minlength=count) * unseen + border
                before, after, pair_owner = _pairs(words, owner)
                hashes, owner = np.append(words, _pair_hash(before, after)), np.append(owner, pair_owner)
                order = np.argsort(hashes)
                hashes, owner = hashes[order], owner[order]
                known, at = among(frequent, hashes)
                chance += np.bincount(owner[known], gains[at], count)
                # Most of the others were never learned and add nothing.
                hashes, owner = hashes[~known], owner[~known]
                wanted = may_hold(bloom, hashes)
                hashes, owner = hashes[wanted], owner[wanted]
                order = np.argsort(owner, kind="stable")
                hashes, owner = hashes[order], owner[order]
                new = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(hashes) != 0))[:len(hashes)])
                times = np.diff(np.append(new, len(hashes)))
                cuts = np.searchsorted(owner[new], np.arange(1, count))
                rows += zip(chance, symbols, np.split(hashes[new], cuts), np.split(times, cuts), strict=True)
            yield pd.DataFrame(rows, columns=["chance", "symbols", "hashes", "times"])

    return look_up(text)


def perplexities(docs: DataFrame, model: TextModel, store: Store = materialize) -> DataFrame:
    """``doc_id``, ``lang`` and ``perplexity`` per character of whole texts; NULL where there is none.

    Documents take turns by their identifier, so ``docs`` is read once per turn.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model.spelling, model.unseen, model.border, model.frequent, model.frequent_gains, model.bloom))
    turns = []
    for turn in range(TURNS):
        mine = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(TURNS)) == turn)
        with short_lived_tables(spark) as store_turn:
            found = store_turn(mine.select(F.monotonically_increasing_id().alias("row"), "doc_id", "lang", _look_up(
                F.col("text"), shared).alias("found")).select("row", "doc_id", "lang", "found.*"), "spelled")
            # The columns that differ from row to row stand together, which compresses better.
            rare = (found.select("row", F.explode(F.arrays_zip("hashes", "times")).alias("rare"))
                    .select("rare.times", F.col("rare.hashes").alias("hash"), "row"))
            added = rare.join(model.gains, "hash").groupBy("row").agg(F.sum(F.col("gain") * F.col("times")).alias("added"))
            chance = F.col("chance") + F.coalesce("added", F.lit(0.0))
            turns.append(store(found.drop("hashes", "times").join(added, "row", "left").select(
                "doc_id", "lang", F.when(F.col("symbols") > 0, F.round(F.exp(-chance / F.col("symbols")), 6)).alias("perplexity")), "perplexity"))
    shared.destroy()
    return reduce(DataFrame.unionByName, turns)


def _withheld() -> Column:
    """A quarter of the trusted documents, whose words are not learned."""
    return F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit("withheld")), F.lit(4)) == 0, F.lit(False))


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of all documents that ``ids`` names."""
    return docs.select("doc_id", "text").join(small_side(ids.select("doc_id")), "doc_id", "left_semi").select("text")


def score_quality(docs: DataFrame, trusted: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity``, the accepted range and ``keep`` of every document.

    ``trusted`` lists the ``doc_id`` of documents to learn from.
    """
    ids = materialize(trusted.select("doc_id", _withheld().alias("withheld")).distinct(), "trusted")
    with short_lived_tables(docs.sparkSession) as store:
        model = train(_texts_of(docs, ids.where(~F.col("withheld"))), store)
        scored = perplexities(docs, model)

    def cut(values: Column, at: float) -> Column:
        return F.percentile_approx(values, F.lit(at), 10_000)

    value, new = F.col("perplexity"), F.when(F.col("withheld"), F.col("perplexity"))
    limits = F.struct(cut(value, quantile).alias("lowest"),
                      F.coalesce(cut(new, 1 - quantile), cut(value, 1 - quantile)).alias("highest"))
    known = scored.join(small_side(ids), "doc_id")
    ranges = known.groupBy(F.col("lang").alias("of")).agg(limits.alias("own"))
    accepted = F.coalesce("own", "overall")
    return (scored.join(ranges, F.col("lang").eqNullSafe(F.col("of")), "left").join(F.broadcast(known.agg(limits.alias("overall"))))
            .withColumns({"lowest": accepted["lowest"], "highest": accepted["highest"]})
            .select("doc_id", "lang", "perplexity", "lowest", "highest", (value.isNotNull() & F.coalesce(
                value.between(F.col("lowest"), F.col("highest")), F.lit(True))).alias("keep")))


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all stored documents, learned from those labelled good and harmless."""
    trusted = read_stored(spark, folder, "labels").where("quality = 1 AND toxic = 0")
    with small_text_batches(spark):
        return score_quality(read_stored(spark, folder, "documents"), trusted)
