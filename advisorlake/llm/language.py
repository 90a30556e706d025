"""Language of every word and document by a linear-chain conditional random field.

Words are runs of letters. A word's score for a language adds up learned weights
of its character trigrams (with word borders), its first and last three letters,
and, for words frequent in training, the word itself. Learned transitions say
how readily a text switches language. Forward-backward over passages of
``PASSAGE`` words gives the probability of each language for each word; a
document's language is the one with the highest mean over all its words.

The field is fitted on one short passage from each of at most
``TRAINING_DOCUMENTS`` labelled documents of each language, chosen by a hash, so a
language is learned as well in a large corpus as in a small one. Passages of two
documents are joined, so the training text switches language like the texts that
the field has to read.

These probabilities only weigh learned languages against each other. Whether a
text is in any of them shows in how likely its trigrams are in the languages that
the field reads in its words: far less than in the training passages, and it is in
none. A text may mix learned languages freely.

Defined results for odd input: NULL texts and texts without letters are ``und``
with score 0, as is everything if no labelled document exists; NULL labels are
not learned; repeated rows are labelled each; an empty table gives an empty
result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advisorlake.llm.characters import chunks, letters
from advisorlake.llm.common import WHITE_SPACE, read_stored

TRAINING_DOCUMENTS = 1500
PASSAGE = 64
UNDETERMINED = "und"
# Weights are found by hash: trigrams, affixes and whole words have a range each.
TRIGRAMS, AFFIXES, WORDS = 1 << 17, 1 << 16, 1 << 16
NOTHING = TRIGRAMS + AFFIXES + WORDS
FREQUENT = 5
ROUNDS, RATE = 25, 0.3

# A text may be so many bits a letter less likely than the passages of its languages, but must beat chance by one bit.
MARGIN, UNSEEN = 4.0, 0.02

FOUND = "lang_pred string, score double, other_words double, fit double"


@dataclass
class WordFeatures:
    """Features of the words of a chunk: trigrams letter by letter, and three more per word."""

    trigrams: np.ndarray
    first: np.ndarray
    extra: np.ndarray
    place: np.ndarray


def _mix(*parts: np.ndarray) -> np.ndarray:
    value = np.zeros(len(parts[0]), np.uint32)
    for part in parts:
        value = (value ^ part) * np.uint32(0x9E3779B1)
        value ^= value >> np.uint32(15)
    return value


def word_features(codes: np.ndarray) -> WordFeatures:
    """Find the words among lower-case code points that start and end outside a word."""
    letter = letters()[codes]
    codes = np.where(letter, codes, 0).astype(np.uint32)
    place = np.flatnonzero(letter)
    first = np.flatnonzero(~letter[place - 1])
    start, last = place[first], place[np.append(first[1:], len(place)) - 1] if len(first) else place[:0]
    trigrams = _mix(codes[place - 1], codes[place], codes[place + 1]) % TRIGRAMS
    size = last - start
    head = _mix(codes[start], codes[start + 1], np.where(size > 1, codes[start + np.minimum(size, 2)], 0))
    tail = _mix(codes[last], codes[last - 1], np.where(size > 1, codes[last - np.minimum(size, 2)], 0), codes[last])
    inside = (place - np.repeat(start, np.diff(np.append(first, len(place))))).astype(np.uint32)
    word = np.add.reduceat(_mix(codes[place], inside), first) if len(first) else head
    extra = np.stack([TRIGRAMS + head % AFFIXES, TRIGRAMS + tail % AFFIXES, TRIGRAMS + AFFIXES + word % WORDS])
    return WordFeatures(trigrams, first, extra.astype(np.int64), start)


@dataclass
class LanguageField:
    """Weights of a fitted field: a few megabytes, whatever the corpus."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    frequent: np.ndarray
    fits: np.ndarray | None = None

    def scores(self, words: WordFeatures) -> np.ndarray:
        """Score of every word (rows) for every language."""
        extra = words.extra.copy()
        extra[2][~self.frequent[extra[2] - TRIGRAMS - AFFIXES]] = NOTHING
        return np.add.reduceat(self.weights[words.trigrams], words.first, axis=0) + self.weights[extra].sum(axis=0)

    def word_probabilities(self, scores: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over passages; ``owner`` is the sorted document number of each word.

        Returns each word's language probabilities, and how often neighbours
        are expected to have each pair of languages.
        """
        begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        sizes = np.diff(np.append(begins, len(owner)))
        in_document = np.arange(len(owner)) - np.repeat(begins, sizes)
        passages = -(-sizes // PASSAGE)
        row = np.repeat(np.cumsum(passages) - passages, sizes) + in_document // PASSAGE
        column = in_document % PASSAGE
        potential = np.ones((PASSAGE, int(passages.sum()), len(self.languages)))
        potential[column, row] = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
        real = np.zeros(potential.shape[:2], bool)
        real[column, row] = True
        move = np.exp(self.transitions)

        forward = np.empty_like(potential)
        state = potential[0]
        for t in range(PASSAGE):
            if t:
                state = (forward[t - 1] @ move) * potential[t]
            forward[t] = state / state.sum(axis=1, keepdims=True)
        pairs = np.zeros_like(move)
        backward = np.ones_like(potential[0])
        result = np.empty_like(potential)
        for t in range(PASSAGE - 1, -1, -1):
            both = forward[t] * backward
            result[t] = both / both.sum(axis=1, keepdims=True)
            if t:
                ahead = potential[t] * backward
                joint = forward[t - 1][:, :, None] * move * ahead[:, None, :]
                pairs += (joint / joint.sum(axis=(1, 2), keepdims=True))[real[t]].sum(axis=0)
                before = ahead @ move.T
                backward = np.where(real[t][:, None], before / before.sum(axis=1, keepdims=True), 1.0)
        return result[column, row], pairs


def trigram_fits(trigrams: np.ndarray, source: np.ndarray, language: np.ndarray, languages: int) -> np.ndarray:
    """How many bits each trigram (rows) lies above the least accepted likelihood of each language.

    ``source`` is the passage and ``language`` the language of each trigram. What
    is usual in a language is measured on its passages, each left out of its counts.
    """
    counts = np.zeros((TRIGRAMS, languages))
    np.add.at(counts, (trigrams, language), 1)
    total = counts.sum(axis=0)
    _, passage, size = np.unique(source, return_inverse=True, return_counts=True)
    _, same, own = np.unique(source * TRIGRAMS + trigrams, return_inverse=True, return_counts=True)
    fresh = np.log2((counts[trigrams, language] - own[same] + UNSEEN) / (total[language] - size[passage] + UNSEEN * TRIGRAMS))
    usual = np.bincount(language, fresh, languages) / np.maximum(total, 1)
    least = np.maximum(usual - MARGIN, 1 - np.log2(TRIGRAMS))
    return (np.log2((counts + UNSEEN) / (total + UNSEEN * TRIGRAMS)) - least).astype(np.float32)


def fit(passages: list[tuple[str, str]], rounds: int = ROUNDS) -> LanguageField:
    """Fit on ``(text, language)`` passages by gradient ascent on the likelihood."""
    languages = sorted({language for _, language in passages})
    number = {language: i for i, language in enumerate(languages)}
    field = LanguageField(languages, np.zeros((NOTHING + 1, len(languages)), np.float32),
                          np.zeros((len(languages), len(languages))), np.zeros(WORDS, bool))
    if not passages:
        return field
    text = [t + " " for t, _ in passages]
    (_, starts, codes), = chunks(text, " ", size=1 << 62)
    words = word_features(codes)
    if not len(words.first):
        return field
    source = np.searchsorted(starts, words.place, side="right") - 1
    truth = np.array([number[language] for _, language in passages])[source]
    slots = words.extra[2] - TRIGRAMS - AFFIXES
    field.frequent = np.bincount(slots, minlength=WORDS) >= FREQUENT
    words.extra[2][~field.frequent[slots]] = NOTHING
    owner = source // 2  # two passages make one training text
    same = owner[1:] == owner[:-1]
    seen = np.zeros_like(field.transitions)
    np.add.at(seen, (truth[:-1][same], truth[1:][same]), 1)
    letters_of = np.diff(np.append(words.first, len(words.trigrams)))
    field.fits = trigram_fits(words.trigrams.astype(np.int64), np.repeat(source, letters_of), np.repeat(truth, letters_of), len(languages))
    squares, move_squares = np.full(field.weights.shape, 1e-3), np.full(seen.shape, 1e-3)
    for _ in range(rounds):
        scores = np.add.reduceat(field.weights[words.trigrams], words.first, axis=0) + field.weights[words.extra].sum(axis=0)
        probability, pairs = field.word_probabilities(scores.astype(float), owner)
        missing = -probability
        missing[np.arange(len(truth)), truth] += 1
        slope = np.stack([
            np.bincount(words.trigrams, np.repeat(missing[:, k], letters_of), NOTHING + 1)
            + sum(np.bincount(kind, missing[:, k], NOTHING + 1) for kind in words.extra)
            for k in range(len(languages))], axis=1) - 0.1 * field.weights
        slope[NOTHING] = 0
        squares += slope ** 2
        field.weights += (RATE * slope / np.sqrt(squares)).astype(np.float32)
        move = seen - pairs - 0.1 * field.transitions
        move_squares += move ** 2
        field.transitions += RATE * move / np.sqrt(move_squares)
    return field


def training_passages(docs: DataFrame, limit: int = TRAINING_DOCUMENTS) -> list[tuple[str, str]]:
    """A passage of half ``PASSAGE`` words from each of at most ``limit`` documents of each label, chosen by hash."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # A hash leaves about twice the limit of each label before anything is sorted, however large the corpus.
    shares = labelled.groupBy("lang").agg((F.lit(2.0 * limit) / F.count("*")).alias("share"))
    order = F.xxhash64("doc_id", F.lit("passage"))
    words = F.split("text", WHITE_SPACE)
    half = PASSAGE // 2
    start = F.pmod("order", F.greatest(F.size(words) - half, F.lit(0)) + 1).cast("int") + 1
    thinned = (labelled.join(F.broadcast(shares), "lang").withColumn("order", order)
               .where(F.pmod("order", F.lit(1 << 20)) <= F.col("share") * (1 << 20))
               .select("order", F.array_join(F.slice(words, start, half), " ").alias("text"), "lang"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order", "text"))
    return [tuple(r) for r in thinned.withColumn("place", place).where(F.col("place") <= limit)
            .orderBy("order", "text", "lang").select("text", "lang").collect()]


def label_languages(text: Column, field: LanguageField) -> Column:
    """Struct of ``lang_pred``, ``score`` (mean probability), ``other_words`` (share in other languages) and ``fit``.

    ``fit`` is positive if the words are likely enough in the learned languages, whichever they are.
    """
    @F.pandas_udf(FOUND)
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*field.languages, UNDETERMINED], dtype=object)
        for texts in batches:
            parts = [np.empty((0, 4))]
            for count, starts, codes in chunks(texts, " "):
                words = word_features(np.append(codes, np.uint32(32)))
                out = np.tile([len(field.languages), 0.0, 0.0, 0.0], (count, 1))
                if len(words.first) and field.languages:
                    owner = np.searchsorted(starts, words.place, side="right") - 1
                    each, _ = field.word_probabilities(field.scores(words).astype(float), owner)
                    known, begins, sizes = np.unique(owner, return_index=True, return_counts=True)
                    mean = np.add.reduceat(each, begins, axis=0) / sizes[:, None]
                    best = mean.argmax(axis=1)
                    other = each.argmax(axis=1) != np.repeat(best, sizes)
                    fits = (np.add.reduceat(field.fits[words.trigrams], words.first, axis=0) * each).sum(axis=1)
                    letters_of = np.diff(np.append(words.first, len(words.trigrams)))
                    out[known] = np.stack([best, mean.max(axis=1), np.add.reduceat(other, begins, dtype=float) / sizes,
                                           np.add.reduceat(fits, begins) / np.add.reduceat(letters_of, begins)], axis=1)
                parts.append(out)
            rows = np.concatenate(parts)
            yield pd.DataFrame({"lang_pred": names[rows[:, 0].astype(int)], "score": np.clip(rows[:, 1], 0, 1),
                                "other_words": rows[:, 2], "fit": rows[:, 3]})

    return label(text)


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents outside the held-out quarter and label all of them."""
    field = fit(training_passages(docs.where(~held_out(F.col("doc_id")))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       label_languages(F.col("text"), field).alias("found")).select(
                           "doc_id", "held_out", "found.lang_pred", "found.score", "found.other_words")


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose words are in learned languages, be it one or several."""
    field = fit(training_passages(docs))
    return docs.where(label_languages(F.col("text"), field)["fit"] > 0)


def run_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all stored documents."""
    return identify_languages(read_stored(spark, folder, "documents"))
