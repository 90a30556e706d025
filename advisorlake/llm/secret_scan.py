"""Find credentials in documents, with a random forest that removes false positives.

There are two kinds of candidates: runs of 16 or more credential characters with
digits in them, and whatever is assigned to a name with a credential word in it,
however short and whatever its signs. Each gets features of the value (length, how its characters follow each
other, how much of it dictionary words cover), of the document's path and of the
neighbouring words. A random forest trained on labelled findings decides.

Labelled findings are a table like the result of :func:`candidates` with a
``label`` of 1 or 0. Where there is none, :func:`invented_findings` makes a
fixed number of examples of both kinds by rule.

Defined results for odd input: NULL and empty texts have no findings; a NULL
path is an empty path; repeated rows are reported each; an empty table gives an
empty result. Other columns are ignored.
"""

from __future__ import annotations

import base64
import math
import random
import re
import string
import uuid
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorlake.llm.common import materialize, packed, read_stored, small_side, with_text_key

CREDENTIAL_WORDS = frozenset("token secret password passwd pwd key apikey auth authorization bearer credential "
                             "credentials access private login".split())
RUN = re.compile(r"(?<![A-Za-z0-9_+/\-])(?=[A-Za-z_+/\-]*[0-9])[A-Za-z0-9_+/\-]{16,}={0,2}(?![A-Za-z0-9_+/\-])")
ASSIGNMENT = re.compile(r"(?::=|=>|=+|:)[ \t]*(?:(?:bearer|basic)[ \t]+)?", re.IGNORECASE)
NAME_CHARACTERS = 60
_NAME = rf"(?:{'|'.join(sorted(CREDENTIAL_WORDS))})[\w\-]*"
NAME = re.compile(rf"{_NAME}[\"'`\]]*[ \t]*$", re.IGNORECASE)
# In quotes up to the closing one; else up to white space or a sign that ends the value, such as the & of a query.
VALUE = re.compile(rf"([\"'`])(?P<quoted>[^\n]+?)\1|(?!{_NAME}[:=])(?P<plain>(?:[^\s\"'`,;&)\]}}>]|[,;&)\]}}>](?![\w\-]*=|[\s\"'`,;&)\]}}>.]|$))+)",
                   re.IGNORECASE)
HARMLESS_WORDS = frozenset("commit revision checksum digest sha sha1 sha256 md5 hash etag uuid guid id integrity build "
                           "version example sample placeholder dummy fake order invoice card phone".split())
# Words that placeholders and identifiers are made of.
DICTIONARY = ("example", "sample", "test", "dummy", "fake", "placeholder", "changeme", "change", "your", "here", "token",
              "secret", "password", "user", "admin", "default", "config", "value", "name", "file", "path", "page", "image",
              "section", "chapter", "version", "release", "module", "function", "object", "service", "client", "server")
HARMLESS_PATH = re.compile(r"test|example|sample|doc|lock|fixture|vendor", re.IGNORECASE)
# Variables, calls and placeholders stand for a value that is elsewhere.
REFERENCE = re.compile(r"[$%]?[{<(\[*].*|\$\w+|[A-Za-z_][\w.]*[(\[].*|[a-z_]+(\.[a-z_]+)+", re.DOTALL)
CONTEXT_CHARACTERS = 60
REPLACEMENT = "[SECRET]"

FEATURES = ("length", "digits", "upper_case", "hexadecimal", "class_changes", "entropy", "vowel_pairs", "dictionary_cover",
            "harmless_path", "credential_before", "harmless_before", "assigned", "quoted", "dashes", "signs", "reference")
FOUND = "array<struct<start:int,length:int,features:array<double>>>"

TREES, DEPTH, SEED = 30, 6, 7
EXAMPLES = 4000


def features_of(text: str, start: int, end: int, path: str = "") -> list[float]:
    """Feature values of the candidate ``text[start:end]``, in the order of ``FEATURES``."""
    value = text[start:end]
    size = len(value)
    before, after = text[max(0, start - CONTEXT_CHARACTERS):start], text[end:end + 1]
    words = re.findall(r"[a-z0-9]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", before).lower())[-3:]
    kinds = "".join("d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "o" for c in value)
    lowered, covered = value.lower(), set()
    for word in DICTIONARY:
        for match in re.finditer(word, lowered):
            covered.update(range(match.start(), match.end()))
    return [float(x) for x in (
        size, kinds.count("d") / size, kinds.count("u") / size, sum(c in string.hexdigits for c in value) / size,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
        -sum(n / size * math.log2(n / size) for n in Counter(value).values()),
        len(re.findall(r"[bcdfghjklmnpqrstvwxyz][aeiou]", lowered)) / size, len(covered) / size,
        bool(HARMLESS_PATH.search(path)), bool(CREDENTIAL_WORDS.intersection(words)), bool(HARMLESS_WORDS.intersection(words)),
        bool(re.search(r"[=:]\W*$", before)), before[-1:] in {'"', "'", "`"} and after == before[-1:], value.count("-"),
        sum(k == "o" and c not in "_+/-= " for k, c in zip(kinds, value)) / size, bool(REFERENCE.fullmatch(value)))]


def spans(text: str) -> list[tuple[int, int]]:
    """Start and end of all candidates in order; a run inside an assigned value is part of that."""
    assigned, end = [], 0
    for mark in ASSIGNMENT.finditer(text):
        if mark.start() >= end and NAME.search(text, max(0, mark.start() - NAME_CHARACTERS), mark.start()):
            value = VALUE.match(text, mark.end())
            if value:
                start, end = value.span(value.lastgroup)
                assigned.append((start, end))
    starts, ends = [s for s, _ in assigned], [e for _, e in assigned]
    runs = [m.span() for m in RUN.finditer(text)]
    return sorted(assigned + [(s, e) for s, e in runs if bisect_right(ends, s) == bisect_left(starts, e)])


def candidates(text: Column, path: Column) -> Column:
    """All candidates of a text: ``start`` and ``length`` in characters, and ``features``."""
    @F.pandas_udf(FOUND)
    def find(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, paths in batches:
            yield pd.Series([[{"start": start, "length": end - start,
                               "features": features_of(t, start, end, p or "")} for start, end in spans(t or "")]
                             for t, p in zip(texts, paths, strict=True)], dtype=object)

    return find(text, path)


def invented_findings(spark: SparkSession, examples: int = EXAMPLES, seed: int = SEED) -> DataFrame:
    """``features`` and ``label`` of examples made by rule: none of the values was ever a credential."""
    rng = random.Random(seed)
    fillers = "the of and with from over und der mit que para les une dans near list note item".split()

    def filler(n: int) -> str:
        return " ".join(rng.choice(fillers) for _ in range(n))

    def characters(alphabet: str, low: int, high: int) -> str:
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(low, high))) + str(rng.randint(0, 9))

    def random_value() -> str:
        mixed = string.ascii_letters + string.digits
        value = rng.choice([
            lambda: rng.randbytes(rng.choice((16, 20, 24, 32))).hex(), lambda: characters(mixed, 19, 63),
            lambda: base64.b64encode(rng.randbytes(rng.choice((20, 30, 33)))).decode(),
            lambda: rng.choice(("sk_", "pk-", "ghx_", "AK")) + characters(mixed, 20, 40),
            lambda: base64.b64encode(rng.randbytes(rng.randint(100, 3000))).decode()])()
        return value.upper() if rng.random() < 0.1 else value

    def password() -> str:
        signs = "!#$%&*+-.?@^_~"
        word = "".join(rng.choice("bcdfgklmnprst") + rng.choice("aeiou0134") for _ in range(rng.randint(2, 4)))
        return rng.choice([
            lambda: word.title() + rng.choice(signs) + str(rng.randint(0, 9999)), lambda: word + str(rng.randint(10, 9999)),
            lambda: "".join(rng.choice(string.ascii_letters + string.digits + signs) for _ in range(rng.randint(8, 24))),
            lambda: "".join(rng.choice(string.ascii_letters) for _ in range(rng.randint(12, 40))),
            lambda: ".".join(characters(string.ascii_letters + string.digits, 15, 60) for _ in range(3))])()

    def no_password() -> str:
        name = "_".join(rng.choice(DICTIONARY) for _ in range(rng.randint(1, 2)))
        return rng.choice([
            lambda: rng.choice((*fillers, *DICTIONARY, "None", "null", "true", "false", "required", "string", "optional")),
            lambda: str(rng.randint(0, 9999)), lambda: f"{name}()", lambda: f"${{{name.upper()}}}", lambda: f"<{name}>",
            lambda: f"{name}.{rng.choice(DICTIONARY)}", lambda: "*" * rng.randint(3, 12), lambda: filler(rng.randint(2, 6)),
            lambda: f'{name}["{rng.choice(DICTIONARY)}"]'])()

    def secret() -> str:
        word = rng.choice(sorted(CREDENTIAL_WORDS))
        word = rng.choice((word, word.upper(), f"my_{word}", f"{word.title()}"))
        mark = rng.choice((" = ", "=", ": ", ":", " := ", " "))
        quote = rng.choice(('"', "'", "", '"'))
        if mark != " " and rng.random() < 0.4:
            return f"{word}{mark}{quote}", password(), quote
        return f"{word}{mark}{quote}", random_value(), quote

    def harmless() -> str:
        word = rng.choice(sorted(HARMLESS_WORDS)) if rng.random() < 0.7 else rng.choice(fillers)
        value = rng.choice([
            random_value, lambda: str(uuid.UUID(int=rng.getrandbits(128))), lambda: str(rng.randrange(10**15, 10**19)),
            lambda: "-".join(rng.choice(DICTIONARY) for _ in range(4)) + f"-{rng.randint(1, 99)}",
            lambda: "_".join(rng.choice(DICTIONARY) for _ in range(3)) + f"_{rng.randint(1, 99)}"])()
        quote = rng.choice(("", "", '"'))
        return f"{word}{rng.choice((' ', ' ', ': ', '='))}{quote}", value, quote

    def placeholder() -> str:
        word, quote = rng.choice(sorted(CREDENTIAL_WORDS)), rng.choice(('"', ""))
        if rng.random() < 0.6:
            return f"{word}{rng.choice((' = ', '=', ': '))}{quote}", no_password(), quote
        value = "-".join(rng.choice(DICTIONARY) for _ in range(rng.randint(3, 5))) + f"-{rng.randint(1, 99)}"
        if rng.random() < 0.5:  # card and account numbers also stand near credentials
            return f"{word} = {quote}{random_value()}{quote} ", str(rng.randrange(10**15, 10**19)), ""
        return f"{word}={quote}", value, quote

    rows = []
    for i in range(examples):
        lead, value, quote = (secret, harmless, secret, placeholder if i % 8 == 3 else harmless)[i % 4]()
        text = f"{filler(5)} {lead}"
        path = rng.choice(("src/main", "notes", "", "web/page", "tests/data" if i % 2 else "app"))
        rows.append((features_of(f"{text}{value}{quote} {filler(3)}", len(text), len(text) + len(value), path), 1 - i % 2))
    return spark.createDataFrame(rows, "features array<double>, label int")


def train(findings: DataFrame) -> RandomForestClassificationModel:
    """Fit the forest on labelled findings."""
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, featuresCol="vector", labelCol="label")
    return forest.fit(findings.select(array_to_vector("features").alias("vector"), F.col("label").cast("double")))


def find_secrets(docs: DataFrame, forest: RandomForestClassificationModel, path_col: str = "source",
                 threshold: float = 0.5) -> DataFrame:
    """Findings that the forest believes: ``doc_id``, ``start``, ``length``, ``score`` and the document's keys."""
    found = (with_text_key(docs.select("doc_id", "text", F.col(path_col).alias("path")))
             .select("doc_id", "_text_key", "_text_key2", F.explode(candidates(F.col("text"), F.col("path"))).alias("found"))
             .select("doc_id", "_text_key", "_text_key2", "found.start", "found.length", array_to_vector("found.features").alias("vector")))
    return (forest.transform(found).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
            .where(F.col("score") >= threshold).select("doc_id", "start", "length", "score", "_text_key", "_text_key2"))


def redact_secrets(docs: DataFrame, forest: RandomForestClassificationModel, path_col: str = "source") -> DataFrame:
    """The documents with every finding replaced; all others stay exactly as they are."""
    spans = materialize(find_secrets(docs, forest, path_col).groupBy("_text_key", "_text_key2")
                        .agg(F.sort_array(F.collect_set(F.struct("start", "length")), asc=False).alias("_spans")), "secrets")
    # From the last finding to the first, so that earlier positions stay valid.
    text = F.col("document.text")
    clean = F.aggregate("_spans", text, lambda text, span: F.concat(
        F.substring(text, F.lit(1), span["start"]), F.lit(REPLACEMENT),
        F.substring(text, span["start"] + span["length"] + 1, F.length(text))))
    redacted = F.when(F.col("_spans").isNull(), text).otherwise(clean)
    return (packed(docs).join(small_side(spans, "_spans"), ["_text_key", "_text_key2"], "left")
            .select(F.col("document").withField("text", redacted).alias("document")).select("document.*"))


def run_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all stored documents."""
    return find_secrets(read_stored(spark, folder, "documents"), train(invented_findings(spark))).drop("_text_key", "_text_key2")
