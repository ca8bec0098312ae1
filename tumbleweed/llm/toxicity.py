"""Score texts for toxicity with gradient-boosted trees over dense features.

Abusive words and word stems are learned from labelled texts.  Each text is
then described by how many of them it holds, how near they stand to words that
address the reader, and its capitals, punctuation and disguised words.  Boosted
trees score these features, and isotonic regression turns scores into
probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumbleweed.session import materialize, temporary_tables

# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    b"you your yours yourself youre u ur du dich dir dein deine deiner ihr euch euer "
    b"tu te toi ton ta tes vous votre vos usted ustedes ti tus".split())
NEAR_WORDS = 5
# Distinct terms that a task counts before it hands them on, which bounds its memory.
TERMS_AT_ONCE = 200_000

# Digits and signs that stand for letters in disguised words, after lower-casing.
LOOKALIKES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ013457@$",
                             b"abcdefghijklmnopqrstuvwxyzoieastas")
LOUD = b"!?*#%&^~"
DROPPED = b"!?*#%&^~.,;:'\"()[]{}<>|/\\_-+="
STEMS = (4, 5)

FEATURES = ["hits", "density", "strongest", "near_reader", "reader", "capitals", "punctuation",
            "disguised", "length"]


def words_of(text: bytes) -> list[bytes]:
    """Words in lower case, without punctuation and with disguises undone."""
    return text.translate(LOOKALIKES, DROPPED).split()


def terms_of(words: list[bytes]) -> set[bytes]:
    """The distinct words and their stems, which end in a star."""
    found = set(words)
    return found.union(*({w[:n] + b"*" for w in found if len(w) > n} for n in STEMS))


def learn_lexicon(labelled: DataFrame, size: int, least: int) -> dict[bytes, float]:
    """The words and stems that mark toxic texts, with their log odds.

    A term needs ``least`` toxic texts and odds of 20 or more against the other
    texts; the ``size`` strongest are kept, so the result is bounded.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                seen[toxic].update(terms_of(words_of((text.as_py() or "").encode())))
                if len(seen[0]) + len(seen[1]) >= TERMS_AT_ONCE:
                    yield counted(seen)
                    seen = {0: Counter(), 1: Counter()}
        yield counted(seen)

    def counted(seen: dict[int, Counter]) -> pa.RecordBatch:
        terms = list(seen[0].keys() | seen[1].keys())
        return pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.binary()), *(pa.array([seen[toxic][t] for t in terms], pa.int64())
                                             for toxic in (1, 0))],
            ["term", "toxic", "clean"])

    totals = labelled.groupBy("toxic").count().collect()
    texts = {row["toxic"]: row["count"] for row in totals}
    odds = F.log((F.col("toxic") + 0.1) / (texts.get(1, 0) + 1)) \
        - F.log((F.col("clean") + 0.1) / (texts.get(0, 0) + 1))
    found = (
        labelled.select("text", "toxic").mapInArrow(count, "term binary, toxic long, clean long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= least).withColumn("odds", odds)
        .where(F.col("odds") >= float(np.log(20)))
        .orderBy((F.col("odds") * F.sqrt("toxic")).desc(), "term").limit(size).collect()
    )
    return {bytes(row["term"]): row["odds"] for row in found}


def text_features(docs: DataFrame, lexicon: dict[bytes, float]) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, then columns that are kept) with each
    text replaced by its features."""
    kept = [c for c in docs.columns if c != "text"]
    heads = frozenset(term.rstrip(b"*")[:4] for term in lexicon)

    def strength(word: bytes) -> float:
        return max(lexicon.get(t, 0.0) for t in (word, *(word[:n] + b"*" for n in STEMS)))

    def describe(text: bytes) -> list[float]:
        words = words_of(text)
        found = [(i, s) for i, w in enumerate(words) if w[:4] in heads and (s := strength(w)) > 0]
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1])
                   for i, _ in found)
        total, n = max(len(words), 1), max(len(text), 1)
        loud = n - len(text.translate(None, LOUD))
        capitals = n - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        disguised = n - len(text.translate(None, b"01345$@"))
        return [float(len(found)), len(found) / total, max((s for _, s in found), default=0.0),
                near / total, len(SECOND_PERSON.intersection(words)) / total,
                capitals / n, loud / n, disguised / n, float(np.log1p(len(words)))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [describe((t.as_py() or "").encode()) for t in batch.column("text")]
            table = np.array(rows, float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *(pa.array(c) for c in table.T.copy())],
                [*kept, *FEATURES])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return docs.mapInArrow(run, ", ".join(fields + [f"{f} double" for f in FEATURES]))


class ToxicityModel:
    """A lexicon, boosted trees and a calibration, learned from labelled texts."""

    def __init__(self, lexicon, trees, calibration):
        self.lexicon, self.trees, self.calibration = lexicon, trees, calibration

    def score(self, docs: DataFrame, keep: list[str]) -> DataFrame:
        """The columns ``keep`` of ``docs`` as the struct ``row``, and ``score``, the
        probability that the text is toxic.

        One row per row of ``docs``; null and empty texts are scored like any
        other.
        """
        rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"),
                           F.col("text").cast("string"))
        described = text_features(rows, self.lexicon)
        if self.trees is None:
            return described.select("row", F.lit(0.0).alias("score"))
        raw = with_margin(self.trees, described)
        # A little of the raw margin keeps the order among equal calibrated values.
        calibrated = F.least(F.greatest(F.col("calibrated"), F.lit(0.0)), F.lit(1.0))
        return self.calibration.transform(raw).select(
            "row", (0.99 * calibrated + 0.01 * F.col("margin")).alias("score"))


def with_margin(trees, described: DataFrame) -> DataFrame:
    """Add the trees' own probability as ``margin``."""
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described)
    return trees.transform(vectors).withColumn(
        "margin", vector_to_array("probability")[1]).drop("features", "rawPrediction",
                                                          "probability", "prediction")


def fold_of(doc_id: Column | str) -> Column:
    """One of four folds: CRC-32 of the id as text, modulo 4."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4


def train(docs: DataFrame, labels: DataFrame, held_out: int | None = 2,
          lexicon_size: int = 2_000, least: int = 5) -> ToxicityModel:
    """Learn from all labelled documents outside the fold ``held_out``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``
    (0 or 1; other labels and null ids are left out, and 1 wins over 0).  A
    quarter of the labelled documents calibrates the scores, the others fit the
    trees.  Without labels of both kinds every score is 0.
    """
    known = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    if held_out is not None:
        known = known.where(fold_of("doc_id") != held_out)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Labels grow with the documents: broadcasting them would pass them all through the driver.
    labelled = materialize(texts.join(known.hint("merge"), "doc_id"), "labelled")
    lexicon = learn_lexicon(labelled, lexicon_size, least)
    table = materialize(text_features(labelled.select("doc_id", "text", "toxic"), lexicon), "features")
    calibrating = F.xxhash64("doc_id") % 4 == 0
    fitting = table.where(~calibrating)
    if fitting.select("toxic").distinct().count() < 2:
        return ToxicityModel(lexicon, None, None)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(fitting)
    trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, seed=7).fit(vectors)
    margins = with_margin(trees, table.where(calibrating) if table.where(calibrating).head(1)
                          else table)
    # Many texts share a margin; one weighted row stands for all of them.
    calibration = IsotonicRegression(featuresCol="margin", labelCol="toxic", weightCol="texts",
                                     predictionCol="calibrated").fit(
        margins.groupBy("margin").agg(F.avg("toxic").alias("toxic"),
                                      F.count("*").cast("double").alias("texts")))
    return ToxicityModel(lexicon, trees, calibration)


def toxicity_report(docs: DataFrame, labels: DataFrame, held_out: int = 2,
                    threshold: float = 0.3) -> DataFrame:
    """Score every document with a model that has not seen the fold ``held_out``.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from
    ``threshold`` on), one row per row of ``docs``.
    """
    with temporary_tables(docs.sparkSession):
        model = train(docs, labels, held_out)
    scored = model.score(docs, ["doc_id"]).select("row.doc_id", "score")
    return scored.select(
        "doc_id", F.coalesce(fold_of("doc_id") == held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, all columns unchanged."""
    with temporary_tables(docs.sparkSession):
        model = train(docs, labels, held_out=None)
    scored = model.score(docs, docs.columns)
    return scored.where(F.col("score") < threshold).select("row.*")
