"""Score texts for quality, learned from good examples and unlabelled texts.

Only some good texts are known for certain; nobody marked the bad ones.  The share
of good texts among all, the class prior, is estimated from the part of the
unlabelled texts that looks least like the good ones.  A model then minimises the
risk of wrong scores: errors on good texts weigh with the prior, and errors on bad
texts are those on unlabelled ones less what good texts among them add.  That
difference estimates a risk, so it is kept from falling below zero, where the model
would only learn the examples by heart.

A text is described by dense features.  Each is cut into ranges by its quantiles,
and the model adds up one weight per feature and range.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbleweed.llm import words as W
from tumbleweed.llm.toxicity import fold_of

FEATURES = ["capitals", "digits", "symbols", "loud", "word_length", "sentence_length", "variety",
            "commonest", "repeated", "length"]
LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOUD = b"!?"
# ASCII signs that plain sentences hardly use.
SYMBOLS = b"#$%&*+/<=>@\\^_`{|}~[]"
# The ranges of a feature end at these quantiles; few texts are odd, so the ends are finer.
QUANTILES = [0.003, 0.01, 0.02, 0.04, *np.linspace(0.08, 0.92, 13), 0.96, 0.98, 0.99, 0.997]


def describe(text: bytes) -> list[float]:
    """The features of one text, in the order of ``FEATURES``."""
    words = text.split()
    size, total = max(len(text), 1), max(len(words), 1)

    def share(signs: bytes) -> float:
        return 1 - len(text.translate(None, signs)) / size if text else 0.0

    counts = Counter(words)
    return [share(LETTERS), share(b"0123456789"), share(SYMBOLS), share(LOUD), size / total,
            total / (1 + sum(map(text.count, (b". ", b".\n")))), len(counts) / total ** 0.8,
            max(counts.values(), default=0) / total,
            sum(a == b for a, b in zip(words, words[1:])) / total, float(np.log1p(total))]


def described(texts: pa.Array) -> np.ndarray:
    """One row of features per text; null counts as empty."""
    return np.array([describe((t.as_py() or "").encode()) for t in texts], float).reshape(-1, len(FEATURES))


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


class QualityModel:
    """One weight for each range of each feature, and the class prior."""

    def __init__(self, rows: np.ndarray):
        self.bounds = [np.unique(np.quantile(c, QUANTILES)) for c in rows.T]
        self.weights = np.zeros((len(QUANTILES) + 1) * len(self.bounds))
        self.bias, self.prior = 0.0, 0.0

    def places(self, rows: np.ndarray) -> np.ndarray:
        """Which weights count for each row."""
        return np.column_stack([np.searchsorted(b, c, "left") + i * (len(QUANTILES) + 1)
                                for i, (b, c) in enumerate(zip(self.bounds, rows.T))])

    def margin(self, places: np.ndarray) -> np.ndarray:
        return self.weights[places].sum(axis=1) + self.bias

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability that each text is good."""
        return _probability(self.margin(self.places(rows)))

    def fit(self, places: np.ndarray, slopes, steps: int = 1500, rate: float = 0.1, decay: float = 1e-5) -> None:
        """Descend along ``slopes(margins)``, the risk's slope at each row (Adam)."""
        first = second = np.zeros(len(self.weights) + 1)
        for step in range(1, steps + 1):
            slope = slopes(self.margin(places))
            change = np.bincount(places.ravel(), np.repeat(slope, places.shape[1]), len(self.weights))
            change = np.append(change + decay * self.weights, slope.sum())
            first, second = 0.9 * first + 0.1 * change, 0.999 * second + 0.001 * change ** 2
            move = rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-9)
            self.weights -= move[:-1]
            self.bias -= move[-1]


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray, doubt: float = 0.1) -> float:
    """The share of good texts among the unlabelled ones, from scores that tell the two apart.

    Above each score lie a share of the good texts and one of the unlabelled.
    Where no bad text scores that high, their ratio is the prior; elsewhere it is
    larger.  The least ratio counts, with an allowance for small shares, which
    chance moves more.
    """
    at = np.unique(good)
    above_good = 1 - np.searchsorted(np.sort(good), at) / len(good)
    above_all = 1 - np.searchsorted(np.sort(unlabelled), at) / len(unlabelled)
    noise = sum(np.sqrt(np.log(4 / doubt) / 2 / n) for n in (len(good), len(unlabelled)))
    best = np.argmin((above_all + noise) / above_good)
    return float(np.clip(above_all[best] / above_good[best], 0.01, 0.99))


def fit(good: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Learn from the features of good and of unlabelled texts."""
    rows = np.concatenate([good, unlabelled])
    is_good = np.arange(len(rows)) < len(good)
    weight = np.where(is_good, 1 / len(good), 1 / len(unlabelled))

    # Half of the rows teach a model to tell good from unlabelled; the others show
    # how far it can.
    apart = QualityModel(rows)
    places = apart.places(rows)
    half = np.arange(len(rows)) % 2 == 0
    apart.fit(places[half], lambda m: weight[half] * (_probability(m) - is_good[half]), steps=400)
    margins = apart.margin(places)
    held = ~half if (~half & is_good).any() and (~half & ~is_good).any() else half
    prior = estimate_prior(margins[held & is_good], margins[held & ~is_good])

    def slopes(margin: np.ndarray) -> np.ndarray:
        chance = _probability(margin)
        # Risk of calling a text good, over the unlabelled less the good ones.
        wrong = np.logaddexp(0, margin) * weight
        bad = wrong[~is_good].sum() - prior * wrong[is_good].sum()
        as_bad = np.where(is_good, -prior, 1) * weight * chance
        if bad < 0:
            return -as_bad
        return as_bad + np.where(is_good, prior * weight * (chance - 1), 0)

    model = QualityModel(rows)
    model.prior = prior
    model.fit(places, slopes)
    return model


def train(docs: DataFrame, labels: DataFrame, held_out: int | None = 2, sample: int = 10_000) -> QualityModel | None:
    """Learn from labelled good texts and from unlabelled texts outside the fold ``held_out``.

    ``labels`` has ``doc_id`` and ``quality``; only rows of quality 1 count, and
    null ids are left out.  At most ``sample`` good and ``sample`` unlabelled texts
    are used, chosen by a hash of their id, which bounds the work whatever the size
    of the corpus.  Without texts of either kind there is no model.
    """
    def chosen(rows: DataFrame, good: bool) -> DataFrame:
        rows = rows.select(F.col("doc_id").cast("long")).where("doc_id IS NOT NULL")
        if held_out is not None:
            rows = rows.where(fold_of("doc_id") != held_out)
        return rows.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) \
            .withColumn("good", F.lit(good))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = described(batch.column("text")).T.copy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("good"), *map(pa.array, columns)], ["good", *FEATURES])

    wanted = chosen(labels.where(F.col("quality").cast("int") == 1), True).union(chosen(docs, False))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = texts.join(F.broadcast(wanted), "doc_id").select("good", "text").mapInArrow(
        run, "good boolean, " + ", ".join(f"{f} double" for f in FEATURES)).toArrow()
    good = rows["good"].to_numpy()
    table = np.column_stack([rows[f].to_numpy() for f in FEATURES])
    if good.all() or not good.any():
        return None
    # Rows arrive in the order in which tasks end; the model must not depend on it.
    good, unlabelled = (part[np.lexsort(part.T)] for part in (table[good], table[~good]))
    return fit(good, unlabelled)


def quality_report(docs: DataFrame, labels: DataFrame, held_out: int = 2, threshold: float = 0.7) -> DataFrame:
    """Score every text with a model that has not seen the fold ``held_out``.

    ``docs`` has ``doc_id`` and ``text``; other columns play no part.  Returns
    ``doc_id``, ``held_out``, ``score`` (0 to 1, the probability of a good text)
    and ``predicted`` (1 from ``threshold`` on), one row per row of ``docs``.  Null
    texts are scored as empty ones.  Without a model every score is 0.
    """
    model = train(docs, labels, held_out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                scores = np.zeros(part.num_rows) if model is None else model.score(described(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", F.coalesce(fold_of("doc_id") == held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
