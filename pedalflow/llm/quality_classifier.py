"""Quality classifier: a support vector machine on naive Bayes features.

Each text is a set of n-grams: runs of three bytes, and whether words repeat at
once. A present n-gram counts as the logarithm of how much likelier it is in
good texts, and a linear hinge-loss model on these is fitted by dual coordinate
descent. Only the fit is local, on a bounded sample; Spark gathers the sample
and scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.words import WHITE_SPACE, hash_words, letter_values, pieces
from pedalflow.session import read_table

#: N-grams share so many places by their hash; the last ones tell of repeated words.
PLACES = 1 << 16
REPEATS = 4
#: Labelled texts that the model is fitted on at most.
SAMPLE_TEXTS = 8000
#: Least score of a text that counts as good.
THRESHOLD = 0.7
SLICE = 1 << 20


def ngram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The places of each text's n-grams, ascending. A text without bytes has none."""
    words = hash_words(texts, letter_values(WHITE_SPACE, lower_case=False))
    same = np.zeros(len(words.hashes) + 1, np.int64)
    same[2:] = np.cumsum(words.hashes[1:] == words.hashes[:-1]) if len(words.hashes) else 0
    for i in range(len(texts)):
        seen = np.zeros(PLACES, bool)
        start, end = int(words.offsets[i]), int(words.offsets[i + 1])
        for at in range(start, end - 2, SLICE):
            raw = words.raw[at : min(at + SLICE + 2, end)].astype(np.uint32)
            seen[((raw[:-2] * np.uint32(0x9E3779B1) ^ raw[1:-1] * np.uint32(0x85EBCA6B) ^ raw[2:] * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F) >> np.uint32(16)) % np.uint32(PLACES - REPEATS)] = True
        first, last = words.first[i], words.first[i + 1]
        if last - first > 1:
            share = (same[last] - same[first + 1]) / (last - first - 1)
            seen[PLACES - REPEATS : PLACES - REPEATS + int(np.searchsorted([0.05, 0.1, 0.2, 0.4], share, "right"))] = True
        yield np.flatnonzero(seen)


@dataclass
class Model:
    """Weight of each n-gram's place, and the line that turns margins into chances."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, ngrams: np.ndarray) -> float:
        return float(self.weights[ngrams].sum()) / max(1.0, len(ngrams)) ** 0.5 + self.bias

    def score(self, ngrams: np.ndarray) -> float:
        """Chance from 0 to 1 that a text with these n-grams is good."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(ngrams) + self.shift, -30, 30))))


def fit(sets: list[np.ndarray], good: np.ndarray, rounds: int = 12, cost: float = 1.0) -> Model:
    """Fit the model; every fifth text only sets the scale of the scores.

    With one class alone, or no texts, every text gets that class's share, or 0.5.
    """
    total = np.ones((2, PLACES))
    for ngrams, label in zip(sets, good, strict=True):
        total[int(label), ngrams] += 1
    if len(set(good.tolist())) < 2:
        share = float(good.mean()) if len(good) else 0.5
        return Model(np.zeros(PLACES), 0.0, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    counts = np.bincount(good.astype(int), minlength=2) + 2
    ratio = np.log(total[1] / counts[1]) - np.log(total[0] / counts[0])
    own = [k for k in range(len(sets)) if k % 5] if len(sets) >= 50 else list(range(len(sets)))
    values = {k: ratio[sets[k]] / max(1.0, len(sets[k])) ** 0.5 for k in own}
    norms = {k: float(values[k] @ values[k]) + 1 + 0.5 / cost for k in own}
    weights, bias, dual, order = np.zeros(PLACES), 0.0, np.zeros(len(sets)), np.random.default_rng(1)
    for _ in range(rounds):
        for k in order.permutation(own):
            ngrams, x, side = sets[k], values[k], 1.0 if good[k] else -1.0
            gradient = side * (float(weights[ngrams] @ x) + bias) - 1 + dual[k] * 0.5 / cost
            change = max(dual[k] - gradient / norms[k], 0.0) - dual[k]
            if change:
                dual[k] += change
                weights[ngrams] += change * side * x
                bias += change * side
    model = Model(weights * ratio, bias, 1.0, 0.0)
    rest = [k for k in range(len(sets)) if not k % 5] if len(sets) >= 50 else own
    margins, truth = np.array([model.margin(sets[k]) for k in rest]), good[rest].astype(float)
    line, inputs = np.zeros(2), np.stack([margins, np.ones(len(rest))], 1)
    for _ in range(30):  # logistic regression on the margins by Newton's method
        chance = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        slope = inputs.T @ (truth - chance) - 1e-2 * line
        line += np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-2 * np.eye(2), slope)
    return Model(model.weights, model.bias, float(max(line[0], 0.0)), float(line[1]))


def train(documents: DataFrame, labels: DataFrame, label_column: str = "quality", id_column: str = "doc_id", text_column: str = "text", sample: int = SAMPLE_TEXTS) -> Model:
    """Fit the model on at most ``sample`` labelled texts, chosen by a hash of their id.

    Rows of ``labels`` without id or label are left out; an id with several
    labels takes the lowest.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("good")).dropna()
    known = known.groupBy("id").agg(F.min("good").alias("good")).orderBy(F.xxhash64("id"), "id").limit(sample)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                sets = [ngrams.astype(np.int32).tobytes() for ngrams in ngram_sets(part.column(2))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(sets, pa.binary())], ["id", "good", "ngrams"])

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    chosen = texts.join(F.broadcast(known), "id").select(F.xxhash64("id").alias("id"), "good", "text")
    rows = chosen.mapInArrow(gather, "id long, good int, ngrams binary").dropDuplicates(["id"]).toArrow().sort_by("id")
    return fit([np.frombuffer(x, np.int32) for x in rows.column("ngrams").to_pylist()], rows.column("good").to_numpy() > 0)


def score(documents: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text: the id (of any type) and ``score``. A null text is scored like an empty one.

    Only the texts are handed to Python, so an id may be a whole row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def chance(texts: pa.Array) -> pa.Array:
        parts = pieces(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
        return pa.array([shared.value.score(x) for part in parts for x in ngram_sets(part.column(0))], pa.float64())

    return documents.select(id_column, chance(F.col(text_column).cast("string")).alias("score"))


def held_out(id_column: str = "doc_id"):
    """Whether a document's label is kept from the fit: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every stored document, learnt from the labels that aren't held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = train(documents, read_table(spark, tables_dir, "labels").where(~held_out()))
    return score(documents, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
