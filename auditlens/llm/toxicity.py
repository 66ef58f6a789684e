"""Toxic passages by maximum-scoring segments.

Learning: documents that hold a word are counted over the whole corpus, apart
for labelled toxic and labelled clean ones.  A word's score is the log-odds of toxic against clean
text, smoothed by a Dirichlet prior whose mean is that of the word's stem, so
rare inflected and compound forms lean on their relatives.  Words that speak
for toxicity form the lexicon; every other word costs ``DRIFT``.

Scoring: one linear scan finds all maximal scoring segments of a text.  The
Karlin-Altschul parameter, solved from the word frequencies of the whole
corpus, turns segment scores into extreme-value evidence that accounts for
the text's length, and a logistic fit turns that evidence into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.arrow_text import map_texts

# Labelled documents used for learning, at most (a hash of doc_id picks them).
TRAINING_ROWS = 100_000
FORM_CHARS, STEM_CHARS = 7, 4
PRIOR_WORDS = 8.0
DRIFT = 1.0
MIN_TOXIC_COUNT = 3
SIGNIFICANCE = 0.05
_WORDS = re.compile(r"\w+").findall


@dataclass
class ToxicityModel:
    """Scores of word forms and stems, the extreme-value scale and the logistic weights."""

    forms: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    scale: float = 1.0
    weights: tuple[float, float, float] = (-20.0, 0.0, 0.0)

    def __post_init__(self):
        self._cues = {f[:STEM_CHARS] for f, s in self.forms.items() if s > 0} | set(self.stems)

    def hits(self, text: str) -> tuple[int, list[tuple[int, float]]]:
        """Number of words, and (position, score) of those that speak for toxicity."""
        words = _WORDS(text.lower())
        if self._cues.isdisjoint([w[:STEM_CHARS] for w in words]):
            return len(words), []
        scored = ((i, self.forms.get(w[:FORM_CHARS], self.stems.get(w[:STEM_CHARS], -1.0)))
                  for i, w in enumerate(words))
        return len(words), [(i, s) for i, s in scored if s > 0]

    def evidence(self, n_words: int, segments: list[tuple[int, int, float]]) -> tuple[float, float]:
        """Best segment against what a text of this length gives by chance, and the sum over all."""
        scores = [self.scale * s for _, _, s in segments]
        return max(scores, default=0.0) - math.log(n_words + 1), math.log1p(sum(scores))

    def significant(self, n_words: int, segments: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
        """The segments of a score that chance gives at most ``SIGNIFICANCE`` times in a text of this length."""
        least = math.log((n_words + 1) / SIGNIFICANCE)
        return [s for s in segments if self.scale * s[2] >= least]

    def probability(self, evidence: tuple[float, float]) -> float:
        x = self.weights[0] + self.weights[1] * evidence[0] + self.weights[2] * evidence[1]
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def maximal_segments(hits: list[tuple[int, float]], drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, end word, score) in one pass.

    ``hits`` are the positive words by position; each word between them
    costs ``drift``.  A segment is kept when no neighbour on its left can be
    joined to it at a gain.  Each kept segment knows the nearest one on its
    left with a smaller sum before it, so the search for a partner skips all
    between them and the scan takes linear time.
    """
    kept: list[tuple[int, int, float, float, int]] = []  # first, end, sum before it, sum after it, nearest lower one
    total, at = 0.0, 0
    for position, score in hits:
        total -= drift * (position - at)
        first, before = position, total
        total += score
        at = position + 1
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= before:
                j = kept[j][4]
            if j < 0 or kept[j][3] >= total:
                break
            first, before = kept[j][0], kept[j][2]
            del kept[j:]
        kept.append((first, at, before, total, j))
    return [(a, b, after - before) for a, b, before, after, _ in kept]


def word_counts(docs: DataFrame) -> DataFrame:
    """form, toxic, clean, other: in how many documents of each label each word occurs.

    ``docs`` needs doc_id, text and ``toxic`` (null for unlabelled rows).
    A word counts once per document, so a long or repetitive one has no more
    say than others.  Each task adds its words up before the shuffle.
    """
    def run(batches):
        kinds = {1: Counter(), 0: Counter(), None: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                kinds[toxic].update(set(_WORDS((text.as_py() or "").lower())))
            if sum(map(len, kinds.values())) > 1_000_000:
                yield summed(kinds)
                kinds = {k: Counter() for k in kinds}
        yield summed(kinds)

    def summed(kinds):
        forms: dict[str, list[int]] = {}
        for column, toxic in enumerate((1, 0, None)):
            for word, n in kinds[toxic].items():
                forms.setdefault(word[:FORM_CHARS], [0, 0, 0])[column] += n
        columns = list(zip(*forms.values())) or [(), (), ()]
        return pa.RecordBatch.from_pydict({
            "form": pa.array(forms, pa.string()),
            **{name: pa.array(c, pa.int64()) for name, c in zip(("toxic", "clean", "other"), columns)}})

    return (docs.select("text", F.col("toxic").cast("int").alias("toxic"))
            .mapInArrow(run, "form string, toxic long, clean long, other long")
            .groupBy("form").agg(*[F.sum(c).alias(c) for c in ("toxic", "clean", "other")]))


def _log_odds(toxic: Column, clean: Column, prior_toxic: Column) -> Column:
    return F.log((toxic + PRIOR_WORDS * prior_toxic) / (clean + PRIOR_WORDS * (1 - prior_toxic)))


def fit(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learns from ``docs`` and the labelled rows in ``labels`` (doc_id, toxic 0/1).

    Word frequencies cover all documents.  At most about ``training_rows``
    labels are used, so their join is a broadcast of bounded size.  Null
    labels are ignored, and of repeated ones the larger counts.  Without both
    kinds of labels the model calls nothing toxic.
    """
    labels = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.max("toxic").cast("int").alias("toxic")))
    share = min(1.0, training_rows / max(1, labels.count()))
    training = F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    counts = word_counts(texts.join(training, "doc_id", "left")).checkpoint()
    total = counts.agg(*[F.sum(c).alias(c) for c in ("toxic", "clean", "other")]).first()
    if not total.toxic or not total.clean:
        return ToxicityModel()
    share_toxic = total.toxic / (total.toxic + total.clean)
    base = math.log(total.toxic / total.clean)
    stems = (counts.groupBy(F.substring("form", 1, STEM_CHARS).alias("stem"))
             .agg(F.sum("toxic").alias("stem_toxic"), F.sum("clean").alias("stem_clean"))
             .where(F.col("stem_toxic") >= MIN_TOXIC_COUNT)
             .withColumn("stem_odds", _log_odds(F.col("stem_toxic"), F.col("stem_clean"), F.lit(share_toxic)) - base))
    prior = ((F.col("stem_toxic") + PRIOR_WORDS * share_toxic)
             / (F.col("stem_toxic") + F.col("stem_clean") + PRIOR_WORDS))
    forms = (counts.withColumn("stem", F.substring("form", 1, STEM_CHARS)).join(stems, "stem")
             .withColumn("odds", _log_odds(F.col("toxic"), F.col("clean"), prior) - base))
    # The lexicon: bounded by the words of the labelled toxic sample and their relatives.
    speaking = forms.where((F.col("stem_odds") > DRIFT) & (F.col("toxic") + F.col("clean") > 0)
                           | (F.col("odds") > DRIFT) & (F.col("toxic") >= MIN_TOXIC_COUNT)).select(
        "form", "stem", "odds", "stem_odds", (F.col("toxic") + F.col("clean") + F.col("other")).alias("n")).collect()
    model = ToxicityModel({r.form: r.odds - DRIFT for r in speaking},
                          {r.stem: r.stem_odds - DRIFT for r in speaking if r.stem_odds > DRIFT})
    model.scale = extreme_value_scale([(r.odds - DRIFT, r.n) for r in speaking if r.odds > DRIFT],
                                      total.toxic + total.clean + total.other)
    seen = scored(texts.join(training, "doc_id"), model).join(training, "doc_id").select(
        "toxic", "best_evidence", "all_evidence").toPandas()
    model.weights = logistic_fit(seen[["best_evidence", "all_evidence"]].to_numpy(), seen["toxic"].to_numpy())
    return model


def extreme_value_scale(positive: list[tuple[float, int]], n_words: int) -> float:
    """The root of sum(p * exp(x * score)) = 1 over the corpus's word frequencies."""
    share = np.array([n for _, n in positive], float) / max(1, n_words)
    scores = np.array([s for s, _ in positive], float)
    excess = lambda x: float((share * np.exp(x * scores)).sum() + (1 - share.sum()) * math.exp(-x * DRIFT)) - 1
    low, high = 1e-3, 1.0
    while excess(high) < 0 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return low


def logistic_fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 40) -> tuple[float, ...]:
    """Weights (constant first) by damped Newton steps with a small ridge."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
        w += step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
    return tuple(map(float, w))


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1), its evidence and the toxic passages, for every document.

    ``passages`` are the significant ones: word positions (end exclusive) with
    their segment score.  Null and empty texts have no passage and a low score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        learned = shared.value

        def step(ids: pa.Array, texts: pa.Array) -> dict:
            rows = []
            for text in texts.to_pylist():
                n, hits = learned.hits(text)
                segments = maximal_segments(hits)
                evidence = learned.evidence(n, segments)
                rows.append((learned.probability(evidence), *evidence,
                             [{"first": a, "end": b, "score": s} for a, b, s in learned.significant(n, segments)]))
            score, best, all_, passages = zip(*rows)
            kind = pa.struct([("first", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
            return {"doc_id": ids, "score": pa.array(score, pa.float64()), "best_evidence": pa.array(best, pa.float64()),
                    "all_evidence": pa.array(all_, pa.float64()), "passages": pa.array(passages, pa.list_(kind))}
        return step

    return map_texts(docs, start, "doc_id long, score double, best_evidence double, all_evidence double, "
                                  "passages array<struct<first:int,end:int,score:double>>")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows, all columns kept, whose text scores below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> float:
            n, hits = shared.value.hits(text or "")
            return shared.value.probability(shared.value.evidence(n, maximal_segments(hits)))
        return texts.map(one).astype(float)

    return docs.where(score("text") < threshold)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by checksum of the id, that learning never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Scores every document with a model that learned from labels outside the held-out third."""
    model = fit(docs, labels.where(~is_held_out()))
    return scored(docs, model).select("doc_id", is_held_out().alias("held_out"), "score",
                                      (F.col("score") >= threshold).cast("int").alias("predicted"), "passages")


def score_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over the whole ``documents`` and ``labels`` tables of a folder."""
    return toxicity_report(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           spark.read.parquet(f"{tables_dir}/labels.parquet"))
