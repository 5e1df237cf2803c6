"""Scoring texts for toxicity: gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The features are densities of words from a lexicon, how many of those stand near a second-person pronoun, capitals,
punctuation, and words with digits or symbols inside. The lexicon is learned from the labelled texts: the word beginnings that
toxic texts have far more often than others. Words are compared without punctuation and with
look-alike digits and symbols read as letters, so `1d.i.0t` counts as `idiot`.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.llm.storage import hash_sample, stored
from vitalis.llm.text import map_rows

FEATURES = ("n_words", "lexicon", "lexicon_hits", "lexicon_kinds", "near_you", "you", "capitals", "exclaims", "punctuation", "obfuscated")
MAX_TRAINING_ROWS = 20_000
MAX_LEXICON = 2_000

#: Second-person pronouns in English, French, German, Spanish, Italian and Portuguese.
YOU = frozenset(
    "you your yours yourself tu te toi ton ta tes vous votre vos du dich dir dein deine deiner euch euer ihr usted ustedes vosotros "
    "ti tuo tua voi vostro você vocês seu sua".split()
)
#: Digits and symbols that stand for letters, and punctuation that hides inside words.
_PLAIN = str.maketrans("013457@$!|", "oleastasil", ".,;:?\"'()[]{}*_-~")
_OBFUSCATED = re.compile(r"[A-Za-z][0-9@$!*.|_-]+[A-Za-z](?:[0-9@$!*.|_-]|[A-Za-z])*")
_CAPITALS = re.compile("[A-ZÀ-ÖØ-Þ]")
STEMS = (4, 6)  # word beginnings that the lexicon can hold, in letters


def plain_words(text: str | None) -> list[str]:
    return text.lower().translate(_PLAIN).split() if text else []


def features_of(text: str | None, lexicon: frozenset[str]) -> tuple[float, ...]:
    """FEATURES of one text; all 0 for an empty one."""
    words = plain_words(text)
    n = len(words)
    if not n:
        return (0.0,) * len(FEATURES)
    short, long = STEMS
    hits = [i for i, w in enumerate(words) if w[:short] in lexicon or w[:long] in lexicon]
    near = sum(not YOU.isdisjoint(words[max(0, i - 3) : i + 4]) for i in hits)
    you = sum(w in YOU for w in words)
    return (
        math.log1p(n), len(hits) / n, math.log1p(len(hits)), math.log1p(len({words[i] for i in hits})), near / n, you / n,
        len(_CAPITALS.findall(text)) / len(text), text.count("!") / n, sum(map(text.count, ".,;:?")) / n, len(_OBFUSCATED.findall(text)) / n,
    )


def with_features(docs: DataFrame, lexicon: frozenset[str], text: str, keep: tuple[str, ...]) -> DataFrame:
    types = dict(docs.dtypes)
    schema = ", ".join([f"`{c}` {types[c]}" for c in keep] + [f"f_{f} double" for f in FEATURES])

    def run(cols: dict[str, list]) -> dict:
        made = [features_of(t, lexicon) for t in cols["__text"]]
        return {c: cols[c] for c in keep} | {f"f_{f}": [x[i] for x in made] for i, f in enumerate(FEATURES)}

    return map_rows(docs.select(*keep, F.col(text).alias("__text")), run, schema)


def learn_lexicon(rows: DataFrame, text: str = "text", label: str = "toxic", size: int = MAX_LEXICON) -> frozenset[str]:
    """Word beginnings whose documents are toxic far more often than chance allows: at most `size`, the surest first."""
    def count(cols: dict[str, list]) -> dict:
        seen, toxic = Counter(), Counter()
        for t, bad in zip(cols[text], cols[label]):
            stems = {w[:k] for w in plain_words(t) for k in STEMS if len(w) >= min(STEMS)}
            seen.update(stems)
            if bad:
                toxic.update(stems)
        return {"stem": list(seen), "n": list(seen.values()), "bad": [toxic[s] for s in seen]}

    rate = rows.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0
    counts = map_rows(rows.select(text, label), count, "stem string, n long, bad long").groupBy("stem").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    surprise = (F.col("bad") - F.col("n") * rate) / F.sqrt(F.col("n") * max(rate * (1 - rate), 1e-9))
    chosen = counts.filter((F.col("bad") >= 2) & (F.col("bad") > 0.6 * F.col("n"))).withColumn("z", surprise).filter("z > 3.5")
    return frozenset(r[0] for r in chosen.orderBy(F.desc("z"), "stem").limit(size).select("stem").collect())


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: frozenset[str] = frozenset()
    trees: PipelineModel | None = None
    calibration: IsotonicRegressionModel | None = None
    share: float = 0.0  # the score of all texts where there was nothing to learn

    def score(self, docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
        """The columns `keep` and `score`, the chance from 0 to 1 that the text is toxic. Null and empty texts get a score too."""
        if self.trees is None:
            return docs.select(*keep, F.lit(self.share).alias("score"))
        raw = _margin(self.trees.transform(with_features(docs, self.lexicon, text, keep)))
        fitted = self.calibration.transform(raw)
        # steps of the calibration tie many rows; a small share of the trees' own chance keeps their order
        return fitted.select(*keep, (0.98 * F.col("calibrated") + 0.02 * F.col("margin")).alias("score"))


def _margin(scored: DataFrame) -> DataFrame:
    return scored.withColumn("margin", vector_to_array("probability")[1])


def sample_texts(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Texts of about `max_rows` labelled documents, chosen by a hash of their id; the chosen labels are few enough to broadcast."""
    labels = labels.filter(F.col(doc_id).isNotNull()).dropDuplicates([doc_id])
    chosen = stored(hash_sample(labels, labels.count(), max_rows, doc_id), "labels")
    return docs.select(doc_id, "text").join(F.broadcast(chosen), doc_id)


def train(rows: DataFrame, text: str = "text", label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS, seed: int = 0) -> ToxicityModel:
    """Fit lexicon, trees and calibration on labelled texts.

    About `max_rows` rows are used, chosen by a hash of the text, so reruns agree. Rows without a label are left out. A quarter of the rows is kept from
    the lexicon and the trees and calibrates their scores. If these or the others have no row of one of the two labels, there is nothing
    to learn, and every text gets the share of toxic rows as its score, 0 without any row.
    """
    place = F.pmod(F.xxhash64(F.lit(seed), F.coalesce(text, F.lit(""))), F.lit(1_000_003))
    rows = rows.filter(F.col(label).isNotNull()).select(text, label, place.alias("place"))
    chosen = hash_sample(rows, rows.count(), max_rows, text, "place")
    rows = stored(chosen.repartition(rows.sparkSession.sparkContext.defaultParallelism), "training")
    held = F.col("place") % 4 == 0
    kinds = rows.groupBy(held.alias("held"), (F.col(label) > 0).alias("toxic")).agg(F.count("*").alias("n")).collect()
    if len(kinds) < 4:
        return ToxicityModel(share=sum(r["n"] for r in kinds if r["toxic"]) / max(sum(r["n"] for r in kinds), 1))
    lexicon = learn_lexicon(rows.filter(~held), text, label)
    made = stored(with_features(rows, lexicon, text, (label, "place")).withColumn("label", F.col(label).cast("double")), "features")
    steps = [
        VectorAssembler(inputCols=[f"f_{f}" for f in FEATURES], outputCol="features"),
        GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=seed, minInstancesPerNode=5),
    ]
    trees = Pipeline(stages=steps).fit(made.filter(~held))
    calibration = IsotonicRegression(featuresCol="margin", predictionCol="calibrated").fit(_margin(trees.transform(made.filter(held))))
    return ToxicityModel(lexicon, trees, calibration)
