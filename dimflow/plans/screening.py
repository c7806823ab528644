"""Malignancy screening: score every cytology sample with a model that never saw its patient.

Patients are dealt into parts.  One aggregation counts, for each part and class, how often each score
took each value; a part's model is made of the counts of all other parts.  So learning takes a
single pass whose result doesn't grow with the data, and changing a patient's classes can't
change that patient's own probabilities.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.casts import lenient_int
from dimflow.sources.tables import CYTOLOGY_SAMPLES, read_source

SCORES = [
    "clump_thickness", "cell_size_uniformity", "cell_shape_uniformity", "marginal_adhesion", "epithelial_cell_size",
    "bare_nuclei", "bland_chromatin", "normal_nucleoli", "mitoses",
]
BENIGN, MALIGNANT = 2, 4
LEVELS = 12  # 1 to 10 as scored, and one level for anything below and above
PARTS = 10


def _levels(samples: DataFrame) -> Column:
    """Each score as a level from 0 to 11; NULL where it wasn't measured."""
    scores = [lenient_int(F.col(c)) if dict(samples.dtypes)[c] == "string" else F.col(c) for c in SCORES]
    return F.array(*[F.when(s.isNotNull(), F.greatest(F.least(s, F.lit(LEVELS - 1)), F.lit(0))).cast("int") for s in scores])


def _evidence(counts: dict[tuple[int, int, int], int], totals: dict[int, int]) -> tuple[float, list[float]]:
    """Log-odds of malignancy before any score is known, and what each level of each score adds.

    A level's neighbours count half, since the scores are ordered, and one more sample of each
    level keeps unseen ones from deciding alone.
    """
    prior = math.log((totals[MALIGNANT] + 1) / (totals[BENIGN] + 1))
    added = []
    for score in range(len(SCORES)):
        shares = []
        for label in (MALIGNANT, BENIGN):
            seen = [counts.get((label, score, level), 0) for level in range(LEVELS)]
            padded = [0, *seen, 0]
            smooth = [padded[k + 1] + (padded[k] + padded[k + 2]) / 2 + 1 for k in range(LEVELS)]
            shares.append([n / sum(smooth) for n in smooth])
        added += [math.log(m / b) for m, b in zip(*shares, strict=True)]
    return prior, added


def malignancy_scores(samples: DataFrame, parts: int = PARTS) -> DataFrame:
    """``index, patient_code, malignant_probability, predicted_class`` of every sample.

    Only samples of class 2 or 4 are learned from.  A score that wasn't measured adds nothing, and where
    no other patient can be learned from, the probability is one half.  Samples without a patient
    code count as one patient.
    """
    part = F.pmod(F.xxhash64("patient_code"), F.lit(parts)).cast("int")
    dealt = samples.select("index", "patient_code", "class_code", part.alias("part"), _levels(samples).alias("levels"))
    known = dealt.where(F.col("class_code").isin(BENIGN, MALIGNANT))
    counted = known.select("part", "class_code", F.posexplode("levels").alias("score", "level"))
    by_part: dict[int, Counter] = {p: Counter() for p in range(parts)}
    for r in counted.groupBy("part", "class_code", "score", "level").count().collect():  # at most parts * 2 * 9 * 13 rows
        if r["level"] is not None:
            by_part[r["part"]][(r["class_code"], r["score"], r["level"])] = r["count"]
        if r["score"] == 0:
            by_part[r["part"]][r["class_code"]] += r["count"]
    every = sum(by_part.values(), Counter())
    models = []
    for p, own in by_part.items():
        rest = every - own
        models.append((p, *_evidence(rest, rest)))
    fitted = samples.sparkSession.createDataFrame(models, "part int, prior double, added array<double>")
    terms = F.transform("levels", lambda level, score: F.coalesce(F.get(F.col("added"), score * LEVELS + level), F.lit(0.0)))
    odds = F.col("prior") + F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
    scored = dealt.join(F.broadcast(fitted), "part").withColumn("malignant_probability", 1 / (1 + F.exp(-odds)))
    predicted = F.when(F.col("malignant_probability") >= 0.5, MALIGNANT).otherwise(BENIGN)
    return scored.select("index", "patient_code", "malignant_probability", predicted.alias("predicted_class"))


def screen_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malignancy scores of all cytology samples."""
    return malignancy_scores(read_source(spark, source_dir, CYTOLOGY_SAMPLES))
