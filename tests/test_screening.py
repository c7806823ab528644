"""Malignancy screening of cytology samples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dimflow.plans.screening import SCORES, malignancy_scores, screen_samples
from dimflow.sources.tables import CYTOLOGY_SAMPLES, read_source


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_most_of_both_classes_are_told(spark, data_root, folder):
    samples = read_source(spark, f"{data_root}/{folder}", CYTOLOGY_SAMPLES)
    found = screen_samples(spark, f"{data_root}/{folder}")
    assert found.where("malignant_probability IS NULL OR malignant_probability NOT BETWEEN 0 AND 1").isEmpty()
    assert found.count() == samples.count()
    right = found.join(samples.select("index", "class_code"), "index").groupBy("class_code").agg(F.avg((F.col("predicted_class") == F.col("class_code")).cast("int")))
    shares = dict(map(tuple, right.collect()))
    assert shares[2] >= 0.9 and shares[4] >= 0.9


def test_own_classes_never_count(spark, sf001):
    samples = read_source(spark, sf001, CYTOLOGY_SAMPLES)
    patient = samples.groupBy("patient_code").count().orderBy(F.desc("count"), "patient_code").first()[0]
    changed = samples.withColumn("class_code", F.when(F.col("patient_code") == patient, 6 - F.col("class_code")).otherwise(F.col("class_code")))

    def own(frame):
        return dict(map(tuple, malignancy_scores(frame).where(F.col("patient_code") == patient).select("index", "malignant_probability").collect()))

    assert len(own(samples)) > 1
    assert own(samples) == pytest.approx(own(changed))


def test_samples_without_scores_or_classes(spark):
    """Rows made up for the test: unmeasured scores, scores out of range, and classes that don't count."""
    columns = "index long, patient_code long, " + ", ".join(f"{c} {'string' if c == 'bare_nuclei' else 'int'}" for c in SCORES) + ", class_code int"
    rows = [(i, i, *[1 + 8 * (i % 2)] * 5, f" {1 + 8 * (i % 2)} ", *[1] * 3, 2 + 2 * (i % 2)) for i in range(60)]
    rows += [(100, 1, *[None] * 5, "?", *[None] * 3, 4), (101, None, *[9] * 5, None, 99, -5, 1, 7), (102, 300, *[9] * 5, "9", 1, 1, 1, 0)]
    found = {r["index"]: r for r in malignancy_scores(spark.createDataFrame(rows, columns)).collect()}
    assert all(found[i]["predicted_class"] == 2 + 2 * (i % 2) for i in range(60))
    assert abs(found[100]["malignant_probability"] - 0.5) < 0.2
    assert found[101]["predicted_class"] == found[102]["predicted_class"] == 4
    lonely = malignancy_scores(spark.createDataFrame(rows[:1], columns)).first()
    assert lonely["malignant_probability"] == 0.5
