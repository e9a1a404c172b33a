"""Predict enrollment marks from per-student and per-course effects."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.effects import EffectsModel

# Regularization: each penalty acts like that many extra average results per course or student.
_PENALTIES = {"course_id": 2.0, "student_id": 0.5}


def enrolled_since(start_date: date) -> Column:
    return F.col("enrolled_at") >= F.lit(start_date).cast("timestamp_ntz")


def train(enrollments: DataFrame, cutoff_date: date) -> EffectsModel:
    """Fit the model using only enrollments with valid marks created before ``cutoff_date``."""
    training_df = enrollments.filter(
        F.col("marks").between(0, 100) & ~enrolled_since(cutoff_date)
    )
    return EffectsModel.fit(training_df, "marks", _PENALTIES, prior=50.0)


def score(model: EffectsModel, enrollments: DataFrame) -> DataFrame:
    """Predict ``expected_marks`` for each enrollment, clamped to the range 0 to 100."""
    predictions = model.predict(enrollments, "predicted")
    expected_marks = F.expr("least(100, greatest(0, predicted))")
    return predictions.select("enrollment_id", expected_marks.alias("expected_marks"))
