"""Late-return risk model, using the borrower, genre and loan duration as features."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import is_one_of
from tallyhouse.operators.effects import EffectsModel

# Each penalty is the inverse of the prior variance of that feature's log-odds effects.
_REGULARIZATION_PENALTIES = {"member_id": 1.0, "genre": 4.0, "loan_days": 4.0}


def train(loans: DataFrame, books: DataFrame, cutoff_date: date) -> EffectsModel:
    """Fit the model only on loans that were both issued and returned before ``cutoff_date``."""
    returned = loans.filter(
        is_one_of("status", "Returned") & F.col("due_date").isNotNull()
    )
    history = returned.filter(
        (F.col("issue_date") < cutoff_date) & (F.col("return_date") < cutoff_date)
    )
    train_df = _with_features(history, books).withColumn(
        "late", F.expr("int(return_date > due_date)")
    )
    return EffectsModel.fit(
        train_df, "late", _REGULARIZATION_PENALTIES, prior=0.5, logistic=True
    )


def score(model: EffectsModel, loans: DataFrame, books: DataFrame) -> DataFrame:
    """Predict each loan's ``late_risk`` using only features known on its issue date."""
    return model.predict(_with_features(loans, books), "late_risk").select(
        "issue_id", "late_risk"
    )


def _with_features(loans: DataFrame, books: DataFrame) -> DataFrame:
    with_genre = loans.join(books.select("book_id", "genre"), "book_id", "left")
    return with_genre.withColumn("loan_days", F.datediff("due_date", "issue_date"))
