"""Additive models over high-cardinality categorical features, such as a student id.

A prediction is a baseline plus one effect per factor. Effects are stored as DataFrames, fitted by
aggregation and applied by joins, so the model need not fit in one machine's memory. A ridge penalty
shrinks the effects of rare levels towards 0, and null or unseen levels contribute no effect.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.lineage import materialize
from tallyhouse.sources.store import Store

# Clip each log-odds update to this size to keep Newton's method from overshooting.
_MAX_LOGIT_STEP = 2.0


@dataclass(frozen=True)
class EffectsModel:
    """Additive model that predicts a number or, if ``logistic``, a probability via a logit link."""

    logistic: bool
    baseline: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        label_col: str,
        penalties: Mapping[str, float],
        prior: float,
        logistic: bool = False,
        num_iterations: int = 2,
    ) -> EffectsModel:
        """Backfit the factors in ``penalties``, taking one Newton step per factor per iteration.

        ``prior`` counts as one extra label, and is the prediction when the training set is empty.
        """
        group_stats = training_df.groupBy(*penalties).agg(
            F.count("*").alias("examples"), F.sum(label_col).alias("observed")
        )
        group_stats = materialize(group_stats)
        count, label_sum = group_stats.agg(
            zero_if_null(F.sum("examples")), zero_if_null(F.sum("observed"))
        ).first()
        mean = (label_sum + prior) / (count + 1)
        model = cls(logistic, math.log(mean / (1 - mean)) if logistic else mean, {})
        for _ in range(num_iterations):
            for factor, penalty in penalties.items():
                updated_effects = materialize(
                    model._improve(group_stats, factor, penalty)
                )
                model = cls(
                    logistic, model.baseline, {**model.effects, factor: updated_effects}
                )
        return model

    @classmethod
    def load(cls, store: Store) -> EffectsModel:
        logistic, baseline, factors = store["model"].first()
        return cls(
            logistic,
            baseline,
            {factor: store[f"{factor}_effects"] for factor in factors},
        )

    def save(self, store: Store) -> None:
        metadata = store.spark.range(1, numPartitions=1).select(
            F.lit(self.logistic).alias("logistic"),
            F.lit(self.baseline).alias("baseline"),
            F.lit(list(self.effects)).alias("factors"),
        )
        with store.transaction(reset=True) as tx:
            tx.replace("model", metadata)
            for factor, effects in self.effects.items():
                tx.replace(f"{factor}_effects", effects)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col`` and each factor's effect as ``<factor>_effect``."""
        score = F.lit(self.baseline)
        for factor, effects in self.effects.items():
            df = skew_join(df, effects, factor, "left")
            score += zero_if_null(f"{factor}_effect")
        return df.withColumn(
            output_col, 1 / (1 + F.exp(-score)) if self.logistic else score
        )

    def _improve(
        self, group_stats: DataFrame, factor: str, penalty: float
    ) -> DataFrame:
        effect_col = f"{factor}_effect"
        group_stats = self.predict(
            group_stats.filter(F.col(factor).isNotNull()), "predicted"
        )
        count = F.col("examples")
        predicted = F.col("predicted")
        gradient = F.col("observed") - count * predicted
        hessian = count * predicted * (1 - predicted) if self.logistic else count
        effect = F.max(effect_col) if factor in self.effects else F.lit(0.0)
        step = (_deterministic_sum(gradient) - penalty * effect) / (
            _deterministic_sum(hessian) + penalty
        )
        if self.logistic:
            step = F.greatest(
                F.lit(-_MAX_LOGIT_STEP), F.least(F.lit(_MAX_LOGIT_STEP), step)
            )
        return group_stats.groupBy(factor).agg((effect + step).alias(effect_col))


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so the result is independent of row order and refits are reproducible."""
    return F.sum(value.cast("decimal(28,8)")).cast("double")
