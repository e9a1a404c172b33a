"""Request ledgers, which record the outcome of each request to make jobs idempotent."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.store import Transaction


@dataclass(frozen=True)
class RequestLedger:
    """A table with one ``outcome`` per request of the given types.

    It is committed atomically with the resulting changes, so a request is either both applied and
    recorded or neither. ``messages`` optionally maps rejection outcomes to readable reasons.
    """

    name: str
    request_types: tuple[str, ...]
    successes: tuple[str, ...]
    messages: Mapping[str, str] = field(default_factory=dict)

    def record(self, tx: Transaction, outcomes: DataFrame) -> DataFrame:
        """Append outcomes, copy rejections to ``refused_<name>``, and return successful rows."""
        tx.append(self.name, outcomes)
        outcomes = tx.appended(self.name)
        tx.append(f"refused_{self.name}", self.refusals(outcomes))
        return outcomes.filter(F.col("outcome").isin(*self.successes))

    def refusals(self, outcomes: DataFrame) -> DataFrame:
        """Return the rejected requests with a ``reason`` column."""
        outcome = F.col("outcome")
        message_exprs = [
            F.when(outcome == name, message) for name, message in self.messages.items()
        ]
        rejected = outcomes.filter(~outcome.isin(*self.successes))
        return rejected.withColumn("reason", F.coalesce(*message_exprs, outcome))

    def summary(self, outcomes: DataFrame) -> DataFrame:
        """Return each request's ID, type, outcome and ``took_effect`` flag."""
        if len(self.request_types) == 1:
            outcomes = outcomes.withColumn("request_type", F.lit(self.request_types[0]))
        took_effect = F.col("outcome").isin(*self.successes).alias("took_effect")
        return outcomes.select("request_id", "request_type", "outcome", took_effect)
