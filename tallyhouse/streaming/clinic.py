"""Clinic streaming job: maintains bills from appointment updates and treatments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.clinic.billing import is_completed, with_charges
from tallyhouse.clinic.tables import APPOINTMENTS, PATIENT_TREATMENTS, TREATMENTS
from tallyhouse.functions.money import MONEY_TYPE
from tallyhouse.operators.joins import semi_join, anti_join, skew_join, union_all
from tallyhouse.plans.lineage import materialize
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.parquet import create_empty_df
from tallyhouse.sources.store import Transaction
from tallyhouse.streaming.consumer import StreamConsumer

_APPOINTMENT_KEY = ["appointment_id"]
_TREATMENT_KEY = list(PATIENT_TREATMENTS.unique)


class BillingConsumer(StreamConsumer):
    """Maintains ``billing`` and ``recorded_treatments`` as if requests arrived in ID order.

    A bill opens at 0 and is priced only when a treatment is added afterwards. The only
    order-dependent state is therefore the minimum request ID that completes each appointment and
    the minimum that adds each treatment to it. Minimums merge in any order, so no replay is needed.
    """

    name = "stream_clinic_billing"
    request_types = ("update_appointment", "add_treatment")
    consults = (APPOINTMENTS.feed, PATIENT_TREATMENTS.feed)
    orders = dict.fromkeys(
        ("appointments", "patient_treatments", "recorded_treatments", "billing"),
        tuple(_APPOINTMENT_KEY),
    )

    def opening_tables(self, feeds: Feeds) -> dict[str, DataFrame]:
        billing_schema = (
            f"appointment_id bigint, opened_by bigint, total_amount {MONEY_TYPE}"
        )
        treatment_schema = "appointment_id bigint, treatment_id bigint, request_id bigint, quantity int"
        return {
            "billing": create_empty_df(self.spark, billing_schema),
            "recorded_treatments": create_empty_df(self.spark, treatment_schema),
        }

    def reference_tables(self, feeds: Feeds) -> dict[str, DataFrame]:
        return {
            "appointments": feeds.rows_for(APPOINTMENTS).select(_APPOINTMENT_KEY),
            "patient_treatments": feeds.rows_for(PATIENT_TREATMENTS),
        }

    def apply(self, tx: Transaction, new_df: DataFrame) -> None:
        lookup = self.finder(new_df, *_APPOINTMENT_KEY)
        valid_df = skew_join(
            new_df, lookup(self.store["appointments"]), _APPOINTMENT_KEY, "left_semi"
        )
        treatments_df = self.feeds.rows_for(TREATMENTS)
        existing_df = lookup(self.store["patient_treatments"])

        added_df = valid_df.filter("request_type = 'add_treatment'")
        added_df = anti_join(
            semi_join(added_df, treatments_df, ["treatment_id"]),
            existing_df,
            _TREATMENT_KEY,
        )
        recorded_df = union_all([lookup(self.store["recorded_treatments"]), added_df])
        recorded_df = materialize(
            recorded_df.groupBy(_TREATMENT_KEY).agg(
                F.min("request_id").alias("request_id"),
                F.min_by("quantity", "request_id").alias("quantity"),
            )
        )
        tx.merge("recorded_treatments", recorded_df, _TREATMENT_KEY)

        completed_df = valid_df.filter("request_type = 'update_appointment'").filter(
            is_completed()
        )
        opened_df = completed_df.selectExpr("appointment_id", "request_id AS opened_by")
        opened_df = union_all([lookup(self.store["billing"]), opened_df])
        bills_df = opened_df.groupBy(_APPOINTMENT_KEY).agg(
            F.min("opened_by").alias("opened_by")
        )
        last_added = F.max("request_id").alias("last_added")
        bills_df = with_charges(
            bills_df, union_all([existing_df, recorded_df]), treatments_df, last_added
        )
        total = F.expr("IF(last_added > opened_by, total_amount, 0)")
        tx.merge(
            "billing", bills_df.withColumn("total_amount", total), _APPOINTMENT_KEY
        )
