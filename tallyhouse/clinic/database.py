"""The clinic database, which bills completed appointments and audits doctor inserts."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame

from tallyhouse.clinic import billing, reports
from tallyhouse.clinic.audit import build_audit_entries
from tallyhouse.clinic.catalog import DEFINITIONS
from tallyhouse.clinic.tables import APPOINTMENTS, AUDIT_LOG, PATIENT_TREATMENTS, SCHEMA
from tallyhouse.database import Database, change
from tallyhouse.defaults import RUN_TIME
from tallyhouse.functions.dates import timestamp_or_now
from tallyhouse.ledger import RequestLedger
from tallyhouse.loader import TableLoader
from tallyhouse.operators.changes import apply_latest_updates, highest, with_defaults
from tallyhouse.operators.joins import semi_join, skew_join, union_all
from tallyhouse.operators.timeline import Timeline
from tallyhouse.operators.validation import (
    accepted,
    check_primary_key,
    refused,
    normalize_enum_values,
)
from tallyhouse.operators.windows import with_sequential_ids
from tallyhouse.plans.lineage import materialize, scratch_scope
from tallyhouse.schema import TableProvider
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.parquet import create_empty_df
from tallyhouse.sources.store import Transaction

STATUS_UPDATE_LEDGER = RequestLedger(
    "appointment_requests", ("update_appointment",), successes=("updated",)
)
TREATMENT_LEDGER = RequestLedger(
    "treatment_requests", ("add_treatment",), successes=("recorded",)
)

_BILLING_SOURCE_TABLES = ("appointments", "patient_treatments", "treatments")


class ClinicDatabase(Database):
    schema = SCHEMA
    ledgers = (STATUS_UPDATE_LEDGER, TREATMENT_LEDGER)
    definitions = DEFINITIONS

    @change
    def update_appointments(self, requests: DataFrame | None = None) -> DataFrame:
        """Update ``status`` by ``appointment_id``, creating a bill on completion if none exists."""
        appointments = self["appointments"]
        ledger_table = STATUS_UPDATE_LEDGER.name
        with scratch_scope(), self.transaction() as tx:
            outcomes = billing.validate_status_updates(
                self.pending(STATUS_UPDATE_LEDGER, requests),
                appointments,
                self["billing"],
                self.last_id("billing"),
                (
                    highest("bill_number", self[ledger_table])
                    if ledger_table in self
                    else 0
                ),
            )
            updates = STATUS_UPDATE_LEDGER.record(tx, outcomes)
            tx.append("billing", billing.build_empty_bills(updates))
            latest = apply_latest_updates(
                appointments, updates, "appointment_id", "request_id", ["status"]
            )
            latest = normalize_enum_values(latest, APPOINTMENTS.fields)
            tx.merge("appointments", latest, ["appointment_id"])
            return tx.appended(ledger_table)

    @change
    def add_treatments(self, requests: DataFrame | None = None) -> DataFrame:
        """Add treatments to appointments and recalculate the affected bills.

        Each request has an ``appointment_id``, a ``treatment_id`` and a ``quantity``.
        """
        with scratch_scope(), self.transaction() as tx:
            new_treatments = self._record_treatments(
                tx, self.pending(TREATMENT_LEDGER, requests)
            )
            self.reprice_bills(tx, new_treatments)
            return tx.appended(TREATMENT_LEDGER.name)

    @change
    def record_visits(
        self, appointments: DataFrame, patient_treatments: DataFrame
    ) -> DataFrame:
        """Insert each appointment atomically with its treatments and bill.

        Appointment IDs are supplied by the caller and rejected if already in use, so the call is
        idempotent and duplicate visits are recorded once. Treatments and bills are assigned new
        IDs. Returns the outcome of each appointment.
        """
        appointments = with_defaults(appointments, APPOINTMENTS, timestamp_or_now())
        patient_treatments = patient_treatments.distinct().withColumnRenamed(
            "pt_id", "sent_as"
        )
        patient_treatments = with_defaults(
            patient_treatments, PATIENT_TREATMENTS, timestamp_or_now()
        )
        parent_dfs = (self[name] for name in ("patients", "doctors", "treatments"))
        with scratch_scope(), self.transaction() as tx:
            pk_checked = check_primary_key(
                appointments, "appointment_id", self["appointments"]
            )
            visits = materialize(
                billing.validate_visits(
                    accepted(pk_checked), patient_treatments, *parent_dfs
                )
            )
            tx.append(
                "visits",
                billing.select_visit_outcomes(union_all([visits, refused(pk_checked)])),
            )
            tx.append("appointments", accepted(visits))
            patient_treatments = materialize(
                patient_treatments.join(accepted(visits), "appointment_id", "left_semi")
            )
            patient_treatments = with_sequential_ids(
                patient_treatments,
                "sent_as",
                "pt_id",
                self.last_id("patient_treatments"),
            )
            tx.append("patient_treatments", patient_treatments)
            bills = billing.build_pending_bills(accepted(visits))
            last_bill_id = self.last_id("billing")
            tx.append(
                "billing",
                with_sequential_ids(bills, "appointment_id", "bill_id", last_bill_id),
            )
            return tx.appended("visits")

    def apply_between_deletes(self, timeline: Timeline) -> None:
        updates = timeline.while_present(
            self.asked(STATUS_UPDATE_LEDGER), "appointments"
        )
        new_bills = self.update_appointments(updates).filter("bill_id IS NOT NULL")
        new_bills = new_bills.selectExpr("appointment_id", "request_id AS opened_by")

        requests = timeline.while_present(self.asked(TREATMENT_LEDGER), "appointments")
        delete_conflicts = timeline.threatened(requests, "treatments")
        dry_run = billing.validate_treatment_requests(
            delete_conflicts, *(self[name] for name in _BILLING_SOURCE_TABLES), 0
        )
        dry_run = dry_run.filter("outcome = 'recorded'")
        timeline = timeline.held_by("treatments", dry_run, "appointments")
        with self.transaction() as tx:
            new_treatments = self._record_treatments(
                tx, timeline.while_present(requests, "treatments")
            )
            # A treatment only triggers recalculation if the bill existed before its request.
            new_treatments = skew_join(
                new_treatments, new_bills, "appointment_id", "left"
            )
            self.reprice_bills(
                tx, new_treatments.filter("opened_by IS NULL OR opened_by < request_id")
            )

    def submitted(self, name: str) -> DataFrame:
        if name == "billing":
            return billing.build_pending_bills(
                billing.with_charges(*map(self.submitted, _BILLING_SOURCE_TABLES))
            )
        if name == "audit_log":
            return create_empty_df(self.spark, AUDIT_LOG.ddl)
        return super().submitted(name)

    def after_insert(
        self, tx: Transaction, name: str, df: DataFrame, now: Column
    ) -> None:
        if name == "doctors":
            tx.append(
                "audit_log", build_audit_entries(df, now, self.last_id("audit_log"))
            )
        if name == "patient_treatments":
            self.reprice_bills(tx, df)

    def after_update(self, tx: Transaction, name: str, df: DataFrame) -> None:
        if name == "appointments":
            completed = df.filter(billing.is_completed()).select("appointment_id")
            unbilled = materialize(
                completed.join(self["billing"], "appointment_id", "left_anti")
            )
            new_bills = with_sequential_ids(
                unbilled, "appointment_id", "bill_id", after=self.last_id("billing")
            )
            tx.append("billing", billing.build_empty_bills(new_bills))

    def after_arrivals(
        self, tx: Transaction, new_feeds: Feeds, inserted: Mapping[str, DataFrame]
    ) -> None:
        if "appointments" in inserted:
            patient_treatments = semi_join(
                tx["patient_treatments"], inserted["appointments"], ["appointment_id"]
            )
            charges = billing.with_charges(
                inserted["appointments"], patient_treatments, tx["treatments"]
            )
            bills = materialize(billing.build_pending_bills(charges))
            last_id = self.last_id("billing")
            tx.append(
                "billing",
                with_sequential_ids(bills, "appointment_id", "bill_id", last_id),
            )

    def reprice_bills(self, tx: Transaction, new_treatments: DataFrame) -> None:
        """Recalculate the bills affected by ``new_treatments``, which must already be appended."""
        patient_treatments = tx["patient_treatments"]
        updated_bills = billing.recalculate_bills(
            self["billing"], new_treatments, patient_treatments, tx["treatments"]
        )
        tx.merge("billing", materialize(updated_bills), ["bill_id"])

    def load_tables(self, loader: TableLoader, tx: Transaction) -> None:
        loader.load("patients")
        loader.load_list("departments")
        loader.load("doctors")
        loader.load_list("treatments", firm=["cost"])
        loader.load("appointments")
        loader.load("patient_treatments")
        tx.replace(
            "audit_log",
            build_audit_entries(loader["doctors"], timestamp_or_now(RUN_TIME)),
        )
        charges = billing.with_charges(
            *(loader[name] for name in _BILLING_SOURCE_TABLES)
        )
        tx.replace("billing", billing.build_pending_bills(charges))

    def reports(self, tables: TableProvider) -> Iterator[tuple[str, DataFrame]]:
        appointments = tables["appointments"]
        doctors = tables["doctors"]
        unmatched_patients = reports.patients_without_appointments(
            appointments, tables["patients"]
        )
        yield "patients_without_appointments", unmatched_patients
        yield "top_doctor", reports.top_doctor(doctors)
        yield "doctor_rank", reports.doctor_rank(doctors)
        bills = tables["billing"]
        yield "high_value_bills", reports.high_value_bills(bills)
        yield "monthly_revenue", reports.monthly_revenue(appointments, bills)
        yield "running_revenue", reports.running_revenue(bills)

    def offer_views(self) -> None:
        self.appointment_summary()
        self.department_report()
        self.patient_history()
        self.doctor_revenue()

    def appointment_summary(self) -> DataFrame:
        """Register and return the ``clinic_appointment_summary`` view."""
        summary = reports.appointment_summary(
            self["appointments"], self["billing"], self["patients"], self["doctors"]
        )
        return self.offer("clinic_appointment_summary", summary)

    def department_report(self) -> DataFrame:
        """Register and return the ``clinic_department_report`` view."""
        report = reports.department_report(self["doctors"], self["departments"])
        return self.offer("clinic_department_report", report)

    def patient_history(self) -> DataFrame:
        """Register SQL table function ``clinic_patient_history(patient_id)``; return all rows."""
        history = reports.patient_history(
            self["appointments"], self["billing"], self["doctors"]
        )
        return self.offer("clinic_patient_history", history)

    def doctor_revenue(self) -> DataFrame:
        """Register SQL function ``clinic_doctor_revenue(doctor_id)``; return all rows."""
        revenue = reports.doctor_revenue(
            self["appointments"], self["billing"], self["doctors"]
        )
        return self.offer("clinic_doctor_revenue", revenue)

    def _record_treatments(self, tx: Transaction, requests: DataFrame) -> DataFrame:
        source_dfs = (self[name] for name in _BILLING_SOURCE_TABLES)
        last_id = self.last_id("patient_treatments")
        new_treatments = TREATMENT_LEDGER.record(
            tx, billing.validate_treatment_requests(requests, *source_dfs, last_id)
        )
        tx.append("patient_treatments", new_treatments)
        return new_treatments
