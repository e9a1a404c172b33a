"""Catalog definitions for the clinic's SQL views and functions."""

from tallyhouse.functions.money import exact_mean_sql
from tallyhouse.plans.catalog import SqlDefinition

DEFINITIONS = (
    SqlDefinition(
        "clinic_appointment_summary",
        """SELECT appointment_id, patients.full_name AS patient_name,
                  doctors.full_name AS doctor_name, status, total_amount
           FROM {db}.appointments LEFT JOIN {db}.billing USING (appointment_id)
           JOIN {db}.patients USING (patient_id) JOIN {db}.doctors USING (doctor_id)""",
    ),
    SqlDefinition(
        "clinic_department_report",
        f"""SELECT department_name, count(doctor_id) AS total_doctors,
                   {exact_mean_sql("salary")} AS avg_salary
            FROM (SELECT department_name, doctor_id, salary
                  FROM {{db}}.doctors JOIN {{db}}.departments USING (department_id)
                  UNION ALL SELECT department_name, NULL, NULL FROM {{db}}.departments)
            GROUP BY department_name""",
    ),
    SqlDefinition(
        "clinic_patient_history",
        """SELECT appointment_id, patient_id, appointment_date, full_name AS doctor, status,
                  total_amount
           FROM {db}.appointments LEFT JOIN {db}.billing USING (appointment_id)
           JOIN {db}.doctors USING (doctor_id)""",
        key="patient_id",
    ),
    SqlDefinition(
        "clinic_doctor_revenue",
        """SELECT doctor_id, total_amount AS revenue
           FROM {db}.appointments JOIN {db}.billing USING (appointment_id)
           SEMI JOIN {db}.doctors USING (doctor_id)""",
        key="doctor_id",
        amount="revenue",
    ),
)
