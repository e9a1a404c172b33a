"""DuckDB reference queries that give the tests each clinic job's expected output on raw feeds."""

from tallyhouse.functions.expected_sql import (
    exact_mean,
    lookup_exists,
    person_exists,
    lookups,
    people,
    requests,
)

CHARGE = "quantity * CAST(cost AS DECIMAL(24, 2))"

VISITS = f"""(
    SELECT a.*, coalesce(given, 0) AS given, coalesce(lower(status) = 'completed', false) AS billed,
           if(lower(status) = 'completed', if(given IS NULL, 0, amount), NULL) AS total_amount
    FROM appointments a
    LEFT JOIN (
        SELECT appointment_id, count(*) AS given, sum({CHARGE}) AS amount
        FROM patient_treatments LEFT JOIN {lookups("treatment")} ON lookup_id = treatment_id
        GROUP BY appointment_id
    ) USING (appointment_id)
)"""

ADDED_TREATMENTS = f"""(
    SELECT request_id, appointment_id, lookup_id AS treatment_id, quantity
    FROM {requests("add_treatment")} r
    WHERE appointment_id IN (SELECT appointment_id FROM appointments)
      AND {lookup_exists("r.lookup_id", "treatment")}
      AND NOT EXISTS (SELECT 1 FROM patient_treatments t
                      WHERE t.appointment_id = r.appointment_id AND t.treatment_id = r.lookup_id)
    QUALIFY row_number() OVER (PARTITION BY appointment_id, lookup_id ORDER BY request_id) = 1
)"""

CHARGES_WITH_ADDED = f"""(
    SELECT appointment_id, count(request_id) AS treatments_added, max(request_id) AS last_added,
           sum({CHARGE}) AS total_amount
    FROM (FROM {ADDED_TREATMENTS} UNION ALL BY NAME FROM patient_treatments)
    JOIN {lookups("treatment")} ON lookup_id = treatment_id
    GROUP BY appointment_id
)"""

REPRICED_BILLS = f"""
SELECT appointment_id, treatments_added, total_amount
FROM {CHARGES_WITH_ADDED} JOIN appointments USING (appointment_id)
WHERE lower(status) = 'completed' AND treatments_added > 0
"""

OPENED_BILLS = f"""
SELECT appointment_id, min(request_id) AS request_id,
       row_number() OVER (ORDER BY min(request_id)) AS bill_number,
       CAST(0 AS DECIMAL(12, 2)) AS total_amount, 'Pending' AS payment_status
FROM {requests("update_appointment")} r JOIN appointments a USING (appointment_id)
WHERE lower(r.status) = 'completed' AND lower(a.status) IS DISTINCT FROM 'completed'
GROUP BY appointment_id
"""

RECORDED_VISITS = f"""
WITH judged AS (
    SELECT *, CASE
        WHEN patient_id IS NOT NULL AND NOT {person_exists("patient_id", "patient")}
        THEN 'unknown_patient'
        WHEN doctor_id IS NOT NULL AND NOT {person_exists("doctor_id", "doctor")} THEN 'unknown_doctor'
        WHEN lower(status) NOT IN ('scheduled', 'completed', 'cancelled') THEN 'bad_status'
        WHEN appointment_id IN (
            SELECT appointment_id FROM patient_treatments
            WHERE treatment_id IS NOT NULL AND NOT {lookup_exists("treatment_id", "treatment")})
        THEN 'unknown_treatment'
        WHEN appointment_id IN (
            SELECT appointment_id FROM patient_treatments
            GROUP BY appointment_id, treatment_id HAVING count(treatment_id) > 1)
        THEN 'repeated_treatment'
        ELSE 'recorded' END AS outcome
    FROM {VISITS}
)
SELECT appointment_id, outcome, if(outcome = 'recorded', given, NULL) AS treatment_count,
       outcome = 'recorded' AND billed AS billed,
       if(outcome = 'recorded', total_amount, NULL) AS total_amount
FROM judged
"""

AUDIT_LOG = f"""
SELECT row_number() OVER (ORDER BY person_id) AS log_id, 'INSERT' AS action_type,
       'doctors' AS table_name, coalesce(created_at, TIMESTAMP '2026-02-01') AS action_time
FROM {people("doctor")} WHERE full_name IS NOT NULL AND coalesce(salary > 0, true)
"""

APPOINTMENT_SUMMARY = f"""
SELECT appointment_id, patient.full_name AS patient_name, doctor.full_name AS doctor_name, status,
       total_amount
FROM {VISITS} JOIN {people("patient")} patient ON patient.person_id = patient_id
JOIN {people("doctor")} doctor ON doctor.person_id = doctor_id
"""

PATIENT_HISTORY = f"""
SELECT appointment_id, patient_id, appointment_date, full_name AS doctor, status, total_amount
FROM {VISITS} JOIN {people("doctor")} ON person_id = doctor_id WHERE patient_id IS NOT NULL
"""

DEPARTMENT_REPORT = f"""
SELECT entry_name AS department_name, count(person_id) AS total_doctors,
       {exact_mean("salary")} AS avg_salary
FROM {lookups("clinic_department")} LEFT JOIN {people("doctor")} ON department_id = lookup_id
GROUP BY entry_name
"""

DOCTOR_RANK = f"""
SELECT person_id AS doctor_id, department_id, full_name, salary,
       rank() OVER (PARTITION BY department_id ORDER BY salary DESC NULLS LAST) AS salary_rank
FROM {people("doctor")}
"""

TOP_DOCTOR = f"""
SELECT person_id AS doctor_id, full_name FROM {people("doctor")}
ORDER BY salary DESC NULLS LAST, person_id LIMIT 1
"""

DOCTOR_REVENUE = f"""
SELECT person_id AS doctor_id, coalesce(sum(total_amount), 0) AS revenue
FROM {people("doctor")} LEFT JOIN {VISITS} v ON v.doctor_id = person_id GROUP BY person_id
"""

RUNNING_REVENUE = f"""
SELECT appointment_id, total_amount,
       sum(total_amount) OVER (ORDER BY appointment_id) AS running_revenue
FROM {VISITS} WHERE billed
"""

HIGH_VALUE_BILLS = (
    f"SELECT appointment_id, total_amount FROM {VISITS} WHERE total_amount > 500"
)

MONTHLY_REVENUE = f"""
SELECT strftime(appointment_date, '%Y-%m') AS month, sum(total_amount) AS revenue
FROM {VISITS} WHERE billed GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

PATIENTS_WITHOUT_APPOINTMENTS = f"""
SELECT person_id AS patient_id, full_name FROM {people("patient")}
WHERE person_id NOT IN (SELECT a.patient_id FROM appointments a)
"""

CANCELLED_APPOINTMENTS = "SELECT * FROM appointments WHERE lower(status) = 'cancelled'"
