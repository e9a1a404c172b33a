"""Expected results for deterministic jobs, as reference SQL or a row-by-row implementation."""

from tallyhouse.cli import JOBS
from tallyhouse.clinic import expected_sql as clinic_sql
from tallyhouse.clinic import jobs as clinic
from tallyhouse.hr import expected_sql as hr_sql
from tallyhouse.hr import jobs as hr
from tallyhouse.library import expected_sql as library_sql
from tallyhouse.library import jobs as library
from tallyhouse.questions import expected_sql as question_sql
from tallyhouse.questions import screening
from tallyhouse.school import expected_sql as school_sql
from tallyhouse.school import jobs as school
from tallyhouse.shop import expected_sql as shop_sql
from tallyhouse.shop import jobs as shop
from tallyhouse.streaming import expected_sql as stream_sql
from tallyhouse.streaming import jobs as streams
from tallyhouse.upkeep import checks, databases, deletes, indexes
from tallyhouse.upkeep import expected_sql as upkeep_sql
from tests import row_by_row
from tests.result_columns import RESULT_SCHEMAS
from tests.support import assert_rows

EXPECTED_RESULTS = {
    shop.build_database: row_by_row.shop_database,
    shop.place_orders: shop_sql.PLACED_ORDERS,
    shop.refund_overpayments: shop_sql.REFUNDS,
    shop.checkout: shop_sql.CHECKOUTS,
    shop.checkout_with_stock: row_by_row.checkout_with_stock,
    shop.reduce_stock: row_by_row.reduce_stock,
    shop.allocate_stock: row_by_row.allocate_stock,
    shop.refresh_order_totals: shop_sql.ORDER_TOTALS,
    shop.order_summary: shop_sql.ORDER_SUMMARY,
    shop.product_sales: shop_sql.PRODUCT_SALES,
    shop.top_products: shop_sql.TOP_PRODUCTS,
    shop.customer_rank: shop_sql.CUSTOMER_RANK,
    shop.customer_spend: shop_sql.CUSTOMER_SPEND,
    shop.customers_without_orders: shop_sql.CUSTOMERS_WITHOUT_ORDERS,
    shop.daily_sales: shop_sql.DAILY_SALES,
    shop.monthly_revenue: shop_sql.MONTHLY_REVENUE,
    shop.high_value_orders: shop_sql.HIGH_VALUE_ORDERS,
    shop.payment_reconciliation: shop_sql.PAYMENT_RECONCILIATION,
    shop.category_rollup: shop_sql.CATEGORY_ROLLUP,
    shop.attribute_sales: row_by_row.attribute_sales,
    shop.bought_together: shop_sql.BOUGHT_TOGETHER,
    hr.build_database: row_by_row.hr_database,
    hr.raise_salaries: row_by_row.raise_salaries,
    hr.reject_salary_drop: hr_sql.SALARY_UPDATES,
    hr.change_salaries: row_by_row.change_salaries,
    hr.reject_negative_salary: hr_sql.NEGATIVE_SALARIES,
    hr.employee_details: hr_sql.EMPLOYEE_DETAILS,
    hr.department_summary: hr_sql.DEPARTMENT_SUMMARY,
    hr.top_department: hr_sql.TOP_DEPARTMENT,
    hr.salary_rank: hr_sql.SALARY_RANK,
    hr.cumulative_salary: hr_sql.CUMULATIVE_SALARY,
    hr.unassigned_employees: hr_sql.UNASSIGNED_EMPLOYEES,
    hr.ongoing_projects: hr_sql.ONGOING_PROJECTS,
    hr.employee_projects: hr_sql.EMPLOYEE_PROJECTS,
    hr.project_staffing: hr_sql.PROJECT_STAFFING,
    hr.team_payroll: hr_sql.TEAM_PAYROLL,
    hr.reporting_chains: hr_sql.REPORTING_CHAINS,
    clinic.build_database: row_by_row.clinic_database,
    clinic.record_visits: clinic_sql.RECORDED_VISITS,
    clinic.open_bills: clinic_sql.OPENED_BILLS,
    clinic.refresh_bill_totals: clinic_sql.REPRICED_BILLS,
    clinic.audit_inserts: clinic_sql.AUDIT_LOG,
    clinic.purge_cancelled: clinic_sql.CANCELLED_APPOINTMENTS,
    clinic.appointment_summary: clinic_sql.APPOINTMENT_SUMMARY,
    clinic.patient_history: clinic_sql.PATIENT_HISTORY,
    clinic.department_report: clinic_sql.DEPARTMENT_REPORT,
    clinic.doctor_rank: clinic_sql.DOCTOR_RANK,
    clinic.top_doctor: clinic_sql.TOP_DOCTOR,
    clinic.doctor_revenue: clinic_sql.DOCTOR_REVENUE,
    clinic.running_revenue: clinic_sql.RUNNING_REVENUE,
    clinic.high_value_bills: clinic_sql.HIGH_VALUE_BILLS,
    clinic.monthly_revenue: clinic_sql.MONTHLY_REVENUE,
    clinic.patients_without_appointments: clinic_sql.PATIENTS_WITHOUT_APPOINTMENTS,
    library.build_database: row_by_row.library_database,
    library.import_books: row_by_row.import_books,
    library.issue_books: library_sql.ISSUED_BOOKS,
    library.restock: library_sql.RESTOCKED_BOOKS,
    library.mark_overdue: library_sql.LOANS_MARKED_LATE,
    library.take_stock: library_sql.COPIES_AFTER_LOANS,
    library.active_loans: library_sql.ACTIVE_LOANS,
    library.late_returns: library_sql.LATE_RETURNS,
    library.member_history: library_sql.MEMBER_HISTORY,
    library.member_rank: library_sql.MEMBER_RANK,
    library.latest_loan: library_sql.LATEST_LOAN,
    library.most_borrowed: library_sql.MOST_BORROWED,
    library.repeat_borrowers: library_sql.REPEAT_BORROWERS,
    library.out_of_stock: library_sql.OUT_OF_STOCK,
    library.overdue_members: library_sql.OVERDUE_MEMBERS,
    library.peak_loans: library_sql.PEAK_LOANS,
    school.build_database: row_by_row.school_database,
    school.import_students: row_by_row.import_students,
    school.enroll: school_sql.NEW_ENROLLMENTS,
    school.correct_marks: school_sql.CORRECTED_MARKS,
    school.withdraw: school_sql.REMAINING_ENROLLMENTS,
    school.enrollment_diff: school_sql.ENROLLMENT_DIFF,
    school.assign_grade: school_sql.GRADED_ENROLLMENTS,
    school.results: school_sql.RESULTS,
    school.failed: school_sql.FAILED,
    school.student_average: school_sql.STUDENT_AVERAGE,
    school.top_students: school_sql.TOP_STUDENTS,
    school.course_headcount: school_sql.COURSE_HEADCOUNT,
    school.transcripts: school_sql.TRANSCRIPTS,
    streams.place_orders: stream_sql.STOCK,
    streams.order_totals: stream_sql.ORDER_TOTALS,
    streams.daily_sales: stream_sql.DAILY_SALES,
    streams.salary_changes: row_by_row.changed_salaries,
    streams.clinic_billing: stream_sql.BILLS,
    streams.library_circulation: row_by_row.library_circulation,
    streams.enrollment_changes: row_by_row.enrollment_changes,
    checks.row_rules: upkeep_sql.ROW_RULE_VIOLATIONS,
    checks.primary_keys: upkeep_sql.DUPLICATE_KEYS,
    checks.unique_emails: upkeep_sql.DUPLICATE_EMAILS,
    checks.unique_pairs: upkeep_sql.DUPLICATE_PAIRS,
    checks.foreign_keys: upkeep_sql.DANGLING_REFERENCES,
    checks.enums: upkeep_sql.SPELLING_VARIANTS,
    checks.product_json: row_by_row.product_json,
    deletes.cascade: upkeep_sql.CASCADED_DELETES,
    deletes.set_null: upkeep_sql.NULLIFIED_REFERENCES,
    deletes.restrict: upkeep_sql.RESTRICTED_DELETES,
    databases.delete_requested: row_by_row.delete_requested,
    databases.watch_changes: row_by_row.watched_changes,
    indexes.write_indexed_tables: upkeep_sql.INDEXED_TABLE_STATS,
    screening.malformed_book_requests: row_by_row.malformed_book_requests,
}

# The reference SQL for each question job is the constant with the job's upper-cased name.
EXPECTED_RESULTS |= {
    job: getattr(question_sql, job.__name__.upper())
    for name, job in JOBS.items()
    if name.startswith("questions.") and job not in EXPECTED_RESULTS
}


def job_name(job) -> str:
    return next(name for name, registered_job in JOBS.items() if registered_job is job)


def assert_result_schema(job, result_df) -> None:
    if expected_schema := RESULT_SCHEMAS.get(job_name(job)):
        assert (
            ", ".join(f"{name} {dtype}" for name, dtype in result_df.dtypes)
            == expected_schema
        )


def assert_expected_result(job, result_df, dataset) -> None:
    assert_result_schema(job, result_df)
    expected = EXPECTED_RESULTS[job]
    if isinstance(expected, str):
        dataset.assert_matches(result_df, expected)
    else:
        assert_rows(result_df, expected(dataset))
