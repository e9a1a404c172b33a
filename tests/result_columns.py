"""Expected output schema for each job: the column names and types that consumers rely on."""

RESULT_SCHEMAS = {
    "shop.build_database": (
        "order_id bigint, full_name string, order_date timestamp_ntz, status string, "
        "total_amount decimal(38,2)"
    ),
    "shop.place_orders": (
        "request_id bigint, outcome string, order_id bigint, total_amount decimal(38,2), "
        "stock_after int"
    ),
    "shop.checkout": (
        "order_id bigint, outcome string, line_count bigint, payment_count bigint, "
        "total_amount decimal(38,2)"
    ),
    "shop.reduce_stock": (
        "product_id bigint, lines_taken bigint, lines_refused bigint, units_taken bigint, "
        "stock_after int"
    ),
    "shop.refresh_order_totals": "order_id bigint, line_count bigint, total_amount decimal(38,2)",
    "shop.product_sales": "product_name string, total_sold bigint",
    "shop.customer_rank": "customer_id bigint, total_spend decimal(38,2), spending_rank bigint",
    "shop.daily_sales": "order_day date, daily_sales decimal(38,2), running_total decimal(38,2)",
    "shop.high_value_orders": "order_id bigint, total_amount decimal(38,2)",
    "shop.top_products": "product_name string, total_sold bigint",
    "shop.customers_without_orders": "customer_id bigint, full_name string",
    "shop.monthly_revenue": "month string, revenue decimal(38,2)",
    "shop.customer_spend": "customer_id bigint, total_spend decimal(38,2)",
    "shop.payment_reconciliation": (
        "order_id bigint, total_amount decimal(38,2), paid_amount decimal(38,2), "
        "balance decimal(38,2), finding string"
    ),
    "shop.allocate_stock": (
        "order_id bigint, filled boolean, units_taken bigint, short_product_id bigint"
    ),
    "shop.category_rollup": (
        "category_id bigint, category_name string, category_count bigint, product_count bigint, "
        "units_sold bigint, revenue decimal(38,2)"
    ),
    "shop.monthly_buyers_approx": "month string, category_id bigint, buyers bigint",
    "shop.order_value_percentiles": (
        "month string, order_count bigint, p50 decimal(38,2), p90 decimal(38,2), p99 decimal(38,2)"
    ),
    "shop.frequent_products_approx": "product_id bigint, estimated_lines bigint",
    "shop.attribute_sales": (
        "attribute_name string, attribute_value string, product_count bigint, units_sold bigint, "
        "revenue decimal(38,2)"
    ),
    "shop.bought_together": (
        "product_id bigint, other_product_id bigint, orders_together bigint, confidence double, "
        "lift double"
    ),
    "hr.build_database": (
        "employee_id bigint, name string, salary decimal(10,2), department_name string, "
        "manager_name string"
    ),
    "hr.raise_salaries": (
        "request_id bigint, employee_id bigint, outcome string, salary_before decimal(12,2), "
        "salary_after decimal(12,2)"
    ),
    "hr.reject_salary_drop": (
        "request_id bigint, employee_id bigint, outcome string, salary_before decimal(12,2), "
        "salary_after decimal(12,2)"
    ),
    "hr.department_summary": (
        "department_name string, total_employees bigint, avg_salary decimal(12,2), "
        "highest_salary decimal(12,2)"
    ),
    "hr.salary_rank": (
        "employee_id bigint, department_id bigint, name string, salary decimal(12,2), "
        "salary_rank bigint"
    ),
    "hr.cumulative_salary": (
        "employee_id bigint, department_id bigint, name string, salary decimal(12,2), "
        "cumulative_salary decimal(38,2)"
    ),
    "hr.unassigned_employees": "employee_id bigint, name string",
    "hr.ongoing_projects": "project_id bigint, project_name string, budget decimal(12,2)",
    "hr.top_department": "department_name string, avg_salary decimal(12,2)",
    "hr.employee_projects": (
        "emp_proj_id bigint, employee_id bigint, project_name string, role string, "
        "assigned_date date"
    ),
    "hr.project_staffing": (
        "project_id bigint, project_name string, budget decimal(12,2), headcount bigint, "
        "shared_staff bigint, payroll decimal(38,2)"
    ),
    "hr.reporting_chains": (
        "person_id bigint, kind string, top_id bigint, depth int, endless boolean"
    ),
    "hr.team_payroll": (
        "employee_id bigint, direct_reports bigint, team_size bigint, team_payroll decimal(38,2)"
    ),
    "clinic.build_database": (
        "appointment_id bigint, patient_name string, doctor_name string, status string, "
        "total_amount decimal(38,2)"
    ),
    "clinic.record_visits": (
        "appointment_id bigint, outcome string, treatment_count bigint, billed boolean, "
        "total_amount decimal(38,2)"
    ),
    "clinic.open_bills": (
        "appointment_id bigint, request_id bigint, bill_number bigint, total_amount decimal(12,2), "
        "payment_status string"
    ),
    "clinic.refresh_bill_totals": (
        "appointment_id bigint, treatments_added bigint, total_amount decimal(38,2)"
    ),
    "clinic.audit_inserts": (
        "log_id bigint, action_type string, table_name string, action_time timestamp_ntz"
    ),
    "clinic.department_report": (
        "department_name string, total_doctors bigint, avg_salary decimal(12,2)"
    ),
    "clinic.doctor_rank": (
        "doctor_id bigint, department_id bigint, full_name string, salary decimal(12,2), "
        "salary_rank bigint"
    ),
    "clinic.running_revenue": (
        "appointment_id bigint, total_amount decimal(38,2), running_revenue decimal(38,2)"
    ),
    "clinic.high_value_bills": "appointment_id bigint, total_amount decimal(38,2)",
    "clinic.top_doctor": "doctor_id bigint, full_name string",
    "clinic.patients_without_appointments": "patient_id bigint, full_name string",
    "clinic.monthly_revenue": "month string, revenue decimal(38,2)",
    "clinic.patient_history": (
        "appointment_id bigint, patient_id bigint, appointment_date timestamp_ntz, doctor string, "
        "status string, total_amount decimal(38,2)"
    ),
    "clinic.doctor_revenue": "doctor_id bigint, revenue decimal(38,2)",
    "library.build_database": (
        "book_id bigint, title string, loans_loaded bigint, loans_issued bigint, "
        "available_copies bigint"
    ),
    "library.import_books": (
        "request_id bigint, outcome string, book_id bigint, title string, author string, "
        "genre string, available_copies int, total_copies int, created_at timestamp_ntz"
    ),
    "library.issue_books": (
        "request_id bigint, outcome string, issue_id bigint, due_date date, copies_after int"
    ),
    "library.restock": "book_id bigint, copies_returned bigint, available_copies bigint",
    "library.active_loans": (
        "issue_id bigint, member_name string, title string, issue_date date, due_date date, "
        "status string"
    ),
    "library.late_returns": (
        "issue_id bigint, member_name string, title string, due_date date, return_date date, "
        "days_late int"
    ),
    "library.member_rank": "member_id bigint, total_books bigint, borrow_rank bigint",
    "library.latest_loan": (
        "issue_id bigint, member_id bigint, book_id bigint, issue_date date, return_date date, "
        "due_date date, status string, rn int"
    ),
    "library.most_borrowed": "title string, times_issued bigint",
    "library.repeat_borrowers": "member_id bigint, name string, books_issued bigint",
    "library.out_of_stock": "book_id bigint, title string, available_copies int",
    "library.member_history": (
        "issue_id bigint, member_id bigint, title string, issue_date date, return_date date, "
        "status string"
    ),
    "library.overdue_members": (
        "member_id bigint, name string, overdue_loans bigint, oldest_title string, days_overdue int"
    ),
    "library.late_return_risk": "issue_id bigint, late_risk double",
    "library.book_recommendations": "member_id bigint, pick_rank int, book_id bigint",
    "library.peak_loans": (
        "book_id bigint, peak_loans bigint, peak_day date, loan_days bigint, days_all_out bigint"
    ),
    "school.build_database": (
        "student_id bigint, course_id bigint, student_name string, course_name string, "
        "credits int, marks int, grade string, enrolled_at timestamp_ntz"
    ),
    "school.import_students": (
        "request_id bigint, outcome string, student_id bigint, name string, email string, dob date"
    ),
    "school.enroll": "request_id bigint, outcome string, enrollment_id bigint, grade string",
    "school.correct_marks": "enrollment_id bigint, marks int, grade string, corrections bigint",
    "school.withdraw": (
        "enrollment_id bigint, student_id bigint, course_id bigint, marks int, "
        "enrolled_at timestamp_ntz"
    ),
    "school.enrollment_diff": (
        "student_id bigint, course_id bigint, change_type string, old_marks int, new_marks int"
    ),
    "school.top_students": "student_id bigint, name string, avg_marks decimal(12,2)",
    "school.course_headcount": "course_name string, total_students bigint",
    "school.failed": (
        "enrollment_id bigint, name string, course_name string, marks int, grade string"
    ),
    "school.student_average": "student_id bigint, name string, average_marks decimal(12,2)",
    "school.transcripts": (
        "student_id bigint, courses bigint, credits_taken bigint, credits_passed bigint, "
        "weighted_average decimal(5,2), overall_rank bigint"
    ),
    "school.marks_forecast": "enrollment_id bigint, expected_marks double",
    "streaming.place_orders": (
        "product_id bigint, orders_placed bigint, orders_refused bigint, units_sold bigint, "
        "stock_after int"
    ),
    "streaming.order_totals": "order_id bigint, line_count bigint, total_amount decimal(38,2)",
    "streaming.daily_sales": (
        "order_day date, line_count bigint, daily_sales decimal(38,2), running_total decimal(38,2)"
    ),
    "streaming.clinic_billing": (
        "appointment_id bigint, opened_by bigint, total_amount decimal(38,2)"
    ),
    "streaming.library_circulation": (
        "book_id bigint, granted bigint, refused bigint, copies_returned bigint, "
        "available_copies bigint"
    ),
    "streaming.enrollment_changes": "student_id bigint, course_id bigint, marks int, grade string",
    "upkeep.checks.row_rules": "table_name string, row_id bigint, column_name string, rule string",
    "upkeep.checks.primary_keys": "table_name string, row_id bigint, copies bigint",
    "upkeep.checks.unique_emails": (
        "person_id bigint, kind string, email string, kept_person_id bigint"
    ),
    "upkeep.checks.unique_pairs": "table_name string, row_id bigint, kept_row_id bigint",
    "upkeep.checks.foreign_keys": (
        "table_name string, row_id bigint, column_name string, missing_id bigint"
    ),
    "upkeep.checks.enums": (
        "table_name string, column_name string, raw_value string, declared_value string, "
        "occurrences bigint"
    ),
    "upkeep.checks.product_json": "product_id bigint, accepted boolean, json_kind string",
    "upkeep.deletes.cascade": "table_name string, row_id bigint, depth int",
    "upkeep.deletes.set_null": (
        "table_name string, row_id bigint, column_name string, old_value bigint"
    ),
    "upkeep.deletes.restrict": (
        "target string, target_id bigint, referring_rows bigint, outcome string"
    ),
    "upkeep.indexes.write_indexed_tables": (
        "table_name string, split_value string, row_count bigint, min_id bigint, max_id bigint"
    ),
    "upkeep.databases.publish_all": "object_name string, object_type string, row_count bigint",
    "upkeep.databases.watch_changes": (
        "source string, person_id bigint, value_before decimal(38,2), value_after decimal(38,2)"
    ),
}
