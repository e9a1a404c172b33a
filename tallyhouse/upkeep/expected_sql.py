"""DuckDB reference queries for the expected results of the check, delete and layout jobs.

The rules are intentionally duplicated here so that the tests also cover their declarations.
"""

from collections.abc import Iterable

from tallyhouse.functions.expected_sql import (
    DISTINCT_ORDER_ITEMS,
    DISTINCT_LOANS,
    folded,
    people,
    requests,
)

_PRIMARY_KEYS = {
    "people": "person_id",
    "lookups": "lookup_id",
    "products": "product_id",
    "shop_orders": "order_id",
    "order_items": "order_item_id",
    "employee_projects": "emp_proj_id",
    "appointments": "appointment_id",
    "patient_treatments": "pt_id",
    "books": "book_id",
    "issued_books": "issue_id",
    "enrollments": "enrollment_id",
    "requests": "request_id",
}


def _union(queries: Iterable[str]) -> str:
    return "\nUNION\n".join(queries)


def _build_location_columns(table: str, column: str) -> str:
    return f"'{table}' AS table_name, {_PRIMARY_KEYS[table]} AS row_id, '{column}' AS column_name"


def _rows(table: str, kind: str) -> str:
    return f"(SELECT * FROM {table} WHERE kind = '{kind}')" if kind else table


# (table, column, predicate for the rows where the column is required)
_REQUIRED_COLUMNS = (
    ("people", "full_name", "true"),
    ("people", "email", "kind IN ('customer', 'member', 'student', 'employee')"),
    ("people", "dob", "kind = 'student'"),
    ("people", "salary", "kind = 'employee'"),
    ("lookups", "entry_name", "true"),
    ("lookups", "credits", "kind = 'course'"),
    ("products", "product_name", "true"),
    ("products", "price", "true"),
    ("products", "stock", "true"),
    ("shop_orders", "customer_id", "true"),
    ("books", "title", "true"),
    ("enrollments", "student_id", "true"),
    ("enrollments", "course_id", "true"),
)

# (table, column, predicate for out-of-range values)
_RANGE_VIOLATIONS = (
    ("products", "price", "price <= 0"),
    ("products", "stock", "stock < 0"),
    ("order_items", "quantity", "quantity <= 0"),
    ("people", "salary", "kind = 'doctor' AND salary <= 0"),
    ("people", "salary", "kind = 'employee' AND salary NOT BETWEEN 0 AND 99999999.99"),
    ("lookups", "cost", "kind = 'treatment' AND cost < 0"),
    ("enrollments", "marks", "marks NOT BETWEEN 0 AND 100"),
)

# (table, column, maximum length in characters)
_MAX_LENGTHS = (
    ("people", "full_name", "if(kind IN ('member', 'student', 'employee'), 100, 150)"),
    ("people", "email", "if(kind = 'customer', 150, 100)"),
    ("people", "phone", "15"),
    ("people", "specialization", "100"),
    ("lookups", "entry_name", "if(kind IN ('project', 'treatment'), 150, 100)"),
    ("lookups", "city", "100"),
    ("products", "product_name", "150"),
    ("employee_projects", "project_role", "100"),
    ("books", "title", "150"),
    ("books", "author", "100"),
    ("books", "genre", "50"),
)

_VIOLATION_CONDITIONS = (
    *(
        (table, column, "required", f"{column} IS NULL AND {predicate}")
        for table, column, predicate in _REQUIRED_COLUMNS
    ),
    *(
        (table, column, "range", predicate)
        for table, column, predicate in _RANGE_VIOLATIONS
    ),
    *(
        (table, column, "length", f"length({column}) > {max_length}")
        for table, column, max_length in _MAX_LENGTHS
    ),
)

ROW_RULE_VIOLATIONS = _union(
    f"SELECT {_build_location_columns(table, column)}, '{rule}' AS rule FROM {table} WHERE {predicate}"
    for table, column, rule, predicate in _VIOLATION_CONDITIONS
)

# (child table, child kind, foreign key column, parent table, parent kind)
_SET_NULL_FOREIGN_KEYS = (
    ("lookups", "category", "parent_id", "lookups", "category"),
    ("products", "", "category_id", "lookups", "category"),
    ("people", "employee", "department_id", "lookups", "hr_department"),
    ("people", "employee", "manager_id", "people", "employee"),
    ("people", "doctor", "department_id", "lookups", "clinic_department"),
    ("people", "doctor", "manager_id", "people", "doctor"),
)
_CASCADE_FOREIGN_KEYS = (
    ("shop_orders", "", "customer_id", "people", "customer"),
    ("employee_projects", "", "employee_id", "people", "employee"),
    ("employee_projects", "", "project_id", "lookups", "project"),
    ("appointments", "", "patient_id", "people", "patient"),
    ("appointments", "", "doctor_id", "people", "doctor"),
    ("issued_books", "", "member_id", "people", "member"),
    ("issued_books", "", "book_id", "books", ""),
    ("enrollments", "", "student_id", "people", "student"),
    ("enrollments", "", "course_id", "lookups", "course"),
)
_OTHER_FOREIGN_KEYS = (
    ("order_items", "", "order_id", "shop_orders", ""),
    ("order_items", "", "product_id", "products", ""),
    ("patient_treatments", "", "appointment_id", "appointments", ""),
    ("patient_treatments", "", "treatment_id", "lookups", "treatment"),
)

DANGLING_REFERENCES = _union(
    f"""SELECT {_build_location_columns(child, column)}, {column} AS missing_id FROM {_rows(child, child_kind)} c
        WHERE {column} IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM {_rows(parent, parent_kind)} p WHERE p.{_PRIMARY_KEYS[parent]} = c.{column})"""
    for child, child_kind, column, parent, parent_kind in (
        *_SET_NULL_FOREIGN_KEYS,
        *_CASCADE_FOREIGN_KEYS,
        *_OTHER_FOREIGN_KEYS,
    )
)

DUPLICATE_KEYS = _union(
    f"""SELECT '{table}' AS table_name, {_PRIMARY_KEYS[table]} AS row_id, count(*) AS copies
        FROM {table} GROUP BY row_id HAVING copies > 1"""
    for table in ("order_items", "issued_books", "requests")
)

DUPLICATE_EMAILS = f"""
SELECT person_id, kind, email,
       min(person_id) OVER (PARTITION BY kind, {folded("email")}) AS kept_person_id
FROM people WHERE email IS NOT NULL AND kind IN ('customer', 'member', 'student', 'employee')
QUALIFY kept_person_id != person_id
"""

DUPLICATE_PAIRS = _union(
    f"""SELECT '{table}' AS table_name, {_PRIMARY_KEYS[table]} AS row_id,
               min({_PRIMARY_KEYS[table]}) OVER (PARTITION BY {left_key}, {right_key}) AS kept_row_id
        FROM {table} WHERE {left_key} IS NOT NULL AND {right_key} IS NOT NULL
        QUALIFY kept_row_id != row_id"""
    for table, left_key, right_key in (
        ("order_items", "order_id", "product_id"),
        ("employee_projects", "employee_id", "project_id"),
        ("patient_treatments", "appointment_id", "treatment_id"),
        ("enrollments", "student_id", "course_id"),
    )
)

SPELLING_VARIANTS = f"""
WITH found(table_name, column_name, raw_value, allowed) AS (
    SELECT 'shop_orders', 'status', status, ['Pending', 'Shipped', 'Delivered', 'Cancelled']
    FROM shop_orders
    UNION ALL
    SELECT 'shop_orders', 'payment_method', p.payment_method, ['Card', 'UPI', 'NetBanking', 'Cash']
    FROM (SELECT unnest(payments) AS p FROM shop_orders)
    UNION ALL
    SELECT 'people', 'gender', gender, ['Male', 'Female', 'Other'] FROM {people("patient")}
    UNION ALL
    SELECT 'appointments', 'status', status, ['Scheduled', 'Completed', 'Cancelled']
    FROM appointments
    UNION ALL
    SELECT 'issued_books', 'status', status, ['Issued', 'Returned', 'Late'] FROM {DISTINCT_LOANS}
)
SELECT table_name, column_name, raw_value,
       ([it FOR it IN allowed IF lower(it) = lower(raw_value)])[1] AS declared_value,
       count(*) AS occurrences
FROM found WHERE raw_value IS NOT NULL GROUP BY ALL
"""


def _build_delete_targets_query(table: str, kind: str = "") -> str:
    key = _PRIMARY_KEYS[table]
    delete_requests = requests(f"delete_{key.removesuffix('_id')}")
    return f"SELECT {key} FROM {_rows(table, kind)} WHERE {key} IN (SELECT r.{key} FROM {delete_requests} r)"


_DELETE_TARGET_ROWS = _union(
    f"SELECT '{table}' AS table_name, {_PRIMARY_KEYS[table]} AS row_id FROM ({_build_delete_targets_query(table, kind)})"
    for table, kind in (
        ("people", ""),
        ("books", ""),
        ("lookups", "project"),
        ("lookups", "course"),
    )
)
_CHILD_ROWS = _union(
    f"""SELECT '{child}' AS table_name, {_PRIMARY_KEYS[child]} AS row_id FROM {child}
        WHERE {column} IN ({_build_delete_targets_query(parent, parent_kind)})"""
    for child, _, column, parent, parent_kind in _CASCADE_FOREIGN_KEYS
)

CASCADED_DELETES = f"""
WITH children AS ({_CHILD_ROWS})
SELECT *, 0 AS depth FROM ({_DELETE_TARGET_ROWS})
UNION SELECT *, 1 FROM children
UNION SELECT 'order_items', order_item_id, 2
      FROM order_items JOIN children ON table_name = 'shop_orders' AND row_id = order_id
UNION SELECT 'patient_treatments', pt_id, 2
      FROM patient_treatments
      JOIN children ON table_name = 'appointments' AND row_id = appointment_id
"""

NULLIFIED_REFERENCES = _union(
    f"""SELECT {_build_location_columns(child, column)}, {column} AS old_value FROM {_rows(child, child_kind)}
        WHERE {column} IN ({_build_delete_targets_query(parent, parent_kind)})"""
    + (
        f" AND {_PRIMARY_KEYS[child]} NOT IN ({_build_delete_targets_query(child, child_kind)})"
        if child_kind
        else ""
    )
    for child, child_kind, column, parent, parent_kind in _SET_NULL_FOREIGN_KEYS
)

RESTRICTED_DELETES = f"""
SELECT *, if(referring_rows = 0, 'deleted', 'blocked') AS outcome
FROM (
    SELECT 'product' AS target, product_id AS target_id, count(order_item_id) AS referring_rows
    FROM ({_build_delete_targets_query("products")}) LEFT JOIN {DISTINCT_ORDER_ITEMS} USING (product_id) GROUP BY product_id
    UNION ALL
    SELECT 'treatment', lookup_id, count(pt_id)
    FROM ({_build_delete_targets_query("lookups", "treatment")}) LEFT JOIN patient_treatments ON treatment_id = lookup_id
    GROUP BY lookup_id
)
"""

INDEXED_TABLE_STATS = _union(
    f"""SELECT '{table}' AS table_name, CAST({partition_column or "NULL"} AS VARCHAR) AS split_value,
               count(DISTINCT {_PRIMARY_KEYS[table]}) AS row_count,
               min({_PRIMARY_KEYS[table]}) AS min_id, max({_PRIMARY_KEYS[table]}) AS max_id
        FROM {table} GROUP BY ({partition_column})"""
    for table, partition_column in (
        ("shop_orders", "status"),
        ("issued_books", "status"),
        ("books", "genre"),
        ("appointments", ""),
        ("products", ""),
    )
)
