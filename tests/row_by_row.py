"""Sequential reference implementations of the order-dependent jobs, used as test oracles."""

import csv
import io
import json
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from tallyhouse.schema import CASCADE, RESTRICT, Schema, Table
from tallyhouse.shop.expected_sql import CHECKOUTS, PLACED_ORDERS, PRICED_ORDERS
from tallyhouse.sources.feeds import DELETE_REQUESTS
from tallyhouse.upkeep.databases import DATABASES
from tests.support import Dataset

MAX_AMOUNT = Decimal("99999999.99")
LOAN_STATUSES = (None, "issued", "returned", "late")


def reduce_stock(data: Dataset) -> Iterator[tuple]:
    stock = _get_column_by_id(data.rows("products"), "stock")
    accepted = Counter()
    rejected = Counter()
    units = Counter()
    for line in data.rows("order_items"):
        product_id = line["product_id"]
        quantity = line["quantity"]
        if 1 <= (quantity or 0) <= (stock.get(product_id) or 0):
            stock[product_id] -= quantity
            accepted[product_id] += 1
            units[product_id] += quantity
        else:
            rejected[product_id] += 1
    return (
        (key, accepted[key], rejected[key], units[key], remaining)
        for key, remaining in stock.items()
    )


def allocate_stock(data: Dataset) -> Iterator[tuple]:
    stock = _get_column_by_id(data.rows("products"), "stock")
    demand = defaultdict(Counter)
    for line in data.rows("order_items", "quantity > 0"):
        if line["product_id"] in stock:
            demand[line["order_id"]][line["product_id"]] += line["quantity"]
    for order_id in _index_by_id(data.rows("shop_orders")):
        if out_of_stock := [
            key for key, qty in demand[order_id].items() if qty > (stock[key] or 0)
        ]:
            yield order_id, False, 0, min(out_of_stock)
            continue
        for product_id, qty in demand[order_id].items():
            stock[product_id] -= qty
        yield order_id, True, demand[order_id].total(), None


def checkout_with_stock(data: Dataset) -> Iterator[tuple]:
    stock = _get_column_by_id(data.rows("products"), "stock")
    demand = defaultdict(dict)
    for line in data.rows("order_items"):
        demand[line["order_id"]][line["product_id"]] = line["quantity"]
    for order_id, row in _index_by_id(
        data.query(f"FROM ({CHECKOUTS}) ORDER BY order_id")
    ).items():
        if row["outcome"] == "recorded":
            if any(
                qty > (stock[product_id] or 0)
                for product_id, qty in demand[order_id].items()
            ):
                yield order_id, "out_of_stock", None, None, None
                continue
            stock.update(
                {
                    product_id: stock[product_id] - qty
                    for product_id, qty in demand[order_id].items()
                }
            )
        yield tuple(row.values())


def shop_database(data: Dataset) -> Iterator[tuple]:
    predicate = (
        "kind = 'customer' AND length(full_name) <= 150 AND length(email) <= 150"
    )
    customers = _deduplicate_by_email(
        data.rows("people", f"{predicate} AND {_build_length_predicate('phone', 15)}")
    )
    category_ids = {None, *_index_by_id(data.rows("lookups", "kind = 'category'"))}
    stock = {
        row["product_id"]: row["stock"]
        for row in data.rows(
            "products", "length(product_name) <= 150 AND price > 0 AND stock >= 0"
        )
        if row["category_id"] in category_ids
        and (row["attributes"] is None or json_kind(row["attributes"]))
    }
    valid_statuses = (None, "pending", "shipped", "delivered", "cancelled")
    orders = _index_by_id(
        row
        for row in data.rows("shop_orders")
        if row["customer_id"] in customers and _lower(row["status"]) in valid_statuses
    )
    seen_keys, amounts = set(), defaultdict(list)
    for line in data.rows("order_items", "quantity > 0"):
        order_id, product_id = key = line["order_id"], line["product_id"]
        is_valid_key = order_id is None or (order_id in orders and key not in seen_keys)
        if is_valid_key and line["quantity"] <= stock.get(product_id, 0):
            seen_keys.add(key)
            stock[product_id] -= line["quantity"]
            amounts[order_id].append(
                _multiply_nullable(line["quantity"], line["price"])
            )
    for order_id, row in orders.items():
        name = customers[row["customer_id"]]["full_name"]
        status = _title_case(row["status"])
        yield order_id, name, row["order_date"], status, _sum_amounts(amounts[order_id])


def raise_salaries(data: Dataset) -> list[tuple]:
    return _apply_salary_changes(data, _get_salaries(data), "raise_salary")


def change_salaries(data: Dataset) -> list[tuple]:
    return _apply_salary_changes(
        data, _get_salaries(data), "raise_salary", "set_salary"
    )


def changed_salaries(data: Dataset) -> Iterable[tuple]:
    salaries = _get_salaries(data)
    _apply_salary_changes(data, salaries, "raise_salary", "set_salary")
    return salaries.items()


def hr_database(data: Dataset) -> Iterator[tuple]:
    department_rows = data.rows("lookups", "kind = 'hr_department'")
    departments = {None: None, **_get_column_by_id(department_rows, "entry_name")}
    predicate = f"""kind = 'employee' AND length(full_name) <= 100 AND length(email) <= 100
              AND {_build_length_predicate("phone", 15)} AND salary BETWEEN 0 AND {MAX_AMOUNT}"""
    valid_rows = (
        row
        for row in data.rows("people", predicate)
        if row["department_id"] in departments
    )
    employees = _drop_orphaned_employees(_deduplicate_by_email(valid_rows))
    names, salaries = (
        _get_column_by_id(employees.values(), column)
        for column in ("full_name", "salary")
    )
    _apply_salary_changes(data, salaries, "raise_salary")
    for employee_id, row in employees.items():
        department = departments[row["department_id"]]
        manager = names.get(row["manager_id"])
        yield employee_id, names[employee_id], salaries[
            employee_id
        ], department, manager


def clinic_database(data: Dataset) -> Iterator[tuple]:
    department_ids = {
        None,
        *_index_by_id(data.rows("lookups", "kind = 'clinic_department'")),
    }
    predicate = f"kind = 'doctor' AND length(full_name) <= 150 AND {_build_length_predicate('specialization', 100)}"
    doctor_rows = data.rows("people", f"{predicate} AND coalesce(salary > 0, true)")
    doctors = _drop_orphaned_employees(
        _index_by_id(
            row for row in doctor_rows if row["department_id"] in department_ids
        )
    )
    predicate = f"kind = 'patient' AND length(full_name) <= 150 AND {_build_length_predicate('phone', 15)}"
    genders = (None, "male", "female", "other")
    patients = _index_by_id(
        row
        for row in data.rows("people", predicate)
        if _lower(row["gender"]) in genders
    )
    treatments = data.rows(
        "lookups", "kind = 'treatment' AND coalesce(cost >= 0, true)"
    )
    costs = {None: None, **_get_column_by_id(treatments, "cost")}
    seen_keys = set()
    amounts = defaultdict(list)
    for row in data.rows("patient_treatments"):
        appointment_id, treatment_id = key = row["appointment_id"], row["treatment_id"]
        if treatment_id in costs and (treatment_id is None or key not in seen_keys):
            seen_keys.add(key)
            amounts[appointment_id].append(
                _multiply_nullable(row["quantity"], costs[treatment_id])
            )
    for appointment_id, row in _index_by_id(data.rows("appointments")).items():
        patient = patients.get(row["patient_id"])
        doctor = doctors.get(row["doctor_id"])
        is_valid_status = _lower(row["status"]) in (
            None,
            "scheduled",
            "completed",
            "cancelled",
        )
        if patient and doctor and is_valid_status:
            status = _title_case(row["status"])
            total = (
                _sum_amounts(amounts[appointment_id]) if status == "Completed" else None
            )
            yield appointment_id, patient["full_name"], doctor[
                "full_name"
            ], status, total


def library_database(data: Dataset) -> Iterator[tuple]:
    predicate = "kind = 'member' AND length(full_name) <= 100 AND length(email) <= 100"
    member_ids = {None, *_deduplicate_by_email(data.rows("people", predicate))}
    loan_counts = Counter(
        row["book_id"]
        for row in data.rows("issued_books")
        if row["member_id"] in member_ids and _lower(row["status"]) in LOAN_STATUSES
    )
    requests = _get_requests(data, "issue_book")
    request_counts = Counter(
        row["book_id"] for row in requests if row["person_id"] in member_ids
    )
    predicate = f"length(title) <= 150 AND {_build_length_predicate('author', 100)} AND {_build_length_predicate('genre', 50)}"
    for book_id, row in _index_by_id(data.rows("books", predicate)).items():
        copies, issued = row["available_copies"], 0
        if copies is not None:
            copies -= loan_counts[book_id]
            while issued < request_counts[book_id] and copies > 0:
                copies, issued = copies - 1, issued + 1
        yield book_id, row["title"], loan_counts[book_id], issued, copies


def library_circulation(data: Dataset) -> Iterator[tuple]:
    member_ids = {None, *_index_by_id(data.rows("people", "kind = 'member'"))}
    copies = _get_column_by_id(data.rows("books"), "available_copies")
    loans = _index_by_id(data.rows("issued_books"))
    issued = Counter()
    rejected = Counter()
    returned = Counter()
    for request in _get_requests(data, "issue_book", "update_loan"):
        book_id = request["book_id"]
        status = _lower(request["status"])
        if request["request_type"] == "issue_book":
            if request["person_id"] in member_ids and (copies.get(book_id) or 0) > 0:
                copies[book_id] -= 1
                issued[book_id] += 1
            else:
                rejected[book_id] += 1
        elif (loan := loans.get(request["issue_id"])) and status in LOAN_STATUSES:
            if (_lower(loan["status"]), status) == ("issued", "returned"):
                returned[loan["book_id"]] += 1
                if copies.get(loan["book_id"]) is not None:
                    copies[loan["book_id"]] += 1
            loan["status"] = status
    return (
        (key, issued[key], rejected[key], returned[key], remaining)
        for key, remaining in copies.items()
    )


def school_database(data: Dataset) -> Iterator[tuple]:
    predicate = "kind = 'student' AND length(full_name) <= 100 AND length(email) <= 100"
    students = _deduplicate_by_email(
        data.rows("people", f"{predicate} AND dob IS NOT NULL")
    )
    predicate = "kind = 'course' AND credits IS NOT NULL AND length(entry_name) <= 100"
    courses = _index_by_id(data.rows("lookups", predicate))
    enrollments = {}
    for row in data.rows("enrollments", "coalesce(marks BETWEEN 0 AND 100, true)"):
        if row["student_id"] in students and row["course_id"] in courses:
            enrollment = [
                row["marks"],
                _marks_to_grade(row["marks"]),
                row["enrolled_at"],
            ]
            enrollments.setdefault((row["student_id"], row["course_id"]), enrollment)
    _apply_enrollment_changes(data, enrollments, students, courses)
    for (student_id, course_id), enrollment in enrollments.items():
        names = students[student_id]["full_name"], courses[course_id]["entry_name"]
        yield student_id, course_id, *names, courses[course_id]["credits"], *enrollment


def enrollment_changes(data: Dataset) -> Iterator[tuple]:
    enrollments = {}
    for row in data.rows(
        "enrollments", "student_id IS NOT NULL AND course_id IS NOT NULL"
    ):
        enrollment = [row["marks"], _marks_to_grade(row["marks"])]
        enrollments.setdefault((row["student_id"], row["course_id"]), enrollment)
    students = _index_by_id(data.rows("people", "kind = 'student'"))
    _apply_enrollment_changes(
        data,
        enrollments,
        students,
        _index_by_id(data.rows("lookups", "kind = 'course'")),
    )
    return ((*key, *enrollment[:2]) for key, enrollment in enrollments.items())


def delete_requested(data: Dataset) -> Iterator[tuple]:
    for database in DATABASES.values():
        yield from _iter_deletes(data, database.schema)


def product_json(data: Dataset) -> Iterator[tuple]:
    for product_id, text in _get_column_by_id(
        data.rows("products"), "attributes"
    ).items():
        yield product_id, text is None or json_kind(text) is not None, json_kind(text)


def attribute_sales(data: Dataset) -> Iterator[tuple]:
    lines_by_product = defaultdict(list)
    totals = defaultdict(Counter)
    for line in data.rows("order_items", "quantity IS NOT NULL"):
        lines_by_product[line["product_id"]].append(line)
    for product_id, text in _get_column_by_id(
        data.rows("products"), "attributes"
    ).items():
        is_object = json_kind(text) == "object"
        attributes = (
            json.loads(text, parse_int=str, parse_float=str) if is_object else {}
        )
        for name, value in attributes.items():
            value_text = {str: value, bool: json.dumps(value)}.get(type(value))
            units = sum(line["quantity"] for line in lines_by_product[product_id])
            revenue = sum(
                line["quantity"] * (line["price"] or 0)
                for line in lines_by_product[product_id]
            )
            totals[name, value_text].update(products=1, units=units, revenue=revenue)
    return ((*key, *metrics.values()) for key, metrics in totals.items())


def watched_changes(data: Dataset) -> Iterator[tuple]:
    orders = data.query(f"SELECT customer_id, total_amount FROM {PRICED_ORDERS}")
    customer_by_request = _get_column_by_id(data.rows("requests"), "person_id")
    placed_orders = data.query(
        f"SELECT * FROM ({PLACED_ORDERS}) WHERE outcome = 'placed'"
    )
    existing = defaultdict(list)
    added = defaultdict(list)
    for order in orders:
        existing[order["customer_id"]].append(order["total_amount"] or 0)
    for order in placed_orders:
        added[customer_by_request[order["request_id"]]].append(
            order["total_amount"] or 0
        )
    for customer_id in _index_by_id(data.rows("people", "kind = 'customer'")):
        amounts = existing[customer_id], existing[customer_id] + added[customer_id]
        yield "order_summary", customer_id, *map(len, amounts)
        yield "customer_spend", customer_id, *map(sum, amounts)
    updated_salaries = _get_salaries(data)
    _apply_salary_changes(data, updated_salaries, "raise_salary")
    for employee_id, salary in _get_salaries(data).items():
        yield "employee_details", employee_id, salary, updated_salaries[employee_id]


def malformed_book_requests(data: Dataset) -> Iterator[tuple]:
    for request_id, text in _get_column_by_id(
        _get_requests(data, "add_book"), "payload"
    ).items():
        yield request_id, (
            None if text is None or json_kind(text) else "payload: malformed"
        )


def import_books(data: Dataset) -> Iterator[tuple]:
    last_id = max(_index_by_id(data.rows("books")), default=0)
    for request in _get_requests(data, "add_book"):
        outcome, values = _parse_book_payload(request["payload"])
        if outcome != "inserted":
            yield request["request_id"], outcome, *[None] * 7
            continue
        last_id += 1
        yield request["request_id"], outcome, last_id, *values, request["requested_at"]


def import_students(data: Dataset) -> Iterator[tuple]:
    last_id = max(_index_by_id(data.rows("people")), default=0)
    existing_students = data.rows("people", "kind = 'student' AND email IS NOT NULL")
    existing_emails = {
        _fold_case_and_accents(row["email"]) for row in existing_students
    }
    for request in _get_requests(data, "add_student"):
        outcome, values = _parse_student_payload(request["payload"], existing_emails)
        if outcome != "inserted":
            yield request["request_id"], outcome, *[None] * 4
            continue
        last_id += 1
        existing_emails.add(_fold_case_and_accents(values[1]))
        yield request["request_id"], outcome, last_id, *values


def json_kind(text: str | None) -> str | None:
    try:
        value = json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return {dict: "object", list: "array"}.get(type(value), "scalar")


def csv_fields(text: str | None) -> list[str] | None:
    """Parse a single CSV record, returning None unless it round-trips with the same quoting."""
    try:
        (fields,) = csv.reader(io.StringIO(text, newline=""), strict=True)
    except (csv.Error, ValueError):
        return None
    serialized = ""
    for field in fields:
        is_quoted = text[len(serialized) :].startswith('"') or '"' in field
        serialized += (
            '"{}",'.format(field.replace('"', '""')) if is_quoted else f"{field},"
        )
    return fields if serialized == f"{text}," else None


def _get_salaries(data: Dataset) -> dict:
    return _get_column_by_id(data.rows("people", "kind = 'employee'"), "salary")


def _apply_salary_changes(
    data: Dataset, salaries: dict, *request_types: str
) -> list[tuple]:
    outcomes = []
    for request in _get_requests(data, *request_types):
        employee_id = request["person_id"]
        percent = request["raise_pct"]
        old_salary = salaries.get(employee_id)
        new_salary = None
        if is_set_salary := request["request_type"] == "set_salary":
            new_salary = request["salary"]
        elif old_salary is not None and percent is not None:
            new_salary = (old_salary * (1 + percent / 100)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        if employee_id not in salaries:
            outcome = "unknown_employee"
        elif new_salary is None:
            outcome = "null_salary"
        elif old_salary is not None and new_salary < old_salary:
            outcome = "decrease"
        elif new_salary > MAX_AMOUNT or (is_set_salary and new_salary < -MAX_AMOUNT):
            outcome = "overflow"
        else:
            outcome, salaries[employee_id] = "applied", new_salary
        outcomes.append(
            (
                request["request_id"],
                employee_id,
                outcome,
                old_salary,
                salaries.get(employee_id),
            )
        )
    return outcomes


def _iter_deletes(data: Dataset, schema: Schema) -> Iterator[tuple]:
    live_rows = {
        table.name: _index_by_id(_get_submitted_rows(data, table))
        for table in schema.tables
    }
    children = defaultdict(list)
    for fk in schema.links:
        for child_id, row in live_rows[fk.child].items():
            children[fk.parent, row[fk.column], fk.on_delete].append(
                (fk.child, child_id)
            )

    def cascade_delete(table_name: str, row_id: int) -> int:
        if live_rows[table_name].pop(row_id, None) is None:
            return 0
        return 1 + sum(
            cascade_delete(*child) for child in children[table_name, row_id, CASCADE]
        )

    for request in _get_requests(data, *DELETE_REQUESTS.values()):
        for table in schema.tables:
            if DELETE_REQUESTS.get(table.feed) != request["request_type"]:
                continue
            if (target_id := request[table.feed.key]) not in live_rows[table.name]:
                continue
            if any(
                key in live_rows[name]
                for name, key in children[table.name, target_id, RESTRICT]
            ):
                yield request["request_id"], schema.name, "blocked", 0
            else:
                yield request["request_id"], schema.name, "deleted", cascade_delete(
                    table.name, target_id
                )


def _get_submitted_rows(data: Dataset, table: Table) -> list[dict]:
    derived_queries = {
        "payments": """SELECT row_number() OVER (), order_id
                       FROM (SELECT order_id, unnest(payments) AS it FROM shop_orders)
                       WHERE it IS NOT NULL""",
        "billing": "SELECT appointment_id FROM appointments WHERE lower(status) = 'completed'",
    }
    if not table.feed:
        return (
            data.query(derived_queries[table.name])
            if table.name in derived_queries
            else []
        )
    rows = data.rows(
        table.feed.name, f"kind = '{table.kind}'" if table.kind else "true"
    )
    return [
        {field.name: row.get(field.feed_column) for field in table.fields}
        for row in rows
    ]


def _parse_book_payload(payload: str | None) -> tuple[str, list]:
    if json_kind(payload) != "object":
        return "malformed", []
    parsed = json.loads(payload)
    texts = [parsed.get(name) for name in ("title", "author", "genre")]
    counts = [parsed.get(name, 1) for name in ("available_copies", "total_copies")]
    if any(text is not None and type(text) is not str for text in texts):
        return "bad_type", []
    if any(
        n is not None and (type(n) is not int or not -(2**31) <= n < 2**31)
        for n in counts
    ):
        return "bad_type", []
    if texts[0] is None:
        return "missing_title", []
    if any(
        len(text or "") > max_length for text, max_length in zip(texts, (150, 100, 50))
    ):
        return "too_long", []
    return "inserted", texts + counts


def _parse_student_payload(
    payload: str | None, existing_emails: set[str]
) -> tuple[str, list]:
    fields = csv_fields(payload)
    if fields is None or len(fields) != 3:
        return "malformed", []
    name, email, raw_dob = fields
    if "" in fields:
        return "missing_value", []
    if max(len(name), len(email)) > 100:
        return "too_long", []
    try:
        dob = date(
            *map(
                int, re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)", raw_dob, re.ASCII).groups()
            )
        )
    except (AttributeError, ValueError):
        return "bad_date", []
    return (
        "duplicate_email"
        if _fold_case_and_accents(email) in existing_emails
        else "inserted"
    ), [name, email, dob]


def _apply_enrollment_changes(
    data: Dataset, enrollments: dict, students: dict, courses: dict
) -> None:
    for request in _get_requests(data, "enroll", "correct_marks", "withdraw"):
        student_id, course_id = key = request["person_id"], request["lookup_id"]
        marks, grade = request["marks"], request["grade"]
        if request["request_type"] == "withdraw":
            enrollments.pop(key, None)
        elif not 0 <= (marks or 0) <= 100:
            continue
        elif request["request_type"] == "correct_marks":
            if key in enrollments and len(grade or "") <= 3:
                enrollments[key][:2] = marks, grade
        elif student_id in students and course_id in courses:
            enrollments.setdefault(
                key, [marks, _marks_to_grade(marks), request["requested_at"]]
            )


def _get_requests(data: Dataset, *request_types: str) -> list[dict]:
    return data.rows("requests", f"request_type IN {list(request_types)}")


def _index_by_id(rows: Iterable[dict]) -> dict[int, dict]:
    return {next(iter(row.values())): row for row in rows}


def _get_column_by_id(rows: Iterable[dict], column: str) -> dict:
    return {row_id: row[column] for row_id, row in _index_by_id(rows).items()}


def _deduplicate_by_email(rows: Iterable[dict]) -> dict[int, dict]:
    first_by_email = {}
    for row in rows:
        first_by_email.setdefault(_fold_case_and_accents(row["email"]), row)
    return _index_by_id(first_by_email.values())


def _drop_orphaned_employees(employees: dict[int, dict]) -> dict[int, dict]:
    while True:
        valid_ids = {None, *employees}
        remaining = {
            row_id: row
            for row_id, row in employees.items()
            if row["manager_id"] in valid_ids
        }
        if len(remaining) == len(employees):
            return remaining
        employees = remaining


def _fold_case_and_accents(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(
        char for char in decomposed if not unicodedata.combining(char)
    ).lower()


def _build_length_predicate(column: str, max_length: int) -> str:
    return f"coalesce(length({column}) <= {max_length}, true)"


def _lower(text: str | None) -> str | None:
    return text and text.lower()


def _title_case(text: str | None) -> str | None:
    return text and text.title()


def _multiply_nullable(quantity: int | None, price: Decimal | None) -> Decimal | None:
    return None if quantity is None or price is None else quantity * price


def _sum_amounts(amounts: list) -> Decimal | None:
    non_null = [amount for amount in amounts if amount is not None]
    return sum(non_null) if non_null or not amounts else None


def _marks_to_grade(marks: int | None) -> str:
    return {6: "C", 7: "B", 8: "A", 9: "A+"}.get(min((marks or 0) // 10, 9), "F")
