"""DuckDB reference queries that compute the expected test results from the raw feeds."""

from tallyhouse.clinic.expected_sql import VISITS
from tallyhouse.functions.expected_sql import (
    DISTINCT_ORDER_ITEMS,
    DISTINCT_LOANS,
    exact_mean,
    folded,
    lookup_exists,
    person_exists,
    lookups,
    people,
    requests,
    rounded_ratio,
)
from tallyhouse.library.expected_sql import MEMBER_HISTORY
from tallyhouse.school.expected_sql import GRADED_ENROLLMENTS
from tallyhouse.shop.expected_sql import (
    CUSTOMER_SPEND,
    LINE_AMOUNT,
    ORDER_SUMMARY,
    PRICED_ORDERS,
)

MAILING_LIST = f"""
SELECT person_id AS customer_id, full_name AS recipient, email AS send_to FROM {people("customer")}
"""

SOLD_OUT_PRODUCTS = "SELECT product_id, product_name FROM products WHERE stock = 0"

STOCK_LEVELS = """
SELECT product_id, stock, CASE WHEN stock >= 20 THEN 'ample' WHEN stock > 0 THEN 'low'
                               WHEN stock <= 0 THEN 'none' ELSE 'unknown' END AS stock_level
FROM products
"""

STOCK_COUNT = (
    "SELECT product_id, stock, TIMESTAMP '2026-02-01' AS counted_at FROM products"
)

STOCK_VALUE = """
SELECT category_id, sum(stock * CAST(price AS DECIMAL(24, 2))) AS stock_value
FROM products GROUP BY category_id
"""

STOCK_AFTER_DEMAND = f"""
SELECT product_id, CAST(any_value(stock) - sum(quantity) AS BIGINT) AS stock
FROM {requests("place_order")} JOIN products USING (product_id)
WHERE quantity > 0 GROUP BY product_id
"""

QUOTES = f"""
SELECT request_id, product_id, quantity, price
FROM {requests("place_order")} LEFT JOIN products USING (product_id)
"""

CATALOGUE = f"""
SELECT product_id, product_name, price, entry_name AS category_name
FROM products LEFT JOIN {lookups("category")} ON lookup_id = category_id
"""

UNSOLD_PRODUCTS = """
SELECT product_id, product_name, stock FROM products ANTI JOIN order_items USING (product_id)
"""

INVOICE_LINES = f"""
SELECT order_item_id, customer_id, product_name, entry_name AS category_name, l.price
FROM {DISTINCT_ORDER_ITEMS} l JOIN shop_orders USING (order_id) JOIN products USING (product_id)
LEFT JOIN {lookups("category")} ON lookup_id = category_id
"""

DISCOUNTED_LINES = f"""
SELECT order_item_id, p.price - l.price AS discount
FROM {DISTINCT_ORDER_ITEMS} l JOIN products p USING (product_id) WHERE l.price < p.price
"""

SALES_TOTAL = f"""
SELECT count(*) AS line_count, sum({LINE_AMOUNT}) AS total_amount,
       CAST(sum(quantity) AS BIGINT) AS units
FROM {DISTINCT_ORDER_ITEMS}
"""

REVENUE_BY_STATUS = f"""
SELECT status, count(*) AS orders, sum(total_amount) AS revenue
FROM ({ORDER_SUMMARY}) GROUP BY status
"""

TAKINGS_BY_METHOD = """
SELECT p.payment_method AS payment_method, sum(p.amount) AS takings
FROM (SELECT unnest(payments) AS p FROM shop_orders) WHERE p IS NOT NULL GROUP BY 1
"""

PRODUCT_REVENUE_RANK = f"""
SELECT *, rank() OVER (ORDER BY revenue DESC NULLS LAST) AS revenue_rank
FROM (SELECT product_id, sum({LINE_AMOUNT}) AS revenue FROM {DISTINCT_ORDER_ITEMS} GROUP BY product_id)
"""

LARGEST_ORDERS = f"""
SELECT order_id, customer_id, total_amount FROM {PRICED_ORDERS}
ORDER BY total_amount DESC NULLS LAST, order_id LIMIT 10
"""

REGULAR_CUSTOMERS = """
SELECT customer_id, count(*) AS orders FROM shop_orders
GROUP BY customer_id HAVING count(customer_id) > 10
"""

ORDER_SEQUENCE = """
SELECT order_id, customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY order_id) AS nth_order
FROM shop_orders
"""

CUMULATIVE_SPEND = f"""
SELECT order_id, customer_id, total_amount,
       sum(total_amount) OVER (PARTITION BY customer_id ORDER BY order_id) AS spent
FROM {PRICED_ORDERS}
"""

RUNNING_SALES = f"""
SELECT order_id, total_amount, sum(total_amount) OVER (ORDER BY order_id) AS sold
FROM {PRICED_ORDERS}
"""

SPEND_OF_REQUESTERS = f"""
SELECT DISTINCT person_id AS customer_id, coalesce(total_spend, 0) AS total_spend
FROM {requests("place_order")} LEFT JOIN ({CUSTOMER_SPEND}) s ON s.customer_id = person_id
"""

EMPLOYEES_WITHOUT_MANAGER = f"""
SELECT person_id AS employee_id, full_name AS name FROM {people("employee")}
WHERE manager_id IS NULL
"""

EMPLOYEES_WITHOUT_REPORTS = f"""
SELECT person_id AS employee_id, full_name AS name FROM {people("employee")}
WHERE person_id NOT IN (SELECT manager_id FROM {people("employee")} WHERE manager_id IS NOT NULL)
"""

HIRES_PER_YEAR = f"""
SELECT CAST(year(joined_on) AS INTEGER) AS year, count(*) AS hires
FROM {people("employee")} GROUP BY 1
"""

RAISE_PREVIEW = f"""
SELECT person_id AS employee_id, salary, round(salary * 0.035, 2) AS increase
FROM {people("employee")}
"""

MONTHLY_PAY = f"""
SELECT person_id AS employee_id, {rounded_ratio("salary", "12")} AS monthly_pay
FROM {people("employee")}
"""

CONTACT_SHEET = f"""
SELECT person_id AS employee_id, full_name AS name, ifnull(phone, email) AS contact
FROM {people("employee")}
"""

PROJECT_ROSTERS = f"""
SELECT emp_proj_id, entry_name AS project_name, full_name AS name, project_role AS role
FROM employee_projects JOIN {lookups("project")} ON lookup_id = project_id
JOIN {people("employee")} ON person_id = employee_id
"""

ASSIGNMENT_COUNTS = f"""
SELECT person_id AS employee_id, full_name AS name,
       (SELECT count(*) FROM employee_projects a WHERE a.employee_id = person_id) AS assignments
FROM {people("employee")}
"""

DIARY = (
    "SELECT * FROM appointments ORDER BY appointment_date NULLS FIRST, appointment_id"
)

MISSED_APPOINTMENTS = """
SELECT * FROM appointments
WHERE lower(status) = 'scheduled' AND appointment_date < TIMESTAMP '2026-01-01'
"""

DAILY_APPOINTMENTS = """
SELECT CAST(appointment_date AS DATE) AS day, count(*) AS appointments FROM appointments GROUP BY 1
"""

LAST_VISITS = """
SELECT patient_id, max(appointment_date) AS last_visit FROM appointments
WHERE lower(status) = 'completed' GROUP BY patient_id
"""

CARE_RELATIONSHIPS = "SELECT DISTINCT patient_id, doctor_id FROM appointments"

FOLLOW_UP_DRAFTS = """
SELECT patient_id, doctor_id, appointment_date + INTERVAL 90 DAY AS appointment_date,
       'Scheduled' AS status
FROM appointments a WHERE lower(a.status) = 'completed'
"""

DOCTOR_WORKLOAD = f"""
SELECT doctor_id, full_name, count(*) AS appointments
FROM appointments JOIN {people("doctor")} ON person_id = doctor_id GROUP BY doctor_id, full_name
"""

SUPERVISORS = f"""
SELECT d.person_id AS doctor_id, d.full_name, s.full_name AS supervisor
FROM {people("doctor")} d LEFT JOIN {people("doctor")} s ON s.person_id = d.manager_id
"""

ITEMISED_TREATMENTS = f"""
SELECT pt_id, appointment_id, entry_name AS treatment_name, quantity, cost
FROM patient_treatments JOIN {lookups("treatment")} ON lookup_id = treatment_id
"""

PATIENTS_WITH_HIGH_BILLS = f"""
SELECT patient_id, count(*) AS high_bills, sum(total_amount) AS billed
FROM {VISITS} WHERE total_amount > 500 GROUP BY patient_id
"""

INVOICE_NUMBERS = f"""
SELECT appointment_id, total_amount, row_number() OVER (ORDER BY appointment_id) AS invoice_number
FROM {VISITS} WHERE total_amount > 0
"""

ALL_LOANS = "SELECT DISTINCT * FROM issued_books"

LOAN_LENGTHS = f"""
SELECT issue_id, CAST(due_date - issue_date AS INTEGER) AS days_allowed,
       CAST(return_date - issue_date AS INTEGER) AS days_kept
FROM {DISTINCT_LOANS}
"""

BOOKS_ON_LOAN = """
SELECT book_id, title, CAST(total_copies AS BIGINT) - available_copies AS copies_out
FROM books WHERE available_copies < total_copies
"""

BOOKS_PER_GENRE = "SELECT genre, count(*) AS books FROM books GROUP BY genre"

RETURNS_PER_BOOK = f"""
SELECT book_id, count(*) AS loans, count(return_date) AS returned FROM {DISTINCT_LOANS} GROUP BY book_id
"""

MEMBERSHIP_GROWTH = f"""
SELECT *, CAST(sum(joined) OVER (ORDER BY month NULLS FIRST) AS BIGINT) AS members
FROM (
    SELECT strftime(joined_on, '%Y-%m') AS month, count(*) AS joined
    FROM {people("member")} GROUP BY 1
)
"""

HISTORIES_OF_REQUESTERS = f"""
SELECT * FROM ({MEMBER_HISTORY})
WHERE member_id IN (SELECT person_id FROM {requests("issue_book")})
"""

DUE_DATE_CHECK = f"""
SELECT request_id, on_date AS due_date,
       if(on_date - CAST(requested_at AS DATE) > 21, 'Loan period too long', NULL) AS reason
FROM {requests("issue_book")}
"""

STATUS_CHANGE_PREVIEW = f"""
SELECT issue_id, l.status AS old_status, upper(r.status[1]) || lower(r.status[2:]) AS new_status
FROM {requests("update_loan")} r JOIN {DISTINCT_LOANS} l USING (issue_id)
WHERE r.status IS NULL OR lower(r.status) IN ('issued', 'returned', 'late')
QUALIFY request_id = max(request_id) OVER (PARTITION BY issue_id)
    AND old_status IS DISTINCT FROM new_status
"""

NARROW_PASSES = """
SELECT enrollment_id, student_id, course_id, marks FROM enrollments WHERE marks BETWEEN 40 AND 59
"""

GRADE_DISTRIBUTION = f"""
SELECT grade, lowest_marks, count(enrollment_id) AS enrollments
FROM (VALUES ('A+', 90), ('A', 80), ('B', 70), ('C', 60), ('F', NULL)) s(grade, lowest_marks)
LEFT JOIN ({GRADED_ENROLLMENTS}) USING (grade) GROUP BY ALL
"""

COURSE_AVERAGES = f"""
SELECT course_id, {exact_mean("marks")} AS average_marks FROM enrollments GROUP BY course_id
"""

CLASS_RANKS = """
SELECT enrollment_id, course_id, marks,
       rank() OVER (PARTITION BY course_id ORDER BY marks DESC NULLS LAST) AS class_rank
FROM enrollments
"""

MONTHLY_ENROLLMENTS = """
SELECT strftime(enrolled_at, '%Y-%m') AS month, count(*) AS enrollments FROM enrollments GROUP BY 1
"""

EXPECTED_ROSTERS = f"""
SELECT student_id, course_id, NULL AS request_id FROM enrollments
UNION ALL
SELECT person_id, lookup_id, min(request_id)
FROM {requests("enroll")} ANTI JOIN enrollments ON student_id = person_id AND course_id = lookup_id
WHERE person_id IS NOT NULL AND lookup_id IS NOT NULL GROUP BY person_id, lookup_id
"""

TIMETABLE_CHECK = f"""
SELECT request_id, person_id AS student_id, lookup_id AS course_id,
       CASE WHEN person_id IS NULL THEN 'no_student'
            WHEN NOT bool_and({lookup_exists("r.lookup_id", "course")}) OVER (PARTITION BY person_id)
            THEN 'unknown_course' END AS reason
FROM {requests("enroll")} r
"""

INCOMPLETE_STUDENTS = f"""
SELECT person_id AS student_id,
       CASE WHEN full_name IS NULL THEN 'name: required' WHEN email IS NULL THEN 'email: required'
            WHEN dob IS NULL THEN 'dob: required' END AS reason
FROM {people("student")}
"""

IMPOSSIBLE_MARKS = """
SELECT enrollment_id, marks, if(marks NOT BETWEEN 0 AND 100, 'marks: range', NULL) AS reason
FROM enrollments
"""

OVERSIZED_EMPLOYEES = f"""
SELECT person_id AS employee_id, TRY_CAST(salary AS DECIMAL(10, 2)) AS salary, phone,
       CASE WHEN abs(e.salary) >= 100000000 THEN 'salary: type'
            WHEN length(phone) > 15 THEN 'phone: length' END AS reason
FROM {people("employee")} e
"""

UNLISTED_GENDERS = f"""
SELECT person_id AS patient_id, coalesce(listed, p.gender) AS gender,
       if(p.gender IS NOT NULL AND listed IS NULL, 'gender: unlisted', NULL) AS reason
FROM {people("patient")} p
LEFT JOIN (VALUES ('Male'), ('Female'), ('Other')) g(listed) ON lower(listed) = lower(p.gender)
"""

CLASHING_LOANS = """
SELECT issue_id,
       if(row_number() OVER (PARTITION BY issue_id) > 1, 'issue_id: duplicate', NULL) AS reason
FROM issued_books
"""

DUPLICATE_BOOKS = f"""
SELECT book_id, title, author,
       if(title IS NOT NULL AND author IS NOT NULL
              AND book_id > min(book_id) OVER (PARTITION BY {folded("title")}, {folded("author")}),
          'title, author: duplicate', NULL) AS reason
FROM books
"""

ORDERS_OF_STRANGERS = f"""
SELECT order_id, customer_id,
       if(customer_id IS NULL OR {person_exists("customer_id", "customer")},
          NULL, 'customer_id: unknown') AS reason
FROM shop_orders
"""
