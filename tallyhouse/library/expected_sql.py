"""DuckDB reference queries used in tests for the expected output of library jobs on raw feeds."""

from tallyhouse.functions.expected_sql import (
    DISTINCT_LOANS,
    person_exists,
    people,
    requests,
)

_LOAN_DETAILS_JOIN = f"{DISTINCT_LOANS} JOIN books USING (book_id) JOIN {people('member')} ON person_id = member_id"

ACTIVE_LOANS = f"""
SELECT issue_id, full_name AS member_name, title, issue_date, due_date, 'Issued' AS status
FROM {_LOAN_DETAILS_JOIN} WHERE lower(status) = 'issued'
"""

LATE_RETURNS = f"""
SELECT issue_id, full_name AS member_name, title, due_date, return_date,
       CAST(return_date - due_date AS INTEGER) AS days_late
FROM {_LOAN_DETAILS_JOIN} WHERE lower(status) = 'returned' AND return_date > due_date
"""

MEMBER_HISTORY = f"""
SELECT issue_id, member_id, title, issue_date, return_date, status
FROM {DISTINCT_LOANS} JOIN books USING (book_id) WHERE member_id IS NOT NULL
"""

MEMBER_RANK = f"""
SELECT *, rank() OVER (ORDER BY total_books DESC) AS borrow_rank
FROM (SELECT member_id, count(*) AS total_books FROM {DISTINCT_LOANS} GROUP BY member_id)
"""

LATEST_LOAN = """
SELECT DISTINCT ON (member_id) *, 1 AS rn FROM issued_books
ORDER BY member_id, issue_date DESC NULLS LAST, issue_id DESC
"""

MOST_BORROWED = f"""
SELECT title, count(*) AS times_issued FROM {DISTINCT_LOANS} JOIN books USING (book_id)
GROUP BY title ORDER BY times_issued DESC
"""

REPEAT_BORROWERS = f"""
SELECT member_id, full_name AS name, count(*) AS books_issued
FROM {DISTINCT_LOANS} JOIN {people("member")} ON person_id = member_id
GROUP BY ALL HAVING books_issued > 1
"""

OUT_OF_STOCK = (
    "SELECT book_id, title, available_copies FROM books WHERE available_copies = 0"
)

OVERDUE_MEMBERS = f"""
SELECT DISTINCT ON (member_id) member_id, full_name AS name,
       count(*) OVER (PARTITION BY member_id) AS overdue_loans, title AS oldest_title,
       CAST(DATE '2026-01-01' - due_date AS INTEGER) AS days_overdue
FROM {_LOAN_DETAILS_JOIN}
WHERE lower(status) IN ('issued', 'late') AND return_date IS NULL AND due_date < DATE '2026-01-01'
ORDER BY member_id, due_date, issue_id
"""

COPIES_AFTER_LOANS = f"""
SELECT book_id, any_value(available_copies) - count(issue_id) AS available_copies
FROM books LEFT JOIN {DISTINCT_LOANS} USING (book_id) GROUP BY book_id
"""

ISSUED_BOOKS = f"""
WITH asked AS (
    SELECT *, r.person_id IS NULL OR {person_exists("r.person_id", "member")} AS allowed
    FROM {requests("issue_book")} r LEFT JOIN books USING (book_id)
), met AS (
    SELECT *, available_copies - count(*) FILTER (allowed) OVER (
        PARTITION BY book_id ORDER BY request_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS on_shelf
    FROM asked
), judged AS (
    SELECT *, CASE WHEN on_shelf IS NULL OR on_shelf <= 0 THEN 'not_available'
                   WHEN NOT allowed THEN 'unknown_member' ELSE 'issued' END AS outcome
    FROM met
), issued AS (
    SELECT request_id,
           row_number() OVER (ORDER BY request_id)
               + (SELECT coalesce(max(l.issue_id), 0) FROM issued_books l) AS issue_id,
           on_date AS due_date, CAST(on_shelf - 1 AS INTEGER) AS copies_after
    FROM judged WHERE outcome = 'issued'
)
SELECT * FROM (SELECT request_id, outcome FROM judged) LEFT JOIN issued USING (request_id)
"""

RESTOCKED_BOOKS = f"""
WITH changes AS (
    SELECT l.book_id, lower(r.status) AS new_status,
           lower(if(row_number() OVER history = 1, l.status, lag(r.status) OVER history)) old_status
    FROM {requests("update_loan")} r JOIN {DISTINCT_LOANS} l USING (issue_id)
    WHERE r.status IS NULL OR lower(r.status) IN ('issued', 'returned', 'late')
    WINDOW history AS (PARTITION BY issue_id ORDER BY request_id)
)
SELECT book_id,
       count(*) FILTER (old_status = 'issued' AND new_status = 'returned') AS copies_returned,
       any_value(b.available_copies) + copies_returned AS available_copies
FROM books b LEFT JOIN changes USING (book_id) GROUP BY book_id
"""

LOANS_MARKED_LATE = f"""
SELECT * REPLACE ('Late' AS status) FROM {DISTINCT_LOANS} l
WHERE lower(l.status) = 'issued' AND due_date < DATE '2026-01-01'
"""

PEAK_LOANS = f"""
WITH days AS (
    SELECT book_id, CAST(day AS DATE) AS day, count(*) AS held
    FROM (SELECT book_id,
                 unnest(range(issue_date, least(return_date, DATE '2026-01-01'), INTERVAL 1 DAY))
                     AS day
          FROM {DISTINCT_LOANS} WHERE return_date IS NOT NULL OR lower(status) IS DISTINCT FROM 'returned')
    GROUP BY ALL)
SELECT book_id, coalesce(max(held), 0) AS peak_loans,
       first(day ORDER BY held DESC, day) AS peak_day,
       CAST(coalesce(sum(held), 0) AS BIGINT) AS loan_days,
       if(total_copies IS NULL, NULL, count(*) FILTER (held >= total_copies)) AS days_all_out
FROM books LEFT JOIN days USING (book_id) GROUP BY book_id, total_copies
"""
