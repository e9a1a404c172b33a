"""DuckDB reference queries that give tests the expected output of school jobs on the raw feeds."""

from tallyhouse.functions.expected_sql import (
    exact_mean,
    lookup_exists,
    person_exists,
    lookups,
    people,
    requests,
    rounded_ratio,
)

_GRADE = """CASE WHEN marks >= 90 THEN 'A+' WHEN marks >= 80 THEN 'A' WHEN marks >= 70 THEN 'B'
                 WHEN marks >= 60 THEN 'C' ELSE 'F' END"""

_JOINED_ENROLLMENTS = f"""enrollments JOIN {people("student")} ON person_id = student_id
                         JOIN {lookups("course")} ON lookup_id = course_id"""

GRADED_ENROLLMENTS = f"SELECT *, {_GRADE} AS grade FROM enrollments"

RESULTS = f"""
SELECT student_id, course_id, full_name AS student_name, entry_name AS course_name, credits, marks,
       {_GRADE} AS grade, enrolled_at
FROM {_JOINED_ENROLLMENTS}
"""

FAILED = f"""
SELECT enrollment_id, full_name AS name, entry_name AS course_name, marks, 'F' AS grade
FROM {_JOINED_ENROLLMENTS} WHERE marks < 40
"""

STUDENT_AVERAGE = f"""
SELECT student_id, full_name AS name, {exact_mean("marks")} AS average_marks
FROM enrollments JOIN {people("student")} ON person_id = student_id GROUP BY student_id, full_name
"""

TOP_STUDENTS = f"""
SELECT student_id, name, average_marks AS avg_marks FROM ({STUDENT_AVERAGE})
ORDER BY avg_marks DESC NULLS LAST, student_id LIMIT 3
"""

COURSE_HEADCOUNT = f"""
SELECT entry_name AS course_name, count(student_id) AS total_students
FROM {lookups("course")} LEFT JOIN enrollments ON course_id = lookup_id GROUP BY entry_name
"""

TRANSCRIPTS = f"""
WITH counted AS (
    SELECT DISTINCT ON (student_id, course_id) student_id, marks, CAST(credits AS BIGINT) AS credits
    FROM {_JOINED_ENROLLMENTS} WHERE marks BETWEEN 0 AND 100 AND credits > 0
    ORDER BY student_id, course_id, enrollment_id
), totals AS (
    SELECT student_id, count(*) AS courses, CAST(sum(credits) AS BIGINT) AS credits_taken,
           CAST(sum(if(marks >= 40, credits, 0)) AS BIGINT) AS credits_passed,
           {rounded_ratio("sum(marks * credits)", "sum(credits)")} AS weighted_average
    FROM counted GROUP BY student_id
)
SELECT *, rank() OVER (ORDER BY weighted_average DESC) AS overall_rank FROM totals
"""

NEW_ENROLLMENTS = f"""
WITH checked AS (
    SELECT *, CASE WHEN NOT {person_exists("r.person_id", "student")} THEN 'unknown_student'
                   WHEN NOT {lookup_exists("r.lookup_id", "course")} THEN 'unknown_course'
                   WHEN marks NOT BETWEEN 0 AND 100 THEN 'bad_marks' END AS fault
    FROM {requests("enroll")} r
), firsts AS (
    SELECT DISTINCT ON (person_id, lookup_id) * FROM checked
    WHERE fault IS NULL AND NOT EXISTS (
        SELECT 1 FROM enrollments WHERE student_id = person_id AND course_id = lookup_id)
    ORDER BY person_id, lookup_id, request_id
), enrolled AS (
    SELECT request_id, {_GRADE} AS earned,
           row_number() OVER (ORDER BY request_id)
               + (SELECT coalesce(max(e.enrollment_id), 0) FROM enrollments e) AS enrollment_id
    FROM firsts
)
SELECT request_id, coalesce(fault, if(earned IS NULL, 'already_enrolled', 'enrolled')) AS outcome,
       enrollment_id, earned AS grade
FROM checked LEFT JOIN enrolled USING (request_id)
"""

CORRECTED_MARKS = f"""
WITH latest AS (
    SELECT DISTINCT ON (person_id, lookup_id) *, count(*) OVER (PARTITION BY person_id, lookup_id) n
    FROM {requests("correct_marks")}
    WHERE coalesce(marks BETWEEN 0 AND 100, true) AND coalesce(length(grade) <= 3, true)
    ORDER BY person_id, lookup_id, request_id DESC
)
SELECT enrollment_id, if(n > 0, c.marks, e.marks) AS marks, if(n > 0, c.grade, e.grade) AS grade,
       coalesce(n, 0) AS corrections
FROM ({GRADED_ENROLLMENTS}) e LEFT JOIN latest c ON person_id = student_id AND lookup_id = course_id
"""

REMAINING_ENROLLMENTS = f"""
SELECT * FROM enrollments WHERE NOT EXISTS (
    SELECT 1 FROM {requests("withdraw")} WHERE person_id = student_id AND lookup_id = course_id)
"""

ENROLLMENT_DIFF = f"""
WITH stored AS (
    SELECT DISTINCT ON (student_id, course_id) * FROM enrollments
    ORDER BY student_id, course_id, enrollment_id
), latest AS (
    SELECT DISTINCT ON (person_id, lookup_id) *, request_type = 'withdraw' AS leaves
    FROM {requests("enroll", "correct_marks", "withdraw")}
    WHERE person_id IS NOT NULL AND lookup_id IS NOT NULL
    ORDER BY person_id, lookup_id, request_id DESC
)
SELECT person_id AS student_id, lookup_id AS course_id,
       CASE WHEN enrollment_id IS NULL THEN if(leaves, NULL, 'insert')
            WHEN leaves THEN 'delete'
            WHEN s.marks IS DISTINCT FROM r.marks THEN 'update' END AS change_type,
       s.marks AS old_marks, if(leaves, NULL, r.marks) AS new_marks
FROM latest r LEFT JOIN stored s ON s.student_id = person_id AND s.course_id = lookup_id
WHERE change_type IS NOT NULL
"""
