"""DuckDB reference queries that give tests the expected output of the HR jobs on the raw feeds."""

from tallyhouse.functions.expected_sql import exact_mean, lookups, people, requests

_EMPLOYEES = people("employee")
_SALARY_WINDOW = "(PARTITION BY department_id ORDER BY salary DESC NULLS LAST)"
_PAYROLL_COLUMNS = "person_id AS employee_id, department_id, full_name AS name, salary"

EMPLOYEE_DETAILS = f"""
SELECT person_id AS employee_id, full_name AS name, salary,
       (SELECT entry_name FROM {lookups("hr_department")}
        WHERE lookup_id = e.department_id) AS department_name,
       (SELECT boss.full_name FROM {_EMPLOYEES} boss
        WHERE boss.person_id = e.manager_id) AS manager_name
FROM {_EMPLOYEES} e
"""

DEPARTMENT_SUMMARY = f"""
SELECT entry_name AS department_name, count(person_id) AS total_employees,
       {exact_mean("salary")} AS avg_salary, max(salary) AS highest_salary
FROM {lookups("hr_department")} LEFT JOIN {_EMPLOYEES} ON department_id = lookup_id
GROUP BY entry_name
"""

TOP_DEPARTMENT = f"""
SELECT department_name, avg_salary FROM ({DEPARTMENT_SUMMARY})
ORDER BY avg_salary DESC NULLS LAST, department_name NULLS FIRST LIMIT 1
"""

SALARY_RANK = f"SELECT {_PAYROLL_COLUMNS}, rank() OVER {_SALARY_WINDOW} AS salary_rank FROM {_EMPLOYEES}"

CUMULATIVE_SALARY = f"""
SELECT {_PAYROLL_COLUMNS}, sum(salary) OVER {_SALARY_WINDOW} AS cumulative_salary FROM {_EMPLOYEES}
"""

UNASSIGNED_EMPLOYEES = f"""
SELECT person_id AS employee_id, full_name AS name
FROM {_EMPLOYEES} LEFT JOIN employee_projects a ON a.employee_id = person_id
WHERE project_id IS NULL
"""

ONGOING_PROJECTS = f"""
SELECT lookup_id AS project_id, entry_name AS project_name, budget
FROM {lookups("project")} WHERE end_date IS NULL
"""

EMPLOYEE_PROJECTS = f"""
SELECT emp_proj_id, employee_id, entry_name AS project_name, project_role AS role, assigned_date
FROM employee_projects JOIN {lookups("project")} ON lookup_id = project_id
WHERE employee_id IS NOT NULL
"""

PROJECT_STAFFING = f"""
WITH ongoing AS ({ONGOING_PROJECTS}), staff AS (
    SELECT *, count(*) OVER (PARTITION BY person_id) AS projects
    FROM (
        SELECT DISTINCT project_id, person_id, salary
        FROM employee_projects JOIN ongoing USING (project_id)
        JOIN {_EMPLOYEES} ON person_id = employee_id
    )
)
SELECT project_id, project_name, budget, count(person_id) AS headcount,
       count(*) FILTER (projects > 1) AS shared_staff, coalesce(sum(salary), 0) AS payroll
FROM ongoing LEFT JOIN staff USING (project_id) GROUP BY ALL
"""

TEAM_PAYROLL = f"""
WITH RECURSIVE team(head, member) AS (
    SELECT person_id, person_id FROM {_EMPLOYEES}
    UNION
    SELECT head, person_id FROM team JOIN {_EMPLOYEES} ON manager_id = member
)
SELECT head AS employee_id, count(*) FILTER (manager_id = head) AS direct_reports,
       count(*) AS team_size, coalesce(sum(salary), 0) AS team_payroll
FROM team JOIN people ON person_id = member WHERE member != head GROUP BY head
"""

REPORTING_CHAINS = """
WITH RECURSIVE staff AS (SELECT * FROM people WHERE kind IN ('employee', 'doctor')),
below(person_id, kind, top_id, depth) AS (
    SELECT person_id, kind, person_id, 0 FROM staff s
    WHERE NOT EXISTS (SELECT 1 FROM staff m WHERE m.person_id = s.manager_id AND m.kind = s.kind)
    UNION ALL
    SELECT s.person_id, s.kind, top_id, depth + 1
    FROM below b JOIN staff s ON s.manager_id = b.person_id AND s.kind = b.kind
)
SELECT person_id, kind, top_id, depth, top_id IS NULL AS endless
FROM staff LEFT JOIN below USING (person_id, kind)
"""

NEGATIVE_SALARIES = f"""
SELECT person_id AS employee_id, salary, if(salary < 0, 'Salary cannot be negative', NULL) AS reason
FROM {_EMPLOYEES}
"""

SALARY_UPDATES = f"""
WITH met AS (
    SELECT request_id, r.person_id AS employee_id, r.salary AS asked, e.person_id IS NULL stranger,
           greatest(e.salary, max(r.salary) FILTER (abs(r.salary) <= 99999999.99) OVER (
               PARTITION BY e.person_id ORDER BY request_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS held
    FROM {requests("set_salary")} r LEFT JOIN {_EMPLOYEES} e ON e.person_id = r.person_id
)
SELECT request_id, employee_id,
       CASE WHEN stranger THEN 'unknown_employee' WHEN asked IS NULL THEN 'null_salary'
            WHEN asked < held THEN 'decrease' WHEN abs(asked) > 99999999.99 THEN 'overflow'
            ELSE 'applied' END AS outcome,
       if(stranger, NULL, held) AS salary_before,
       if(outcome = 'applied', asked, salary_before) AS salary_after
FROM met
"""
