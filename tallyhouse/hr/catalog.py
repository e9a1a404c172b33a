"""Catalog definitions of the HR views and table function."""

from tallyhouse.functions.money import exact_mean_sql
from tallyhouse.plans.catalog import SqlDefinition

DEFINITIONS = (
    SqlDefinition(
        "hr_employee_details",
        """SELECT employee_id, name, salary, department_name, manager_name
           FROM {db}.employees LEFT JOIN {db}.departments USING (department_id)
           LEFT JOIN (SELECT employee_id AS manager_id, name AS manager_name FROM {db}.employees)
           USING (manager_id)""",
    ),
    SqlDefinition(
        "hr_department_summary",
        f"""SELECT department_name, count(employee_id) AS total_employees,
                   {exact_mean_sql("salary")} AS avg_salary, max(salary) AS highest_salary
            FROM (SELECT department_name, employee_id, salary
                  FROM {{db}}.employees JOIN {{db}}.departments USING (department_id)
                  UNION ALL SELECT department_name, NULL, NULL FROM {{db}}.departments)
            GROUP BY department_name""",
    ),
    SqlDefinition(
        "hr_employee_projects",
        """SELECT emp_proj_id, employee_id, project_name, role, assigned_date
           FROM {db}.employee_projects JOIN {db}.projects USING (project_id)""",
        key="employee_id",
    ),
)
