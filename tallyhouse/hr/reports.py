"""HR views and reports. Names are compared exactly, and null keys form their own group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import MONEY_TYPE, exact_mean, money_sum, zero_if_null
from tallyhouse.operators.hierarchy import find_roots, compute_subtree_totals
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.windows import with_rank, with_descending_running_sum


def employee_details(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Return every employee with their department and manager names, where available."""
    managers = employees.selectExpr("employee_id AS manager_id", "name AS manager_name")
    joined = employees.join(departments, "department_id", "left")
    joined = joined.join(managers, "manager_id", "left")
    return joined.select(
        "employee_id", "name", "salary", "department_name", "manager_name"
    )


def department_summary(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Return headcount, average and highest salary per department name, including empty ones."""
    # Use an inner join plus a union: an outer join cannot broadcast its preserved departments side.
    joined = employees.join(departments, "department_id")
    rows = joined.unionByName(departments, allowMissingColumns=True)
    return rows.groupBy("department_name").agg(
        F.count("employee_id").alias("total_employees"),
        exact_mean("salary").alias("avg_salary"),
        F.max("salary").alias("highest_salary"),
    )


def top_department(
    employees: DataFrame, departments: DataFrame, k: int = 1
) -> DataFrame:
    """Return the top ``k`` departments by rounded average salary, breaking ties by name."""
    averages = department_summary(employees, departments).select(
        "department_name", "avg_salary"
    )
    return averages.orderBy(F.desc("avg_salary"), "department_name").limit(k)


def salary_rank(employees: DataFrame) -> DataFrame:
    """Rank employees by salary within each department. Salaries 100, 100, 50 rank 1, 1, 3."""
    return with_rank(
        _select_payroll_columns(employees), ["department_id"], "salary", "salary_rank"
    )


def cumulative_salary(employees: DataFrame) -> DataFrame:
    """Return the running salary total per department, in descending salary order.

    Tied salaries share a total: 100, 100, 50 give 200, 200, 250.
    """
    rows = with_descending_running_sum(
        _select_payroll_columns(employees),
        ["department_id"],
        "salary",
        "cumulative_salary",
    )
    return rows.withColumn(
        "cumulative_salary", F.col("cumulative_salary").cast(MONEY_TYPE)
    )


def unassigned_employees(employees: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row per unassigned employee and one per assignment with a null ``project_id``."""
    assigned_ids = assignments.select("employee_id").distinct()
    employee_names = employees.select("employee_id", "name")
    null_project_assignments = assignments.filter("project_id IS NULL").select(
        "employee_id"
    )
    return employee_names.join(assigned_ids, "employee_id", "left_anti").union(
        null_project_assignments.join(employee_names, "employee_id")
    )


def ongoing_projects(projects: DataFrame) -> DataFrame:
    return projects.filter("end_date IS NULL").select(
        "project_id", "project_name", "budget"
    )


def employee_projects(assignments: DataFrame, projects: DataFrame) -> DataFrame:
    """Return the role and date of assignments with a non-null employee and a matching project."""
    joined = assignments.filter("employee_id IS NOT NULL").join(projects, "project_id")
    return joined.select(
        "emp_proj_id", "employee_id", "project_name", "role", "assigned_date"
    )


def project_staffing(
    projects: DataFrame, assignments: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return headcount, payroll and the number of staff shared with other ongoing projects.

    The result has one row per ongoing project.
    """
    ongoing = ongoing_projects(projects)
    project_members = assignments.select("project_id", "employee_id").distinct()
    project_members = project_members.join(ongoing.select("project_id"), "project_id")
    project_counts = project_members.groupBy("employee_id").agg(
        F.count("*").alias("projects")
    )
    assigned_employees = employees.select("employee_id", "salary").join(
        project_counts, "employee_id"
    )
    metrics = {
        "headcount": F.count("*"),
        "shared_staff": F.count_if(F.col("projects") > 1),
        "payroll": money_sum("salary"),
    }
    teams = skew_join(project_members, assigned_employees, "employee_id").groupBy(
        "project_id"
    )
    teams = teams.agg(*(metric.alias(name) for name, metric in metrics.items()))
    staffing = ongoing.join(teams, "project_id", "left")
    return staffing.withColumns({name: zero_if_null(name) for name in metrics})


def team_payroll(employees: DataFrame) -> DataFrame:
    """Return each manager's team size and payroll, at any depth and excluding the manager."""
    nodes = employees.selectExpr(
        "employee_id AS node",
        "manager_id AS parent",
        "1L AS heads",
        "nvl(salary, 0) AS pay",
    )
    totals = compute_subtree_totals(nodes, ["heads", "pay"]).withColumnRenamed(
        "node", "employee_id"
    )
    direct_reports = employees.filter("manager_id != employee_id")
    direct_reports = direct_reports.groupBy(
        F.col("manager_id").alias("employee_id")
    ).count()
    managers = employees.join(direct_reports, "employee_id").join(totals, "employee_id")
    return managers.select(
        "employee_id",
        F.col("count").alias("direct_reports"),
        (F.col("heads") - 1).alias("team_size"),
        (F.col("pay") - zero_if_null("salary")).cast(MONEY_TYPE).alias("team_payroll"),
    )


def reporting_chains(people: DataFrame) -> DataFrame:
    """Return each person's top-level manager and depth, or ``endless`` if the chain hits a cycle.

    A manager must have the same ``kind`` as the person reporting to them.
    """
    managers = people.selectExpr(
        "person_id AS manager_id", "kind", "person_id AS parent"
    )
    nodes = people.join(managers, ["manager_id", "kind"], "left")
    roots = find_roots(nodes.selectExpr("person_id AS node", "parent"))
    return people.join(roots, F.col("person_id") == F.col("node")).selectExpr(
        "person_id",
        "kind",
        "top AS top_id",
        "CAST(depth AS int)",
        "top IS NULL AS endless",
    )


def _select_payroll_columns(employees: DataFrame) -> DataFrame:
    return employees.select("employee_id", "department_id", "name", "salary")
