"""Schemas and constraints for the four HR tables."""

from decimal import Decimal

from tallyhouse.schema import CASCADE, SET_NULL, Field, Layout, Schema, Table
from tallyhouse.sources import feeds

# The largest salary that fits in decimal(10,2).
SALARY_LIMIT = Decimal("99999999.99")

DEPARTMENTS = Table(
    "departments",
    (
        Field("department_id", "bigint", source="lookup_id"),
        Field(
            "department_name",
            "string",
            source="entry_name",
            required=True,
            max_length=100,
        ),
        Field("location", "string", source="city", max_length=100),
    ),
    feed=feeds.LOOKUPS,
    kind="hr_department",
    unique=("department_name",),
)

EMPLOYEES = Table(
    "employees",
    (
        Field("employee_id", "bigint", source="person_id"),
        Field("name", "string", source="full_name", required=True, max_length=100),
        Field("email", "string", required=True, max_length=100),
        Field("phone", "string", max_length=15),
        Field("dob", "date"),
        Field("hire_date", "date", source="joined_on"),
        Field(
            "salary", "decimal(12,2)", required=True, minimum=0, maximum=SALARY_LIMIT
        ),
        Field("department_id", "bigint", references="departments", on_delete=SET_NULL),
        Field("manager_id", "bigint", references="employees", on_delete=SET_NULL),
    ),
    feed=feeds.PEOPLE,
    kind="employee",
    unique=("email",),
    layout=Layout(order_by=("department_id",), bloom_filter="email"),
)

PROJECTS = Table(
    "projects",
    (
        Field("project_id", "bigint", source="lookup_id"),
        Field(
            "project_name", "string", source="entry_name", required=True, max_length=150
        ),
        Field("start_date", "date"),
        Field("end_date", "date"),
        Field("budget", "decimal(12,2)"),
    ),
    feed=feeds.LOOKUPS,
    kind="project",
    layout=Layout(order_by=("project_name",)),
)

EMPLOYEE_PROJECTS = Table(
    "employee_projects",
    (
        Field("emp_proj_id", "bigint"),
        Field("employee_id", "bigint", references="employees", on_delete=CASCADE),
        Field("project_id", "bigint", references="projects", on_delete=CASCADE),
        Field("role", "string", source="project_role", max_length=100),
        Field("assigned_date", "date"),
    ),
    feed=feeds.EMPLOYEE_PROJECTS,
    unique=("employee_id", "project_id"),
)

SCHEMA = Schema("hr", (DEPARTMENTS, EMPLOYEES, PROJECTS, EMPLOYEE_PROJECTS))
