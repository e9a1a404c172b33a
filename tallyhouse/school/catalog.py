"""Catalog definitions for the school's SQL view and table function."""

from tallyhouse.functions.money import exact_mean_sql
from tallyhouse.plans.catalog import SqlDefinition

DEFINITIONS = (
    SqlDefinition(
        "school_results",
        """SELECT student_id, course_id, name AS student_name, course_name, credits, marks, grade,
                  enrolled_at
           FROM {db}.enrollments JOIN {db}.courses USING (course_id)
           JOIN {db}.students USING (student_id)""",
    ),
    SqlDefinition(
        "school_student_average",
        f"""SELECT student_id, name, average_marks
            FROM (SELECT student_id, {exact_mean_sql("marks")} AS average_marks
                  FROM {{db}}.enrollments GROUP BY student_id)
            JOIN {{db}}.students USING (student_id)""",
        key="student_id",
    ),
)
