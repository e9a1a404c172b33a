"""Table definitions and constraints for the school database."""

from tallyhouse.schema import CASCADE, NOW, Field, Schema, Table
from tallyhouse.sources import feeds

STUDENTS = Table(
    "students",
    (
        Field("student_id", "bigint", source="person_id"),
        Field("name", "string", source="full_name", required=True, max_length=100),
        Field("email", "string", required=True, max_length=100),
        Field("dob", "date", required=True),
        Field("created_at", "timestamp_ntz", default=NOW),
    ),
    feed=feeds.PEOPLE,
    kind="student",
    unique=("email",),
)

COURSES = Table(
    "courses",
    (
        Field("course_id", "bigint", source="lookup_id"),
        Field(
            "course_name", "string", source="entry_name", required=True, max_length=100
        ),
        Field("credits", "int", required=True),
    ),
    feed=feeds.LOOKUPS,
    kind="course",
)

ENROLLMENTS = Table(
    "enrollments",
    (
        Field("enrollment_id", "bigint"),
        Field(
            "student_id",
            "bigint",
            required=True,
            references="students",
            on_delete=CASCADE,
        ),
        Field(
            "course_id",
            "bigint",
            required=True,
            references="courses",
            on_delete=CASCADE,
        ),
        Field("marks", "int", minimum=0, maximum=100),
        Field("grade", "string", derived=True, max_length=3),
        Field("enrolled_at", "timestamp_ntz", default=NOW),
    ),
    feed=feeds.ENROLLMENTS,
    unique=("student_id", "course_id"),
)

SCHEMA = Schema("school", (STUDENTS, COURSES, ENROLLMENTS))
