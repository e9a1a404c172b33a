"""The school domain: students, courses, and enrollments with their marks and grades."""
