"""HR domain: departments, employees, salaries, projects and assignments."""
