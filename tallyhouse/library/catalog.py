"""SQL catalog definitions for the library's views and table function."""

from tallyhouse.plans.catalog import SqlDefinition

_LOAN_DETAILS_JOIN = "{db}.issued_books JOIN {db}.members USING (member_id) JOIN {db}.books USING (book_id)"

DEFINITIONS = (
    SqlDefinition(
        "library_active_loans",
        f"""SELECT issue_id, name AS member_name, title, issue_date, due_date, 'Issued' AS status
            FROM {_LOAN_DETAILS_JOIN} WHERE lower(status) = 'issued'""",
    ),
    SqlDefinition(
        "library_late_returns",
        f"""SELECT issue_id, name AS member_name, title, due_date, return_date,
                   datediff(return_date, due_date) AS days_late
            FROM {_LOAN_DETAILS_JOIN} WHERE lower(status) = 'returned' AND return_date > due_date""",
    ),
    SqlDefinition(
        "library_member_history",
        """SELECT issue_id, member_id, title, issue_date, return_date, status
           FROM {db}.issued_books JOIN {db}.books USING (book_id)""",
        key="member_id",
    ),
)
