"""Small synthetic feeds covering the edge cases that the data contracts allow.

All test data is synthetic, including the names, emails and corrupted payloads. One hot key receives
a third of the references, ids can be negative or exceed 53 bits, numbers reach the limits of their
types, and every nullable column contains some nulls.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"

JSON_TEXTS = [
    *(
        "{}",
        "[]",
        "17",
        "null",
        '"text"',
        "-0.5e+3",
        ' {"a": [1, {"b": null}]}\n',
        '{"a":1,"a":2}',
    ),
    *(
        "",
        " ",
        '{"a": 1',
        "{'a': 1}",
        "{a: 1}",
        "NaN",
        "[1,]",
        '{"a": 1} x',
        "01",
        "1 2",
        '"a\nb"',
    ),
    *(
        '"\\x"',
        '"\\u00e9\\""',
        "[1}",
        '{"a" 1}',
        "{1: 2}",
        "\x01",
        "tru",
        "[" * 40 + "]" * 40,
    ),
    *(
        '{"a": "5", "b": true}',
        '{"\\u0061": 5, "A": 5.0, "": ""}',
        '{"a": "\\"", "b": {"a": 5}}',
    ),
]

BOOK_PAYLOADS = [
    '{"title": "T", "title": null}',
    '{"title": 7, "title": "Last counts", "Title": 3}',
    '{"title": "T", "available_copies": 2147483648}',
    '{"title": "T", "available_copies": -2147483648, "total_copies": null}',
    '{"title": "T", "total_copies": 1.0}',
    '{"title": "T", "total_copies": 1e2}',
    '{"title": "T", "total_copies": "3"}',
    '{"title": "T", "total_copies": true}',
    '{"title": "T", "author": {"k": 1, "k": 2}}',
    '{"title": "T", "shelf": {"k": 1, "k": [2]}}',
    '\n{"\\u0074itle": "Line\\nbreak \\ud83d\\ude00",\r\n "genre": ""} ',
    '[{"title": "T"}]',
    '{"title": {"a": 1, "a": 2}, "title": "Last counts"}',
    '{"title": "Deep", "other": %s}' % ("[" * 1200 + "]" * 1200),
    '{"title": "Long", "other": %s, "total_copies": -0}' % ("9" * 1200),
    '{"title": "T", "total_copies": %s}' % ("9" * 1200),
    '{"other": {"title": "Inner"}, "": "]}", "title": "{["}',
]

STUDENT_PAYLOADS = [
    '"Doe, ""J""",quoted@example.org,2001-02-28',
    '"Two\r\nlines",lines@example.org,"2000-02-29"',
    " padded , padded@example.org,1500-01-01",
    '"",empty@example.org,2001-01-01',
    '"""",quote@example.org,2001-01-01',
    'stray"quote,stray@example.org,2001-01-01',
    '"open,open@example.org,2001-01-01',
    '"closed"x,closed@example.org,2001-01-01',
    "a,leap@example.org,2001-02-29",
    "a,short@example.org,2001-2-3",
    "a,zero@example.org,0000-01-01",
    "a,space@example.org,2001-01-01 ",
    "a,b,2001-01-01,",
    "a,b",
    ",,",
    "",
]


def generate_edge_case_feeds(seed: int, scale: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all twelve feeds, deterministically for a given seed."""
    return _EdgeCaseGenerator(seed, scale).feeds()


class _EdgeCaseGenerator(random.Random):
    def __init__(self, seed: int, scale: int):
        super().__init__(seed)
        self.scale = scale
        self.ids: dict[str, list[int]] = {}

    def feeds(self) -> dict[str, list[dict]]:
        person_kinds = (
            "customer",
            "patient",
            "member",
            "student",
            "employee",
            "doctor",
            "Customer",
        )
        lookup_kinds = (
            "category",
            "hr_department",
            "clinic_department",
            "project",
            "treatment",
            "course",
        )
        return {
            "lookups": self.table(
                "lookup_id", self.lookup, dict.fromkeys((*lookup_kinds, "room"), 14)
            ),
            "people": self.table(
                "person_id", self.person, dict.fromkeys(person_kinds, 45)
            ),
            "products": self.table("product_id", self.product, {"product": 40}),
            "shop_orders": self.table("order_id", self.order, {"order": 160}),
            "order_items": self.resend(
                self.table("order_item_id", self.line, {"line": 500})
            ),
            "employee_projects": self.table(
                "emp_proj_id", self.assignment, {"assignment": 90}
            ),
            "appointments": self.table(
                "appointment_id", self.appointment, {"appointment": 140}
            ),
            "patient_treatments": self.table(
                "pt_id", self.treatment_given, {"given": 220}
            ),
            "books": self.table("book_id", self.book, {"book": 35}),
            "issued_books": self.resend(
                self.table("issue_id", self.loan, {"loan": 160})
            ),
            "enrollments": self.table(
                "enrollment_id", self.enrollment, {"enrollment": 260}
            ),
            "requests": self.resend(
                self.table("request_id", self.request, _REQUEST_COUNTS)
            ),
        }

    def table(self, key_col: str, row_factory, counts: dict[str, int]) -> list[dict]:
        total = sum(counts.values()) * self.scale
        small_ids = self.sample(range(-9, 3 * total), total)
        ids = [n + self.choice((0, 0, 2**33, 2**60)) for n in small_ids]
        for kind, count in counts.items():
            self.ids[kind] = [ids.pop() for _ in range(count * self.scale)]
        rows = [
            {key_col: row_id, **row_factory(kind)}
            for kind in counts
            for row_id in self.ids[kind]
        ]
        self.shuffle(rows)
        return rows

    def resend(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 20
        self.shuffle(rows)
        return rows

    def mostly(self, typical, *edge_cases, share: float = 0.06):
        return self.choice((None, *edge_cases)) if self.random() < share else typical

    def refer(self, kind: str, hot_share: float = 0.35) -> int | None:
        valid_id = (
            self.ids[kind][0]
            if self.random() < hot_share
            else self.choice(self.ids[kind])
        )
        any_kind_id = self.choice(self.choice(list(self.ids.values())))
        return self.mostly(valid_id, 999_999_999, any_kind_id)

    def text(self, max_length: int) -> str | None:
        typical = self.choice(
            (
                "Ana",
                "ana",
                "Ána",
                f"A{COMBINING_ACUTE}na",
                "Ana ",
                "Bo",
                "Ψ",
                "～",
                "😀",
                "",
            )
        )
        return self.mostly(
            typical + self.choice(("", "1", "2")),
            "😀" * max_length,
            "x" * (max_length + 1),
        )

    def email(self) -> str | None:
        name = self.choice(
            ("zoe", "ZOE", "zoë", f"Zoe{COMBINING_ACUTE}", "zoe ", "z.oe")
        )
        return self.mostly(
            f"{name}{self.randrange(70 * self.scale)}@example.org", "", "x" * 120
        )

    def listed(self, *choices: str) -> str | None:
        value = self.choice(choices)
        case_variant = self.choice((value, value, value.lower(), value.upper()))
        return self.mostly(
            case_variant, "", f" {value}", f"{value}é", "a/b=%" * 80, share=0.15
        )

    def money(self, typical_max: int, precision: int) -> Decimal | None:
        type_max = Decimal(10**precision - 1) / 100
        typical = self.choice(
            (
                Decimal(self.randrange(1, typical_max * 100)) / 100,
                Decimal(typical_max // 2),
            )
        )
        return self.mostly(
            typical,
            Decimal(0),
            -typical,
            type_max,
            -type_max,
            Decimal("0.07"),
            share=0.1,
        )

    def number(self, low: int, high: int) -> int | None:
        return self.mostly(
            self.randint(low, high), 0, -2, high + 1, INT_MAX, INT_MIN, share=0.1
        )

    def day(self) -> date | None:
        typical = date(2025, 3, 1) + timedelta(days=9 * self.randrange(40))
        return self.mostly(typical, date(1500, 1, 1))

    def time(self) -> datetime | None:
        typical = datetime(2025, 3, 1) + timedelta(
            microseconds=self.randrange(2 * 10**13)
        )
        return self.mostly(
            typical, datetime(2025, 3, 9, 2, 30), datetime(2025, 6, 30, 23, 59, 59)
        )

    def lookup(self, kind: str) -> dict:
        return {
            "kind": kind,
            "entry_name": self.text(self.choice((100, 150))),
            "parent_id": self.mostly(self.refer("category"), share=0.15),
            "city": self.text(100),
            "start_date": self.day(),
            "end_date": self.mostly(self.day(), share=0.6),
            "budget": self.money(9000, 12),
            "cost": self.money(400, 10),
            "credits": self.number(1, 5),
        }

    def person(self, kind: str) -> dict:
        department_kind = "clinic_department" if kind == "doctor" else "hr_department"
        return {
            "kind": kind,
            "full_name": self.text(self.choice((100, 150))),
            "email": self.email(),
            "phone": self.text(15),
            "address": self.mostly("1 Main\nStreet"),
            "gender": self.listed("Male", "Female", "Other"),
            "dob": self.day(),
            "joined_on": self.day(),
            "salary": self.money(self.choice((90_000, 99_000_000)), 12),
            "department_id": self.refer(department_kind),
            "manager_id": self.mostly(self.refer(kind, hot_share=0.15), share=0.35),
            "specialization": self.text(100),
            "created_at": self.time(),
        }

    def product(self, _kind: str) -> dict:
        return {
            "product_name": self.text(150),
            "price": self.money(500, 10),
            "stock": self.number(0, self.choice((12, 90))),
            "category_id": self.refer("category"),
            "attributes": self.mostly('{"size": "L"}', *JSON_TEXTS, share=0.2),
            "created_at": self.time(),
        }

    def order(self, _kind: str) -> dict:
        payments = [
            self.mostly(
                {
                    "payment_date": self.time(),
                    "amount": self.money(500, 12),
                    "payment_method": self.listed("Card", "UPI", "NetBanking", "Cash"),
                }
            )
            for _ in range(self.randrange(3))
        ]
        return {
            "customer_id": self.refer("customer"),
            "order_date": self.time(),
            "status": self.listed("Pending", "Shipped", "Delivered", "Cancelled"),
            "payments": self.mostly(payments, payments * 2),
        }

    def line(self, _kind: str) -> dict:
        return {
            "order_id": self.refer("order"),
            "product_id": self.refer("product"),
            "quantity": self.number(1, self.choice((2, 2, 30))),
            "price": self.mostly(self.money(500, 10)),
        }

    def assignment(self, _kind: str) -> dict:
        return {
            "employee_id": self.refer("employee"),
            "project_id": self.mostly(self.refer("project")),
            "project_role": self.text(100),
            "assigned_date": self.day(),
        }

    def appointment(self, _kind: str) -> dict:
        return {
            "patient_id": self.refer("patient"),
            "doctor_id": self.refer("doctor"),
            "appointment_date": self.time(),
            "status": self.listed("Scheduled", "Completed", "Completed", "Cancelled"),
        }

    def treatment_given(self, _kind: str) -> dict:
        return {
            "appointment_id": self.refer("appointment"),
            "treatment_id": self.refer("treatment"),
            "quantity": self.mostly(self.number(1, 3)),
        }

    def book(self, _kind: str) -> dict:
        return {
            "title": self.text(150),
            "author": self.text(100),
            "genre": self.text(50),
            "available_copies": self.number(0, self.choice((4, 70))),
            "total_copies": self.number(1, 9),
            "created_at": self.time(),
        }

    def loan(self, _kind: str) -> dict:
        return {
            "member_id": self.refer("member"),
            "book_id": self.refer("book"),
            "issue_date": self.day(),
            "return_date": self.mostly(self.day(), share=0.4),
            "due_date": self.day(),
            "status": self.listed("Issued", "Issued", "Returned", "Late"),
        }

    def enrollment(self, _kind: str) -> dict:
        return {
            "student_id": self.refer("student"),
            "course_id": self.refer("course"),
            "marks": self.mostly(self.number(20, 100)),
            "enrolled_at": self.time(),
        }

    def request(self, request_type: str) -> dict:
        """Generate a request with every field, including those unused by its request type."""
        person_kind, lookup_kind = _REQUEST_TARGETS.get(
            request_type, ("student", "course")
        )
        if request_type.startswith("delete"):
            person_kind = self.choice(
                ("customer", "patient", "member", "student", "employee", "doctor")
            )
            lookup_kind = self.choice(list(self.ids)[:7])
        loan_statuses = ("Issued", "Returned", "Late")
        visit_statuses = ("Completed", "Cancelled")
        return {
            "requested_at": self.time() or datetime(2026, 1, 1),
            "request_type": request_type,
            "person_id": self.refer(person_kind),
            "product_id": self.refer("product"),
            "book_id": self.refer("book"),
            "issue_id": self.refer("loan"),
            "appointment_id": self.refer("appointment"),
            "lookup_id": self.refer(lookup_kind),
            "quantity": self.number(1, self.choice((2, 30))),
            "raise_pct": self.money(self.choice((2, 90)), 5),
            "salary": self.money(self.choice((90_000, 101_000_000)), 12),
            "marks": self.mostly(self.number(20, 100)),
            "grade": self.mostly(
                self.choice(("A", "b", "😀😀😀", "")), "pass", share=0.2
            ),
            "status": self.listed(
                *(loan_statuses if "loan" in request_type else visit_statuses)
            ),
            "on_date": self.day(),
            "payload": (
                self.book_payload()
                if "book" in request_type
                else self.student_payload()
            ),
        }

    def book_payload(self) -> str | None:
        fields = {
            name: value for name, value in self.book("").items() if self.random() < 0.85
        }
        return self.mostly(
            json.dumps(fields, default=str), *BOOK_PAYLOADS, *JSON_TEXTS, share=0.5
        )

    def student_payload(self) -> str | None:
        fields = (self.text(100), self.email(), self.day())
        csv_line = ",".join("" if value is None else str(value) for value in fields)
        return self.mostly(csv_line, *STUDENT_PAYLOADS, share=0.4)


_REQUEST_COUNTS = {
    **dict.fromkeys(("place_order", "raise_salary", "issue_book", "update_loan"), 220),
    **dict.fromkeys(
        ("set_salary", "update_appointment", "add_treatment", "enroll"), 160
    ),
    **dict.fromkeys(("correct_marks", "withdraw", "add_book", "add_student"), 120),
    **dict.fromkeys(("delete_person", "delete_lookup"), 30),
    **dict.fromkeys(("delete_product", "delete_book"), 8),
}

_REQUEST_TARGETS = {
    "place_order": ("customer", "category"),
    "raise_salary": ("employee", "project"),
    "set_salary": ("employee", "project"),
    "add_treatment": ("patient", "treatment"),
    "issue_book": ("member", "category"),
}
