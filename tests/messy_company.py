"""Generate a small synthetic HR dataset with a deliberately exaggerated rate of corrupt records."""

import random
from datetime import date, datetime, timedelta

from tests.builders import COLUMNS, delivered_file

_DEPARTMENTS = ["Sales", "Sales", "Sales", "Care", "Care", "Café", "care", "Tiny"]
_STAGES = ["Applied", "Phone Screen", "Onsite", "Offer", "Hired"]
_CATEGORIES = [
    "Manager Effectiveness",
    "Growth",
    "Recognition",
    "Workload",
    "Belonging",
]
_QUARTERS = [
    "2023-Q3",
    "2023-Q4",
    "2024-Q1",
    "2024-Q2",
    "2024-Q4",
    "2025-Q4",
    "2026-Q3",
]
_REASONS = ["Voluntary - Pay", "Voluntary", "voluntary", "Involuntary - Layoff", None]
# Use few load timestamps so ties are common. Two straddle the end of a quarter's grace day.
_LOAD_TIMES = [
    datetime(2021, 6, 1),
    datetime(2023, 4, 1, 23, 59, 59, 999999),
    datetime(2023, 4, 2),
    datetime(2025, 6, 14, 2, 30),
    datetime(2026, 1, 2),
]

_BAD_DATES = [
    *[
        "TBD",
        "2023-02-30",
        "2023-7-4",
        "2024",
        "2024-03-15 x",
        "2024-03-15\n",
        "+2024-03-15",
    ],
    *[
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "1900-01-01",
        "2099-12-31",
        "9999-12-31",
    ],
    *[
        "2021-12-31",
        "2022-01-01",
        "2025-12-31",
        "2026-01-01",
        "2026-12-31",
        "2027-01-01",
    ],
]
_BAD_VALUES = {
    "score": [
        "0",
        "-0",
        "+5",
        "3.5",
        "1e1",
        "11",
        "-1",
        "４",
        "3\t",
        "9" * 30,
        "0" * 30 + "2",
    ],
    "survey_quarter": [
        "2023Q4",
        "2024",
        "2024-Q5",
        "Q3-2024",
        "2021-Q4",
        "2024, quarter 1",
        "4",
    ],
    "status": ["OPEN", "fIlLeD", "ﬁlled", "fılled", "On Hold", "Open\n"],
}
_EDGE_CASE_TEXTS = [
    "\U0001f600",
    "\uffee",
    'say "hi", then',
    "back\\",
    "x" * 151,
    "#note",
    "null",
]
_EDGE_CASE_LINES = [
    "",
    " ",
    "Total: 3 rows",
    ",,,,,",
    '"","","","","",""',
    'S900,E1,"Sa"les",2024-Q1,Growth,3',
    'S901,E1,Sa"les,2024-Q1,Growth,3',
    'S902,E1,"Sales" ,2024-Q1,Growth,3',
    'S903,E1,Sales,2024-Q1,Growth,"cut o',
    "S904,E1,Sales,2024-Q1,Growth,3\r",
    'S905,E1,"Sa\nles",2024-Q1,Growth,3',
    "S906,E1,Sales,2024-Q1,Growth,3,",
    '\ufeffS907,E1,"""",2024-Q1,"a\\",3',
    '#S908,E1,"a"",""b",2024-Q1,\u2028,\x00',
    "S909,E1,Sales,2024-Q1," + '"' + 'long ""text"", ' * 3000 + '",3',
]


class _CompanyGenerator:
    def __init__(self, seed, num_employees):
        self.random = random.Random(seed)
        self.people = [f"E{i}" for i in range(num_employees)]

    def pick(self, values):
        return self.random.choice(values)

    def day(self, start_year=2021, end_year=2026):
        month_start = date(
            self.random.randint(start_year, end_year), self.random.randint(1, 12), 1
        )
        return str(month_start + timedelta(days=self.pick([-1, 0, 14])))

    def maybe(self, value, probability):
        return value if self.random.random() < probability else None

    def corrupt(self, column, value):
        if self.random.random() > 0.07:
            return value
        if column.endswith("_date") and self.random.random() < 0.7:
            return self.pick(_BAD_DATES)
        if column in _BAD_VALUES and self.random.random() < 0.7:
            return self.pick(_BAD_VALUES[column])
        text = value or ""
        padded = [f" {text}", f"{text}  ", f"{text}\xa0"]
        return self.pick([None, "", "  ", *padded, *_EDGE_CASE_TEXTS[:3]])

    def raw(self, table, values):
        loaded_at = self.pick(_LOAD_TIMES)
        row = {
            name: self.corrupt(name, value)
            for name, value in zip(COLUMNS[table], values)
        }
        file_name = self.maybe(f"{table}_{loaded_at:%Y%m%d}.csv", 0.95)
        return {**row, "dw_load_date": loaded_at, "dw_source_file": file_name}

    def employee(self):
        index = self.random.randrange(len(self.people))
        manager_index = self.pick([index // 9] * 6 + [index - 1] * 3 + [index + 1])
        return [
            self.people[index],
            self.day(2020, 2024 if index % 9 else 2026),
            self.maybe(self.day(2023), 0.5),
            self.pick(_REASONS),
            _DEPARTMENTS[index // 9 % len(_DEPARTMENTS)],
            self.pick(["Clerk", *_EDGE_CASE_TEXTS]),
            self.pick(["L1", "L2"]),
            self.pick(["Remote", "WFH"]),
            self.pick(["Female", "Male", None]),
            f"E{manager_index}" if index else None,
            self.pick(["Active", "Terminated"]),
        ]

    def requisition(self):
        return [
            f"R{self.random.randrange(30)}",
            self.pick(_DEPARTMENTS),
            self.pick(["L1", "L2", "L9"]),
            self.pick(["Remote", "Anywhere"]),
            self.day(2021, 2024),
            self.maybe(self.day(2023), 0.8),
            self.pick(self.people),
            self.pick(["Open", "Filled", *_BAD_VALUES["status"]]),
        ]

    def candidate(self):
        return [
            f"C{self.random.randrange(400)}",
            self.pick(["R0", f"R{self.random.randrange(35)}"]),
            self.pick(_DEPARTMENTS),
            self.pick(["Job Board", "Referral"]),
            self.day(),
            self.pick([*_STAGES, "Hired", "Interview"]),
            self.day(),
            self.pick(["Hired", "Rejected", "Rejected", "In Process", "Withdrawn"]),
            self.pick(["Skills gap", "SKILLS GAP", "No reply", None]),
        ]

    def form(self):
        """Generate one employee's six survey responses. A third of forms share one employee ID."""
        employee_id = self.pick(["E7", self.pick(self.people), self.pick(self.people)])
        common_fields = [employee_id, self.pick(_DEPARTMENTS), self.pick(_QUARTERS)]
        scores = {category: self.random.randint(1, 5) for category in _CATEGORIES}
        scores["eNPS (0-10)"] = self.random.randint(0, 10)
        return [
            [f"S{self.random.randrange(20_000)}", *common_fields, category, str(score)]
            for category, score in scores.items()
        ]

    def assignment(self):
        employee_id = self.pick(self.people)
        effective_date = self.day()
        return [
            employee_id,
            effective_date,
            self.pick(["Sales", "Care"]),
            self.pick(["E1", None]),
        ]

    def stage_event(self):
        candidate_id = f"C{self.random.randrange(420)}"
        return [candidate_id, self.pick([*_STAGES, "Call"]), self.day(2024, 2024)]

    def csv_line(self, table, row):
        def format_field(value):
            text = value or ""
            should_quote = '"' in text or "," in text or self.random.random() < 0.2
            return '"' + text.replace('"', '""') + '"' if should_quote else text

        return ",".join(format_field(row[column]) for column in COLUMNS[table][:-2])


def generate_tables(seed, num_employees=120):
    """Return a mapping of each source table name to its list of generated rows."""
    generator = _CompanyGenerator(seed, num_employees)
    records = {
        "hris_employees": [generator.employee() for _ in range(num_employees * 4)],
        "ats_requisitions": [generator.requisition() for _ in range(80)],
        "ats_candidates": [generator.candidate() for _ in range(600)],
        "survey_engagement": [
            response for _ in range(700) for response in generator.form()
        ],
        "hris_assignments": [generator.assignment() for _ in range(500)],
        "ats_stage_events": [generator.stage_event() for _ in range(1500)],
    }
    tables = {
        name: [generator.raw(name, row) for row in rows]
        for name, rows in records.items()
    }

    lines = [
        *delivered_file("strange é %2F/=.csv", "survey_engagement", _EDGE_CASE_LINES),
        *delivered_file("only_header.csv", "hris_employees", []),
        *delivered_file("payroll.csv", "payroll", ["1,2,3,4,5,6"]),
    ]
    for name in list(records)[:4]:
        for received_at in (_LOAD_TIMES[-2], datetime(2026, 1, 3, 1, 2, 3, 456789)):
            new_rows = [tables[name].pop() for _ in range(len(tables[name]) // 10)]
            csv_lines = [
                generator.csv_line(name, row) for row in new_rows + tables[name][:8] * 2
            ]
            lines += delivered_file(
                f"{name}_{received_at:%Y%m%d}.csv", name, csv_lines, received_at
            )
    for rows in tables.values():
        rows += generator.random.sample(rows, len(rows) // 10)

    aliases = [
        ("department", " CARE ", "Customer Care "),
        ("department", "care", "Personnel"),
        ("department", "Customer Care", "Mapped twice"),
        ("department", "CAFÉ", "Catering"),
        ("department ", "Sales", "Wrong kind"),
        ("location", "WFH", "Remote"),
        ("location", "WFH", "Remote"),
        ("location", "Anywhere", " "),
        ("location", None, "Nowhere"),
        ("rejection_reason", "Skills gap", "Qualifications"),
        (None, "No reply", "Silence"),
    ]
    alias_rows = [dict(zip(COLUMNS["label_aliases"], alias)) for alias in aliases]
    return {**tables, "extract_lines": lines, "label_aliases": alias_rows}
