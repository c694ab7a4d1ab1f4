"""Small synthetic feeds dominated by edge cases. All people, numbers and corrupted lines are fictitious.

Values are sampled from short lists to produce frequent ties, conflicts and duplicates. Timestamps fall
on activity window, month, run and calendar boundaries, and in a daylight-saving gap. The data is
skewed: one customer and one account hold about a third of the events.
"""

import random
from datetime import date, timedelta

from tellerlake.sources.feeds import FEED_LAYOUTS

RUNS = [
    "2024-01-01 00:00:00",
    "2024-03-31 23:59:59",
    "2024-05-31 23:59:59.5",
    "2024-10-01 13:30:00.5",
    "2025-03-09 02:30:00",
    "2025-07-01 02:00:00",
]
EDGE_DAYS = """
    1969-12-31 2009-12-31 2010-01-01 2023-10-03 2023-10-04 2023-11-02 2023-11-03 2023-12-31 2024-01-01 2024-02-29
    2024-03-31 2024-05-31 2024-09-22 2024-09-23 2024-10-01 2025-03-09 2025-06-02 2025-06-03 2025-06-24 2025-06-25
    2025-07-01 2025-08-31 2025-09-01 2025-09-15 2025-09-16 2025-09-22 2025-09-23 2099-12-30 2099-12-31
""".split()
EDGE_TIMES = [
    "00:00:00",
    "02:00:00",
    "02:30:00",
    "13:30:00.4",
    "13:30:00.7",
    "23:00:00",
    "23:59:59",
    "23:59:59.999999",
]
LOAD_TIMESTAMPS = [
    "2024-01-01 22:00:00",
    "2025-06-30 23:59:59.9",
    "2025-07-01 00:00:00",
    "2025-08-31 22:00:00",
    "2025-09-01 00:00:00",
    "2025-09-22 10:59:59.5",
]
AMOUNTS = [
    0.0,
    -0.0,
    0.01,
    0.25,
    0.5,
    -0.5,
    1.1,
    -2.2,
    19.99,
    -100.0,
    -100.01,
    -500.0,
    1000.5,
    999_999_999_999.99,
    -999_999_999_999.99,
]
STATUSES = [
    "settled",
    "settled",
    " Settled ",
    "PENDING",
    "failed",
    " Failed",
    "failed\t",
    "",
    "on hold",
]
PRODUCT_TYPES = [
    "Credit Card",
    "Credit Card",
    " credit card ",
    "Savings",
    "savings\t",
    "Crédito",
    "Loan",
    "",
    " ",
]
CONTACT_TYPES = [
    "call",
    "Call",
    " call",
    "EMAIL",
    "chat",
    "",
    "  ",
    "\t",
    "Café",
    "letter",
]
NAMES = [
    "Ana",
    " ana ",
    "Anna",
    "Añа",
    "Ené",
    "Ené",
    "Jo",
    "J",
    "",
    "Lim|Jr",
    "Uy ",
    "\U0001d49cna",
]
EMAILS = [
    "desk@example.com",
    " Desk@Example.COM ",
    "none",
    "n/a",
    "",
    *(f"p{number}@example.org" for number in range(60)),
]
MOBILES = [
    "00000000000",
    "n/a",
    "+63",
    "63+1",
    "+1 555 0100",
    "9170000001",
    *(
        f"{prefix} 917-000-{number:04}"
        for number in range(25)
        for prefix in ("0", "63", "+63")
    ),
]

# Maps each declared type to its (valid, invalid) raw field values.
FIELD_TEXTS = {
    "bigint": (
        ["1", "2", "3", "004", "-5", '"6"', "", "9223372036854775807"],
        ["+1", " 1", "1.0", "x", "9223372036854775808"],
    ),
    "double": (
        ["1", "-2.5", "30.25", "0", "", "999999999999.99"],
        ["1.234", "1e3", ".5", "5.", "NaN", "1234567890123"],
    ),
    "date": (
        ["2025-06-25", "2025-09-22", "2024-02-29", ""],
        ["2025-02-29", "2025-6-25", "2025-06", "2025-06-25 00:00:00"],
    ),
    "timestamp_ntz": (
        [
            "2025-06-25 00:00:00",
            "2025-09-22 23:59:59.999999",
            "2025-03-09 02:30:00.5",
            "",
        ],
        [
            "2025-06-25",
            "2025-06-25 24:00:00",
            "2025-06-25T01:00:00",
            "2025-06-25 01:00:00.1234567",
        ],
    ),
    "string": (
        [
            "Credit Card",
            " call ",
            '"a|b"',
            '""',
            '"|"',
            "back\\",
            "0917",
            "+63917",
            "Ñ ",
            "#",
            "",
        ],
        [],
    ),
}


def generate_edge_case_feeds(seed):
    """Generate rows for all eight input tables, keyed by table name."""
    rng = random.Random(seed)

    def sample_nullable(values):
        return None if rng.random() < 0.07 else rng.choice(values)

    def sample_id(count, hot_key_ratio=0.33):
        return (
            1
            if rng.random() < hot_key_ratio
            else sample_nullable([*range(-1, count), 2**40])
        )

    def sample_date():
        return (
            sample_nullable(EDGE_DAYS)
            if rng.random() < 0.5
            else str(date(2025, 9, 25) - timedelta(days=rng.randrange(640)))
        )

    def sample_timestamp():
        return (day := sample_date()) and f"{day} {rng.choice(EDGE_TIMES)}"

    def make_customer(customer_id):
        birth_dates = [
            "1900-01-01",
            "1995-09-22",
            "1995-09-22",
            "1995-09-23",
            "1980-09-22",
            "1965-09-23",
            "1965-09-22",
            "2025-09-23",
        ]
        return (
            customer_id,
            sample_nullable(NAMES),
            sample_nullable(NAMES),
            sample_nullable(EMAILS),
            sample_nullable(MOBILES),
            sample_nullable(["Male", " FEMALE", "x", ""]),
            sample_nullable(birth_dates),
            sample_date(),
        )

    def make_enrollment(product_id, customer_id, product_type):
        return (
            product_id,
            customer_id,
            product_type,
            sample_date(),
            sample_nullable([0.0, 100.0, 100.0, 250.75, -1.0, 999_999_999_999.99]),
        )

    def generate_snapshots(rows, mutate):
        """Yield a full snapshot for each run and for today, with updated, missing, duplicate and conflicting rows."""
        for _ in range(len(RUNS) + 1):
            rows = [mutate(row) if rng.random() < 0.25 else row for row in rows]
            yield [
                record
                for row in rows
                for record in rng.choice(
                    [[], [row, row], [row, mutate(row)], *[[row]] * 5]
                )
            ]

    *customer_snapshots, customers = generate_snapshots(
        [make_customer(sample_id(60, 0.15)) for _ in range(70)],
        lambda row: make_customer(row[0]),
    )
    accounts = [
        make_enrollment(
            sample_id(70, 0.15), sample_id(60, 0.2), sample_nullable(PRODUCT_TYPES)
        )
        for _ in range(100)
    ]
    *enrollment_snapshots, enrollments = generate_snapshots(
        accounts, lambda row: make_enrollment(*row[:3])
    )

    transactions = [
        (
            sample_id(300),
            sample_id(70),
            sample_id(50),
            sample_nullable(AMOUNTS),
            sample_nullable(AMOUNTS),
            sample_timestamp(),
            sample_nullable(STATUSES),
        )
        for _ in range(700)
    ]
    transactions += rng.choices(transactions, k=60) + [transactions[0]] * 30
    transactions += [
        (
            *row[:3],
            sample_nullable(AMOUNTS),
            sample_nullable(AMOUNTS),
            row[5],
            sample_nullable(STATUSES),
        )
        for row in rng.choices(transactions, k=100)
    ]
    interactions = [
        (sample_id(100), sample_id(70), sample_nullable(CONTACT_TYPES), sample_date())
        for _ in range(300)
    ]
    interactions += [interactions[0]] * 60

    profiles = [make_customer(None)[1:] for _ in range(2)]
    validity_bounds = [
        f"2022-{month:02}-01 {time_of_day}"
        for month in range(1, 13)
        for time_of_day in EDGE_TIMES[3:5]
    ]
    legacy_history = [
        (
            sample_id(30) or 0,
            *rng.choice(profiles),
            rng.choice(validity_bounds),
            rng.choice([*validity_bounds, *[None] * 6]),
        )
        for _ in range(200)
    ]
    legacy_history += [
        (*row, validity_bounds[0], None) for row in customers[::3] if row[0] is not None
    ] + [(1, *profiles[0], validity_bounds[2], validity_bounds[5])] * 20

    return {
        "customer_raw": customers,
        "product_enrollments": enrollments,
        "transaction_history": [
            (*row, rng.choice(LOAD_TIMESTAMPS)) for row in transactions
        ],
        "crm_interactions": [
            (*row, rng.choice(LOAD_TIMESTAMPS)) for row in interactions
        ],
        "customer_extracts": [
            (*row, run_ts)
            for run_ts, rows in zip(RUNS, customer_snapshots)
            for row in rows
        ],
        "enrollment_extracts": [
            (*row, run_ts)
            for run_ts, rows in zip(RUNS, enrollment_snapshots)
            for row in rows
        ],
        "legacy_customer_history": legacy_history,
        "landing_lines": _landing_lines(rng),
    }


def _landing_lines(rng):
    def make_line(data_types, error_rate):
        fields = [
            rng.choice(FIELD_TEXTS[data_type][rng.random() < error_rate] or [""])
            for data_type in data_types
        ]
        malformed_lines = [
            "",
            "   ",
            "\t",
            "|".join(fields[1:]),
            "|".join([*fields, ""]),
        ]
        return (
            rng.choice(malformed_lines)
            if rng.random() < error_rate
            else "|".join(fields)
        )

    lines = []
    for feed, schema in FEED_LAYOUTS.items():
        header = "|".join(schema).replace("limit_amount", "limit")
        n_rows = 3 if feed == "customer_raw" else 40
        lines_by_file = {
            "header only.csv": [],
            "clean+100%.csv": [make_line(schema.values(), 0) for _ in range(n_rows)],
            "dirty=1.csv": [
                header,
                *(make_line(schema.values(), 0.15) for _ in range(n_rows)),
            ],
            **{f"short_{i}.csv": [make_line(schema.values(), 0.3)] for i in range(3)},
        }
        for file_name, body in lines_by_file.items():
            lines += [
                (f"{feed}_{file_name}", feed, line_no, text)
                for line_no, text in enumerate([header, *body], 1)
            ]
    rng.shuffle(lines)
    return lines
