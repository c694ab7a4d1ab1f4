"""Synthetic bank dataset with five customers, small enough to verify results by hand."""

LOAD_TS = "2025-09-22 22:00:00"
FIRST_RUN = "2025-01-01 00:00:00"

CUSTOMERS = [
    (
        1,
        " Ana ",
        "Cruz",
        " Ana@Example.COM ",
        "+63 917-000-0001",
        " Female",
        "1990-01-31",
        "2020-01-01",
    ),
    (
        2,
        "Ben",
        "Reyes",
        "ben@example.com",
        "639170000002",
        "MALE",
        "1985-02-28",
        "2021-05-05",
    ),
    (
        3,
        "Cy",
        "Lim",
        "cy@example.com",
        "(0917) 000 0003",
        "Unknown",
        "2000-02-29",
        "2022-06-06",
    ),
    (4, "Di", "Tan", None, "9170000004", "female", "1970-12-31", "2023-07-07"),
    (5, "Jo", "Uy", "jo@example.com", "n/a", None, "1999-09-09", "2024-08-08"),
]
ENROLLMENTS = [
    (10, 1, "Credit Card", "2024-01-10", 50000.0),
    (11, 1, "Savings", "2024-02-01", 999.0),
    (12, 1, " credit card ", "2025-03-01", None),
    (20, 2, "Savings", "2025-02-01", 0.0),
]
TRANSACTIONS = [
    (100, 1, 10, 100.25, 80.25, "2025-09-22 23:59:59.900", "settled", LOAD_TS),
    (101, 1, 10, -20.0, -20.0, "2025-06-25 00:00:00", "settled", LOAD_TS),
    (102, 1, 11, 0.0, 10.25, "2025-08-01 12:00:00", "settled", LOAD_TS),
    (103, 1, 11, 10.25, 10.25, "2025-06-24 23:59:59", "settled", LOAD_TS),
    (104, 2, 20, 40.0, 45.0, "2025-09-23 00:00:00", "settled", LOAD_TS),
    (105, 2, 20, 5.0, 5.0, "2009-12-31 10:00:00", "settled", LOAD_TS),
    (106, 99, 20, 7.0, 7.0, "2025-09-01 08:00:00", "settled", LOAD_TS),
    (107, 3, 20, None, None, "2025-09-01 09:00:00", "settled", LOAD_TS),
]
INTERACTIONS = [
    (7, 1, "Chat", "2025-01-15", LOAD_TS),
    (7, 2, "EMAIL", "2025-07-01", LOAD_TS),
    (8, 4, " Call", "2025-06-24", LOAD_TS),
    (9, 5, None, "2025-09-22", LOAD_TS),
]

FEEDS = {
    "customer_raw": CUSTOMERS,
    "product_enrollments": ENROLLMENTS,
    "transaction_history": TRANSACTIONS,
    "crm_interactions": INTERACTIONS,
    "customer_extracts": [(*row, FIRST_RUN) for row in CUSTOMERS],
    "enrollment_extracts": [(*row, FIRST_RUN) for row in ENROLLMENTS],
}

# Subset of the dataset that passes every declared data quality test.
CLEAN_FEEDS = {
    "customer_raw": CUSTOMERS[:2],
    "product_enrollments": ENROLLMENTS,
    "transaction_history": TRANSACTIONS[:5],
    "crm_interactions": INTERACTIONS[:2],
}
