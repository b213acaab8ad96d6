"""A ten-row publisher database built by the tests (names and e-mails are made up).

Order line i belongs to order i and book i; book i has author i as lead
author and employee i. The values reproduce the publisher's seed, so the
sales figures below are known exactly.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

GENRES = ["Навчальна", "Навчальна", "Навчальна", "Fiction", "Travel", "Technology", "Non-Fiction", "Sci-Fi", "Business", "Technology"]
YEARS = [2023, 2024, 2025, 2022, 2021, 2025, 2020, 2019, 2024, 2023]
DATES = [dt.date(2025, m, d) for m, d in [(1, 10), (1, 15), (2, 1), (2, 18), (3, 3), (3, 20), (4, 5), (4, 22), (5, 9), (5, 25)]]
STATUSES = ["New", "Completed", "InProgress", "Completed", "New", "InProgress", "Completed", "New", "Completed", "Canceled"]
QUANTITIES = [3, 2, 1, 5, 4, 3, 2, 6, 2, 7]
PRICES = [D("49.90"), D("59.00"), D("39.50"), D("29.90"), D("54.00"), D("46.00"), D("32.00"), D("52.50"), D("28.90"), D("44.00")]
ROLES = ["Editor", "Proofreader", "Translator", "Designer"]
TASKS = ["Edit", "Proofread", "Translate", "Design"]

# Made up: authors with even ids and employees with odd ones, each second contract open-ended.
CONTRACT_ROWS = [
    (100 + i, i if i % 2 == 0 else None, i if i % 2 else None, "Employee" if i % 2 else "Author",
     dt.date(2023, i, 7), dt.date(2024 + i % 3, i, 20) if i % 4 < 2 else None)
    for i in range(1, 11)
]


def title(i: int) -> str:
    return "Кобзар" if i == 2 else f"Book {i}"


def seed_tables() -> dict[str, list[tuple]]:
    ids = range(1, 11)
    return {
        "authors": [
            (i, f"Author {i}", f"author{i}@mail.example", f"+380 {i:03d}", "Ukraine" if i <= 2 else "Poland") for i in ids
        ],
        "employees": [(i, f"Employee {i}", ROLES[(i - 1) % 4], f"emp{i}@press.example") for i in ids],
        "books": [(i, title(i), GENRES[i - 1], f"978-0-{i:06d}", YEARS[i - 1]) for i in ids],
        "book_orders": [(i, DATES[i - 1], f"Client {i}", STATUSES[i - 1]) for i in ids],
        "order_item": [(i, i, i, QUANTITIES[i - 1], PRICES[i - 1]) for i in ids],
        "author_book": [(i, i, 1) for i in ids],
        "employee_book": [(i, i, TASKS[(i - 1) % 4]) for i in ids],
        "contracts": list(CONTRACT_ROWS),
    }
