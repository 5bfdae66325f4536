"""A small synthetic retail dataset covering the edge cases that the jobs must handle.

It has few products, so that the jobs' default thresholds are reached with few rows.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support.tables import sale

# Lexicographic and numeric order differ, and some ids are negative or need all 64 bits.
ITEMS = [
    10,
    9,
    20,
    100,
    -3,
    7,
    2**63 - 1,
    11,
    0,
    2,
    99,
    1000,
    -20,
    5,
    31,
    4_000_000_000,
    8,
    64,
]
UNLISTED_ITEM = 404

# Deliberately malformed text. U+FF5E and U+1F600 sort in opposite orders in UTF-8 and UTF-16.
EDGE_CASE_KEYS = [
    "007",
    "+7",
    "-7",
    " 7",
    "7 ",
    "0",
    "2147483647",
    "2147483648",
    "k",
    "\\N",
    "٣",
]
EDGE_CASE_VALUES = [
    "7_",
    "07",
    "+9",
    "-3",
    "9.0",
    " 9",
    "x;y",
    "～",
    "\U0001f600",
    "\xa0",
    "9" * 20,
    "\\N",
    '"',
]
EDGE_CASE_LINES = [
    "",
    " ",
    "no tab",
    "\tvalue",
    "7\t",
    "7\t10\textra",
    "7\t\t10",
    "\x01 7\t9 \t",
    "key\tvalue",
]

_MICROSECOND = timedelta(microseconds=1)
_VIEW_GAPS = [
    timedelta(0),
    *[timedelta(minutes=2)] * 12,
    timedelta(minutes=30),
    timedelta(minutes=30) + _MICROSECOND,
]

# Just before New York's DST transitions, and just before a month end that is also the models' history cutoff.
_BOUNDARY_TIMES = [
    datetime(2024, 3, 10, 1, 50),
    datetime(2024, 11, 3, 0, 50),
    datetime(2024, 9, 30, 23, 58),
]


def generate_shop_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    visits = [(rng.randrange(110), _random_timestamp(rng)) for _ in range(800)]
    sales = _inject_nulls_and_duplicates(
        rng,
        [
            line
            for ticket, visit in enumerate(visits)
            for line in _generate_ticket(rng, ticket, *visit)
        ],
    )
    # Two products that sell together in spring and never again.
    sales += [sale(ticket, item) for ticket in (9001, 9002) for item in (555, 556)]
    returns = [
        (line[0], rng.choice([line[1], line[1], 9]), 1, line[-1])
        for line in rng.sample(sales, 300)
    ]
    return {
        "item": [
            (
                item,
                [1, 2, 3, 4, 1, 10, 9, None][i % 8],
                rng.choice([None, f' "é",\t{item}']),
                "",
                Decimal("2.50"),
            )
            for i, item in enumerate(ITEMS)
        ],
        "store_sales": sales,
        "store_returns": _inject_nulls_and_duplicates(rng, returns),
        "web_clickstreams": _inject_nulls_and_duplicates(
            rng, _generate_views(rng, visits[:420])
        ),
        "keyed_lines": _generate_keyed_lines(rng),
        "run_settings": [
            (1, "store", [1, 2, 3, 4], [1, 2], None, 45, 3, None),
            (2, "store", [1, 1, None, 10], [1, 999, 1, 4], [10], 0, 0, 5),
            (-3, "store", [1, 2, 3, 4, 9, 10], [1, 2, 4], None, 2**31 - 1, 0, None),
            (4, "store", [], [1], None, 45, 0, None),
            (5, "store", [1], None, None, 45, 0, None),
            (6, "store", [1], [1], None, -1, 0, None),
            (7, "store", [1], [1], None, 45, None, None),
            (8, "web", None, None, [10, None, 10, -3], 6, None, 12),
            (2**40, "web", [1], None, [9, 100], 2**31 - 1, -1, 2**31 - 1),
            (10, "web", None, None, None, 45, None, 30),
            (11, "web", None, None, [10], 45, None, 0),
            (12, "web", None, None, [10], None, None, 30),
            (13, "Web", None, None, [10], 45, 1, 30),
            (14, None, [1], [1], [10], 45, 1, 30),
        ],
    }


def random_rows(seed: int) -> list[tuple]:
    """Generate ``(key, arrival, item)`` rows with nulls, ties, duplicates, rare items and a hot key holding a third of the rows."""
    rng = random.Random(seed)
    basket_sizes = {None: 8, 0: 75} | {
        key: rng.choice([1, 2, 3, 4, 5, 7, 10, 11, 12, 14]) for key in range(1, 22)
    }
    return [
        (
            key,
            rng.choice([None, *range(8)]),
            rng.choice([None, 9, 10, 10, *rng.choices(range(-5, 110), k=6)]),
        )
        for key, size in basket_sizes.items()
        for _ in range(size)
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.05:
        return rng.choice(_BOUNDARY_TIMES)
    return datetime(2024, rng.choice([3, 4, 9, 10, 11]), 1) + timedelta(
        minutes=rng.randrange(20 * 24 * 60)
    )


def _random_items(rng: random.Random, count: int) -> list[int]:
    return rng.choices(
        [*ITEMS, UNLISTED_ITEM],
        [1 / (rank + 1) for rank in range(len(ITEMS) + 1)],
        k=count,
    )


def _random_delay(rng: random.Random, max_lateness: timedelta) -> timedelta:
    return rng.choice(
        [
            *[timedelta(minutes=5)] * 20,
            timedelta(0),
            max_lateness,
            max_lateness + _MICROSECOND,
            5 * max_lateness,
            -_MICROSECOND,
        ]
    )


def _generate_ticket(
    rng: random.Random, index: int, customer: int, visited_at: datetime
) -> list[tuple]:
    week = timedelta(hours=168)
    sold_at = visited_at + rng.choice(
        [timedelta(0), timedelta(hours=5), timedelta(days=4), week, week + _MICROSECOND]
    )
    ticket = index % 770 - 5
    store = rng.choice([1, 1, 1, 2, 4])
    lines = []
    for line, item in enumerate(
        _random_items(rng, rng.choice([*range(1, 7)] * 5 + [9, 10, 11, 12, 23, 34]))
    ):
        quantity = rng.randrange(-1, 4)
        amount = Decimal(rng.randrange(-200, 9999)) / 100
        lines.append(
            (
                ticket,
                item,
                store,
                customer,
                line,
                quantity,
                amount,
                sold_at,
                sold_at + _random_delay(rng, week),
            )
        )
    return lines


def _generate_views(
    rng: random.Random, visits: list[tuple[int, datetime]]
) -> list[tuple]:
    clicks = []
    for user, clicked_at in visits:
        for item in _random_items(rng, rng.randrange(1, 9)):
            clicks.append((user, item, clicked_at))
            clicked_at += rng.choice(_VIEW_GAPS)
    # Simulate a crawler that repeatedly views every item in the catalog.
    for start in _BOUNDARY_TIMES:
        clicks += [
            (1, item, start + timedelta(seconds=40 * step))
            for step, item in enumerate(ITEMS * 4)
        ]
    return [
        (
            user,
            item,
            "/",
            clicked_at,
            clicked_at + _random_delay(rng, timedelta(hours=24)),
        )
        for user, item, clicked_at in clicks
    ]


def _inject_nulls_and_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Inject nulls into all columns but the last, add exact duplicates and later redeliveries, and shuffle."""
    rows = [
        (*(None if rng.random() < 0.015 else value for value in row[:-1]), row[-1])
        for row in rows
    ]
    rows += rng.sample(rows, len(rows) // 40)
    rows += [
        (*row[:-1], row[-1] + timedelta(hours=3))
        for row in rng.sample(rows, len(rows) // 40)
    ]
    rng.shuffle(rows)
    return rows


def _generate_keyed_lines(rng: random.Random) -> list[tuple]:
    rows = []
    for file_id, num_runs, malformed_rate in [
        (-1, 12, 0),
        (2, 40, 0.1),
        (10, 25, 0),
        (9, 6, 0.3),
        (2**40, 10, 0),
    ]:
        lines = []
        for _ in range(num_runs):
            key = (
                rng.choice(EDGE_CASE_KEYS)
                if rng.random() < 0.3
                else str(rng.randrange(60))
            )
            for item in _random_items(
                rng, rng.choice([1, 2, 3, 3, 4, 5, 10, 11, 12, 13, 30])
            ):
                value = rng.choice(EDGE_CASE_VALUES) if rng.random() < 0.3 else item
                lines.append(f"{key}\t{value}" + rng.choice(["", "", "", "\t"]))
                if rng.random() < malformed_rate:
                    lines.append(rng.choice(EDGE_CASE_LINES))
        rows += [(file_id, 2 * i - 9, line) for i, line in enumerate(lines)]
    rows.append((3, 1, "a file without records"))
    rng.shuffle(rows)
    return rows
