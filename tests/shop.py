"""A small retail dataset covering every edge case that the jobs handle.

All rows are synthetic, including the malformed export records.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillwise.sources import tables
from tillwise.sources.tables import Table

NAN = float("nan")
HOUSE_ACCOUNT_ID = 7_000_000_000_000

# Covers case, whitespace, empty strings, NFC and NFD forms, and two characters that sort in reverse order in UTF-16.
CATEGORIES = [
    "Tops",
    "TOPS",
    "Tops ",
    "",
    "Bébé",
    "Bébé",
    '"Hats", Caps',
    "Ａ",
    "\U0001f9e6",
    None,
]
ARTICLE_IDS = ["0001", "1", "0001 ", "0002", "0003", "0004", "a", "A", "", None]
ARCHETYPE_NAMES = [
    "loyal_high_spender",
    "category_loyalist",
    "seasonal_bargain",
    "one_time",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float32()),
}


def write(data_dir: Path, rows_by_table: Mapping[Table, Sequence[tuple]]) -> str:
    """Write each table's rows to the data directory and return its path."""
    for table, rows in rows_by_table.items():
        write_rows(Path(table.path(str(data_dir))), table, rows)
    return str(data_dir)


def write_rows(path: Path, table: Table, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file using the table's schema."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def line(
    customer_id: int | None,
    purchase_date: str,
    price: float | None = 10.0,
    category: str | None = "Tops",
) -> tuple:
    """Build a purchase line row."""
    return customer_id, "0001", price, date.fromisoformat(purchase_date), category, 1


def make_event(event_id: int, sent_at: str, *line_args: object) -> tuple:
    """Build a feed event row, passing ``line_args`` to :func:`line`."""
    return event_id, datetime.fromisoformat(sent_at), *line(*line_args)


def make_spend_centroids(spend_by_cluster: Mapping[int, float]) -> list[tuple]:
    """Build centroid rows for which cluster assignment depends only on customer spend."""
    return [
        (cluster, 0.0, 1.0, spend, 1.0, spend, 1e9, 1e9, 1.0, 1e9, 1e9)
        for cluster, spend in spend_by_cluster.items()
    ]


def generate_edge_case_tables() -> dict[Table, list[tuple]]:
    """Generate deterministic rows for every input table."""
    rng = random.Random(1)
    return {
        tables.PURCHASES: _generate_purchase_lines(rng),
        tables.FEED: _generate_feed_events(rng),
        tables.RAW_PURCHASES: _generate_raw_purchases(rng),
        tables.ARTICLES: [
            ("0001", "Tops"),
            ("0002", "Coats, Jackets"),
            ("0002", "Coats, Jackets"),
            ("0003", "Hats"),
            ("0003", 'Caps "new"\nrange'),
            ("0003", None),
            ("0004", ""),
            ("a", None),
            ("unsold", "Tops"),
            ("", "Empty id"),
            (None, "Draft"),
        ],
        tables.CUSTOMERS: _generate_customers(rng),
        tables.ARCHETYPES: [
            (customer_id, ARCHETYPE_NAMES[customer_id % 4])
            for customer_id in [*range(1, 121), 9_999]
        ],
        tables.REQUESTS: _generate_requests(rng),
        tables.CENTROIDS: [
            (40, 20.0, 40.0, 2000.0, 8.0, 50.0, 200.0, 25.0, 800.0, 3.0, 12.0),
            (7, 400.0, 1.0, 20.0, 1.0, 20.0, 200.0, 25.0, 800.0, 0.0, 12.0),
            (-3, 60.0, 18.0, 600.0, 1.0, 35.0, 150.0, 20.0, 900.0, 3.0, 10.0),
            (12, 300.0, 7.0, 80.0, 3.0, 12.0, 200.0, 25.0, 800.0, 3.0, 12.0),
            (11, 300.0, 7.0, 80.0, 3.0, 12.0, 200.0, 25.0, 800.0, 3.0, 12.0),
            (5, 30.0, 2.0, 10.0, 1.0, 5.0, 200.0, 25.0, 800.0, 3.0, 12.0),
            (99, 1e6, 0.0, 0.0, 0.0, 0.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        ],
        tables.EMBEDDINGS: _generate_embeddings(rng),
        tables.ORDERS: [
            *[
                (order_id, order_id % 9, _random_date(rng, date(1995, 1, 1), 900))
                for order_id in range(40)
            ],
            (40, None, date(2001, 1, 1)),
            (41, 3, None),
            (42, 77, date(2002, 1, 1)),
        ],
        tables.ORDER_LINES: [
            (
                rng.choice([0, rng.randrange(42), 99]),
                rng.choice([1, 2, 3, 4, 9, None]),
                _random_price(rng, 100),
            )
            for _ in range(400)
        ],
        tables.PRODUCTS: [(1, "SMALL"), (2, "LARGE"), (3, "small"), (4, None)],
    }


def _random_date(rng: random.Random, start_date: date, num_days: int) -> date:
    return start_date + timedelta(days=rng.randrange(num_days))


def _random_price(rng: random.Random, base_price: float) -> float | None:
    price = round(base_price * rng.uniform(0.5, 1.5), 2)
    return rng.choices([price, -price, 0.0, None, NAN], [90, 4, 2, 2, 2])[0]


def _random_line(
    rng: random.Random,
    customer_id: int | None,
    day: date,
    base_price: float,
    categories: Sequence,
) -> tuple:
    return (
        customer_id,
        rng.choice(ARTICLE_IDS),
        _random_price(rng, base_price),
        day,
        rng.choice(categories),
        rng.choice([1, 2, None]),
    )


def _generate_purchase_lines(rng: random.Random) -> list[tuple]:
    history_start = date(2018, 9, 1)
    archetype_profiles = [
        (40, 50, 9, 750),
        (18, 35, 1, 750),
        (7, 12, 3, 30),
        (1, 20, 1, 1),
    ]
    lines = []
    for customer_id in range(1, 161):
        avg_lines, base_price, num_categories, active_days = archetype_profiles[
            customer_id % 4
        ]
        categories = rng.sample(CATEGORIES, num_categories)
        start_date = _random_date(rng, history_start, 760 - active_days)
        for _ in range(rng.randint((avg_lines + 1) // 2, avg_lines * 3 // 2)):
            lines.append(
                _random_line(
                    rng,
                    customer_id,
                    _random_date(rng, start_date, active_days),
                    base_price,
                    categories,
                )
            )
    lines += rng.sample(lines, 150)
    lines += [
        _random_line(rng, None, _random_date(rng, history_start, 760), 20, CATEGORIES)
        for _ in range(40)
    ]
    num_skewed_rows = len(lines) // 2
    lines += [
        _random_line(
            rng,
            HOUSE_ACCOUNT_ID,
            _random_date(rng, date(2020, 7, 1), 84),
            20,
            CATEGORIES,
        )
        for _ in range(num_skewed_rows)
    ]
    lines += [
        # Boundary dates: on and one day after the cutoff and the as-of date.
        line(201, "2020-06-30"),
        line(201, "2020-07-01"),
        line(202, "2020-09-22"),
        line(203, "2020-09-23"),
        # Null or NaN prices, null categories, only refunds, and sums that differ only by floating-point error.
        line(204, "2019-01-01", None, None),
        line(204, "2019-01-01", NAN, None),
        line(204, "2019-01-01", NAN, None),
        line(205, "2019-05-05", -7.5),
        line(206, "2019-05-05", 0.1),
        line(206, "2019-05-05", 0.2),
        line(207, "2019-05-05", 0.3),
        # Tied top categories, zero and negative IDs, and outlier dates before the start of the history.
        line(0, "2020-02-29", 5.0, "\U0001f9e6"),
        line(0, "2020-02-29", 5.0, "Ａ"),
        line(-8, "2017-06-01"),
        line(-8, "2018-09-15"),
        line(208, "2017-12-31"),
        # Inactive for 83 and 84 days at a month end, and churning just before and on the feed's first day.
        line(209, "2020-01-08"),
        line(210, "2020-01-07"),
        line(211, "2020-06-30"),
        line(212, "2020-07-01"),
        line(213, "2020-08-01"),
        line(214, "2020-08-01"),
    ]
    rng.shuffle(lines)
    return lines


def _generate_feed_events(rng: random.Random) -> list[tuple]:
    events = []
    for event_id in range(600):
        sent_at = datetime(2020, 9, 23) + timedelta(minutes=rng.randrange(84 * 24 * 60))
        customer_id = rng.choices(
            [HOUSE_ACCOUNT_ID, None, rng.randrange(1, 100), rng.randrange(300, 320)],
            [33, 3, 54, 10],
        )[0]
        day = sent_at.date() - timedelta(
            days=rng.choices([0, 7, 8, 100], [80, 5, 5, 10])[0]
        )
        events.append(
            (
                event_id,
                sent_at,
                *_random_line(rng, customer_id, day, 25, [*CATEGORIES, "New"]),
            )
        )
    events += [
        # Repeat purchases after exactly 84 and 85 days, and a late-arriving line that retracts a churn event.
        make_event(1_001, "2020-10-24 00:00", 213, "2020-10-24"),
        make_event(1_002, "2020-10-25 23:59", 214, "2020-10-25"),
        make_event(1_003, "2020-12-15 12:00", 212, "2020-09-22"),
        # Identical lines with different event IDs, new customers tied on arrival time, and a date after the feed ends.
        make_event(1_004, "2020-10-01 00:00", 402, "2020-10-01", NAN, None),
        make_event(1_005, "2020-10-01 00:00", 402, "2020-10-01", NAN, None),
        make_event(1_006, "2020-10-01 00:00", 401, "2020-12-20"),
    ]
    events += rng.choices(events, k=80)
    rng.shuffle(events)
    return events


def _generate_raw_purchases(rng: random.Random) -> list[tuple]:
    valid_record = ("2020-01-05", "17", "0001", "9.99", "1")
    padded_dates = [" 2020-01-05", "2020-01-05\n", "2020-01-05 10:00"]
    edge_cases_by_field = [
        [None, "", "2019-02-29", "2020-1-5", "20200105", *padded_dates, "0000-01-01"],
        [
            None,
            "",
            "guest",
            "7.00E+12",
            "1" * 18,
            "1" * 19,
            "017",
            "-17",
            " 17",
            "17\n",
            "١٧",
        ],
        [
            None,
            "",
            "1",
            "0001 ",
            "0002",
            "0003",
            "0004",
            "x" * 5_000,
            'a "b", c\\',
            "two\r\nlines",
            "#1",
        ],
        [
            None,
            "",
            "-3",
            "9,99",
            "€9.99",
            "9.",
            ".5",
            "+1",
            "1e3",
            "NaN",
            "9.99 ",
            "9.99d",
        ],
        [None, "", "web", "9", "1" * 9, "1" * 10, "1.0"],
    ]
    records = [
        (
            "odd records +1.csv",
            *valid_record[:field_index],
            value,
            *valid_record[field_index + 1 :],
        )
        for field_index, values in enumerate(edge_cases_by_field)
        for value in values
    ]
    records += [
        (
            "_all bad.csv",
            "t_dat",
            "customer_id",
            "article_id",
            "price",
            "sales_channel_id",
        ),
        ("_all bad.csv", None, None, None, None, None),
        ("_all bad.csv", "soon", "guest", "0001", "free", "web"),
        ("_all bad.csv", "soon", "guest", "0001", "free", "web"),
    ]
    for _ in range(900):
        day = _random_date(rng, date(2019, 10, 1), 360)
        customer_id = rng.choice([1, rng.randrange(60), rng.randrange(60)])
        price = f"{rng.uniform(1, 60):.2f}"
        records.append(
            (
                f"{day.year}.csv",
                str(day),
                str(customer_id),
                rng.choice(ARTICLE_IDS),
                price,
                "2",
            )
        )
    return records


def _generate_customers(rng: random.Random) -> list[tuple]:
    ages = [None, -1, 0, 9, 25, 30, 47, 119, 120, 999]
    statuses = [
        "ACTIVE",
        "active",
        " ACTIVE ",
        "\tACTIVE",
        "LEFT CLUB",
        "straße",
        'a,"b"\r\nc',
        " ",
        "",
        None,
    ]
    customer_ids = [*range(10, 170), *range(10, 40), HOUSE_ACCOUNT_ID]
    rows = [
        (customer_id, rng.choice(ages), rng.choice(statuses))
        for customer_id in customer_ids
    ]
    return rows + rows[:5]


def _generate_requests(rng: random.Random) -> list[tuple]:
    customer_ids = [
        rng.choice(
            [HOUSE_ACCOUNT_ID, rng.randrange(-10, 220), rng.randrange(160), None]
        )
        for _ in range(200)
    ]
    timestamps = [
        datetime(2020, 1, 1) + timedelta(hours=rng.randrange(266 * 24))
        for _ in customer_ids
    ]
    customer_ids += [201, 201, 201, 204]
    timestamps += [
        datetime(2020, 6, 30, 23, 59),
        datetime(2020, 7, 1),
        datetime(2020, 7, 1),
        datetime(2020, 1, 1),
    ]
    return [
        (request_id, *row)
        for request_id, row in enumerate(zip(customer_ids, timestamps))
    ]


def _generate_embeddings(rng: random.Random) -> list[tuple]:
    rows = [
        ([rng.gauss(label, 6) for _ in range(64)], label) for label in [0, 1, 2] * 20
    ]
    vector = [9.0] * 64
    rows += [
        (vector, 8),
        (vector, 5),
        (vector, None),
        (None, 1),
        ([], 1),
        (vector[1:], 6),
        ([*vector, 1.0], 6),
    ]
    rows += [
        ([*vector[1:], invalid_value], 7)
        for invalid_value in (None, NAN, float("inf"), float("-inf"))
    ]
    return [(vec_id, *row) for vec_id, row in enumerate(rows)]
