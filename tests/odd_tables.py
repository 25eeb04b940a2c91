"""Generate small synthetic input tables containing edge-case values."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.lake.bronze import HEADER

INVOICES = [*map(str, range(100, 116)), "C100", "C7", "C8", "c100", " C100", ""]
# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
CODES = ["A", "A", "A", "B", "B", "a", "A ", "SHIP", "", "～", "\U0001f381"]
DESCRIPTIONS = ["MUG", "MUG", "mug", "", "  ", "NO DESCRIPTION", "café", "café"]
DESCRIPTIONS += ['7" PLATE, BLUE', "back\\slash\\", "gift " * 900]
COUNTRIES = ["Norvale"] * 4 + ["NORVALE", "Norvale ", "", 'Isle, "East"', "Ålmark"]
CUSTOMERS = [7, 7, 7, 7, 8, 9, 10, -3, 0, 2**40, 2**53 + 1]
QUANTITIES = [1, 1, 2, 2, 3, 6, 12, 400, 0, -1, -2, -6]
PRICES = [0.5, 1.25, 1.25, 2.5, 2.5, 8.0, 125.0, 0.0, -0.0, -1.5]
TIMES = ["29/02/2024 23:59", "01/03/2024 00:00", "15/03/2024 10:30", "15/03/2024 10:31"]
TIMES += [
    "01/01/2023 08:00",
    "31/03/2023 12:00",
    "30/12/2024 17:45",
    "02/01/2025 09:15",
] * 2
TIMES += [
    "29/02/2023 10:00",
    "1/3/2024 9:05",
    "15/03/2024 24:00",
    "2024-03-15 10:30",
    "",
]
MALFORMED_LINES = [
    "",
    HEADER,
    ",,,,,,,",
    ",,,",
    '1,A,"open,1,,1,7,X',
    '1,A,7" tin,1,,1,7,X',
    " ",
]
MALFORMED_LINES += [
    "1,A,B,6 pcs,,1,7,X",
    '1,A,B,1,,"2,55",7,X',
    "1,A,B,1,,1,7.0,X",
    HEADER.lower(),
]
MALFORMED_LINES += ["1,A,B,2147483648,,1,7,X", '"1","A","","+1","","-1.50","007","X"']

_LOAD_TIMES = [datetime(2023, 1, 2, 2), datetime(2023, 1, 3, 2, 0, 0, 123456)]
_INTEGER_COLUMNS = {"quantity", "batch_no", "month", "quarter", "year"}


def write_edge_case_tables(output_dir: Path, max_rows: int | None = None) -> str:
    """Write each input table as Parquet, optionally capped at `max_rows`; return the directory."""
    rng = random.Random(11)
    tables = {
        "invoice_lines": _lines(rng, 500),
        "invoice_csv": _generate_export_lines(rng),
        "invoice_feed": _generate_feed_records(rng),
        "sheet_rows": _generate_sheet_rows(rng),
        **_generate_historical_star(rng),
    }
    for name, records in tables.items():
        table = pa.Table.from_pylist(records)
        int32_cols = set() if name == "sheet_rows" else _INTEGER_COLUMNS
        fields = [
            f.with_type(pa.int32()) if f.name in int32_cols else f for f in table.schema
        ]
        pq.write_table(
            table.cast(pa.schema(fields)).slice(0, max_rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _lines(rng: random.Random, count: int) -> list[dict]:
    choices = {
        "invoiceno": INVOICES,
        "stockcode": CODES,
        "description": DESCRIPTIONS,
        "quantity": QUANTITIES * 5 + [2**31 - 1, -(2**31), None, None],
        "invoicedate": TIMES,
        "unitprice": [*PRICES, math.nan],
        "customerid": CUSTOMERS,
        "country": COUNTRIES,
    }
    rows = [
        {name: rng.choice([*choices[name], None]) for name in choices}
        for _ in range(count)
    ]
    # Add exact duplicates, plus near duplicates that tie on quantity and price.
    near_duplicates = [
        row | {name: rng.choice([*choices[name], None])}
        for row in rows[:9]
        for name in choices
    ]
    return rows + rows[:20] + near_duplicates


def _generate_export_lines(rng: random.Random) -> list[dict]:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or rng.random() < 0.2
            else text
        )

    csv_lines = [",".join(map(format_field, row.values())) for row in _lines(rng, 120)]
    files = {
        "big.csv": [HEADER, *csv_lines[10:], *MALFORMED_LINES],
        "week 1+2 (50%)=é.csv": [HEADER, *csv_lines[:10]],
        "_plain.csv": [HEADER, "1,2,3,4,5,6,4294967296,8.5"],
        "header_only.csv": [HEADER],
    }
    return [
        {"file_name": name, "line_no": line_no, "raw_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def _generate_feed_records(rng: random.Random) -> list[dict]:
    arrival_times = [
        datetime(2024, 3, 16, 10, 30),
        datetime(2025, 1, 2, 23, 59),
        datetime(2025, 1, 3),
    ]
    records = [
        {
            "feed_id": 3 * i,
            "batch_no": rng.randint(1, 3),
            "received_at": rng.choice(arrival_times),
        }
        | row
        for i, row in enumerate(_lines(rng, 120))
    ]
    return records + rng.sample(records, 25)


def _generate_sheet_rows(rng: random.Random) -> list[dict]:
    return [
        row
        | {
            "description": rng.choice([row["description"], "two\nlines\tand a tab"]),
            "invoicedate": rng.choice([None, *_LOAD_TIMES]),
            "unitprice": rng.choice([row["unitprice"]] * 12 + [math.inf, -math.inf]),
            "customerid": rng.choice([None, math.nan, 1e12, 1e12 + 1, 1e12 + 8]),
        }
        for row in _lines(rng, 200)
    ] * 2


def _generate_historical_star(rng: random.Random) -> dict[str, list[dict]]:
    def with_load_time(**values) -> dict:
        return values | {"created_date": rng.choice(_LOAD_TIMES)}

    def to_date_id(day: date) -> int:
        return int(day.strftime("%Y%m%d"))

    days = [date(2021, 11, 28) + timedelta(days=23 * step) for step in range(14)]
    facts = [
        with_load_time(
            invoice_id=rng.choice(INVOICES),
            customer_id=rng.choice(CUSTOMERS),
            stock_code=rng.choice(CODES),
            date_id=to_date_id(rng.choice(days[1:])),
            quantity=(quantity := rng.choice(QUANTITIES)),
            unit_price=(price := rng.choice(PRICES)),
            total_amount=quantity * price,
        )
        for _ in range(180)
    ]
    codes = [*CODES[3:], *"DEFGHIJKLM"]
    descriptions = DESCRIPTIONS + [f"THING {number}" for number in range(25)]
    products = {
        (rng.choice(codes), rng.choice(descriptions), rng.choice(PRICES))
        for _ in range(30)
    }
    customers = [
        (7, "Norvale"),
        (7, None),
        (7, "NORVALE"),
        (8, None),
        (9, ""),
        (99, "Norvale "),
    ]
    return {
        "past_fact_sales": facts
        + facts[:8]
        + [with_load_time(**fact) for fact in facts[8:16]],
        "past_dim_customer": [
            with_load_time(customerid=key, country=country)
            for key, country in customers
        ],
        "past_dim_product": [
            with_load_time(stock_code=code, description=description, unit_price=price)
            for code, description, price in sorted(products)
        ],
        "past_dim_invoice": [
            with_load_time(
                invoice_id=key,
                invoice_type="Return" if key.startswith("C") else "Regular",
            )
            for key in [*INVOICES[2:], "900"]
        ],
        "past_dim_date": [
            with_load_time(
                date_id=to_date_id(day),
                full_date=day,
                quarter=(day.month + 2) // 3,
                year=day.year,
            )
            for day in days[:-1]
        ],
    }
