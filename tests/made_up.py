"""Test data builders. All rows, including the malformed ones, are synthetic."""

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schemas import EXPORT_FIELDS, FEED_FIELDS, RAW_FIELDS, to_ddl
from tillroll.sources.tables import (
    EXPORT_RECORDS,
    INVOICE_FEED,
    INVOICE_LINES,
    create_small_table,
)

MONDAY = datetime(2023, 1, 2, 10)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "NA",
    "null",
    "MUG",
    " MUG\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}MUG\t",
    'TRAY 12", "DELUXE"',
    '"',
    '""',
    "BACK\\SLASH\\",
    '\\"',
    "TWO\nLINES",
    "TWO\r\nLINES",
    "CARRIAGE\rRETURN",
    "#HASH",
    "\N{ZERO WIDTH SPACE}NOT WHITE SPACE",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    "\N{HERB} 青磁",
    "LONG, " * 3000,
)

_VALID_RECORD = "1,A,MUG,2,2023-01-02 10:00:00,1.5,7,Home".split(",")


def make_csv_record(**overrides: str) -> str:
    """Build a CSV export record from valid defaults and the given field overrides."""
    return ",".join((dict(zip(RAW_FIELDS, _VALID_RECORD)) | overrides).values())


# Tuples of (raw record, expected verdict, invalid field).
LABELLED_RECORDS = [
    (",".join(RAW_FIELDS), "header", None),
    ("\N{ZERO WIDTH NO-BREAK SPACE}invoice_no,whatever", "header", None),
    (make_csv_record(), "valid", None),
    (make_csv_record(), "valid", None),
    (make_csv_record(description='"A, ""B"" \\"', customer_id="7.0"), "valid", None),
    (make_csv_record(description='""', customer_id='""'), "valid", None),
    (
        make_csv_record(description="NA", quantity='"-007"', unit_price="-3"),
        "valid",
        None,
    ),
    (
        make_csv_record(description='"' + 'x"",\n' * 20_000 + '"', country=" "),
        "valid",
        None,
    ),
    (
        make_csv_record(
            quantity="-9223372036854775808", customer_id="9223372036854775807.0"
        ),
        "valid",
        None,
    ),
    (make_csv_record(invoice_date="2023-03-12 02:30:00"), "valid", None),
    (None, "shape", None),
    ("", "shape", None),
    (make_csv_record() + ",", "shape", None),
    (make_csv_record().replace(",", ";"), "shape", None),
    (make_csv_record(description='"UNCLOSED'), "shape", None),
    (make_csv_record(description='STRAY " QUOTE'), "shape", None),
    (make_csv_record(description='"CLOSED" TOO SOON'), "shape", None),
    (make_csv_record(stock_code='""', country=""), "missing", "stock_code"),
    (make_csv_record(quantity="two", country=""), "missing", "country"),
    (make_csv_record(quantity="2.0", unit_price="NaN"), "type", "quantity"),
    (make_csv_record(quantity=" 2"), "type", "quantity"),
    (make_csv_record(quantity='"2\n"'), "type", "quantity"),
    (make_csv_record(quantity="\N{ARABIC-INDIC DIGIT TWO}"), "type", "quantity"),
    (make_csv_record(quantity="9223372036854775808"), "type", "quantity"),
    (make_csv_record(invoice_date="2023-02-29 10:00:00"), "type", "invoice_date"),
    (make_csv_record(invoice_date="2023-01-02 24:00:00"), "type", "invoice_date"),
    (make_csv_record(invoice_date="2023-01-02T10:00:00"), "type", "invoice_date"),
    (make_csv_record(invoice_date="0000-01-02 10:00:00"), "type", "invoice_date"),
    (make_csv_record(unit_price='"1,5"'), "type", "unit_price"),
    (make_csv_record(unit_price="1e3"), "type", "unit_price"),
    (make_csv_record(unit_price=".5"), "type", "unit_price"),
    (make_csv_record(unit_price="9" * 400), "type", "unit_price"),
    (make_csv_record(customer_id="-7"), "type", "customer_id"),
    (make_csv_record(customer_id="7.5"), "type", "customer_id"),
]
EDGE_CASE_RECORDS = [text for text, _, _ in LABELLED_RECORDS]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_line(
    invoice_no: object = "1", stock_code: str = "A", day: float = 0, **overrides: object
) -> dict:
    """Build a default sale line dated `day` days after MONDAY, with `overrides` applied."""
    return {
        "invoice_no": str(invoice_no),
        "stock_code": stock_code,
        "description": "MUG",
        "quantity": 1,
        "invoice_date": MONDAY + timedelta(days=day),
        "unit_price": 2.0,
        "customer_id": 7,
        "country": "Home",
    } | overrides


def frame(
    spark: SparkSession, rows: Iterable[dict], fields: dict = RAW_FIELDS
) -> DataFrame:
    return create_small_table(
        spark, ([row[name] for name in fields] for row in rows), to_ddl(fields)
    )


def make_daily_lines(counts: Sequence[int], **overrides: object) -> list[dict]:
    """Build `counts[day]` single-line invoices for each day, starting from MONDAY."""
    label = "".join(map(str, overrides.values()))
    return [
        make_line(f"0{label}-{day}-{i}", day=day, **overrides)
        for day, count in enumerate(counts)
        for i in range(count)
    ]


def write_rows(path: Path, rows: Iterable[dict], fields: dict) -> None:
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in fields.items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(
    data_dir: Path, history: Iterable = (), feed: Iterable = (), records: Iterable = ()
) -> str:
    """Write the input tables to `data_dir` and return its path."""
    exports = (
        {"record_id": i, "file_name": f"file{i % 2}.csv", "raw_text": text}
        for i, text in enumerate(records)
    )
    write_rows(data_dir / INVOICE_LINES, history, RAW_FIELDS)
    write_rows(data_dir / INVOICE_FEED, feed, FEED_FIELDS)
    write_rows(data_dir / EXPORT_RECORDS, exports, EXPORT_FIELDS)
    return str(data_dir)


def _make_edge_case_invoice(
    rng: random.Random, invoice_id: int, day: int
) -> list[dict]:
    product_groups = (
        ["10", "9", "9a", " 9A\t"],
        ["9", "K", "L"],
        ["X", "\N{HERB}"],
        ["post", "M ", "RARE"],
    )
    start = MONDAY + timedelta(
        days=day, minutes=rng.choice([0, 0, 5, 830]), microseconds=rng.choice([0, 250])
    )
    invoice_no = rng.choice([""] * 12 + ["C", "c", "A", " C"]) + str(invoice_id)
    customer_id = rng.choice([None, 1, 1, 2**62 + 1, rng.randrange(2, 60)])
    country = rng.choice(
        ["Home"] * 4 + ["Home\N{NO-BREAK SPACE}", "HOME", "Île, Far", " "]
    )
    return [
        make_line(
            invoice_no,
            code,
            description=rng.choice(EDGE_CASE_TEXTS[:-1]),
            quantity=rng.choice([1, 1, 2, 3, 6, 12, 24, 48, 60_000, 0, -2]),
            invoice_date=start + timedelta(days=rng.choice([0] * 20 + [1, 30])),
            unit_price=rng.choice(
                [0.001, 0.1, 0.2, 0.85, 1.005, 2.55, 4.35, 7.0, 12.75, 0.0, -5.5]
            ),
            customer_id=customer_id if rng.random() < 0.95 else 3,
            country=country if rng.random() < 0.95 else "Abroad",
        )
        for code in rng.choice(product_groups)
    ]


def make_edge_case_history() -> list[dict]:
    """Build 90 days of lines with duplicates, nulls, ties, padding, split invoices and hot keys."""
    rng = random.Random(1)
    days = [day for day in range(90) if not 40 <= day < 46]
    rows = [
        row
        for i in range(1400)
        for row in _make_edge_case_invoice(rng, i, rng.choice(days))
    ]
    dst_gap_time = datetime(2023, 3, 12, 2, 30)
    return [
        *rows,
        *rng.sample(rows, 200),
        *[make_line("copies")] * 2000,
        *(make_line("wide", f"P{i}", day=3) for i in range(60)),
        *(make_line("padded", description=text) for text in EDGE_CASE_TEXTS),
        make_line("night", invoice_date=dst_gap_time),
        make_line("weekend", "SATURDAYS", day=5, country="Saturdays only"),
        make_line("undone", customer_id=70, quantity=3, unit_price=0.1),
        make_line("Cundone", customer_id=70, quantity=-1, unit_price=0.3),
        make_line("Conly", customer_id=71, quantity=-1),
        make_line("Clast", day=130, customer_id=None),
    ]


def make_edge_case_feed(history: list[dict]) -> list[dict]:
    """Build feed messages with new, late, replayed and redelivered lines in random order."""
    rng = random.Random(2)
    rows = [
        row
        for i in range(1300, 1700)
        for row in _make_edge_case_invoice(rng, i, rng.randrange(60, 140))
    ]
    rows += [
        *rng.sample(history, 100),
        *rng.sample(rows, 300),
        make_line("wide", "LATE", day=3),
        make_line("night", "B2", invoice_date=datetime(2023, 3, 12, 2, 10)),
        make_line("free", unit_price=0.0),
        make_line("free", unit_price=-0.0),
    ]
    rng.shuffle(rows)
    delays = [
        timedelta(0),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(days=9),
    ]
    return [
        row | {"message_id": i, "received_at": row["invoice_date"] + rng.choice(delays)}
        for i, row in enumerate(rows)
    ]
