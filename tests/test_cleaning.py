"""Tests for cleaning, validation, the CSV round trip and export parsing."""

import gzip
import random
import sys

import pytest

from tests import made_up
from tests.made_up import frame, make_line
from tillroll.functions.text import WHITE_SPACE, strip_whitespace
from tillroll.jobs import ingest
from tillroll.operators import cleaning, exports
from tillroll.sources.schemas import CLEAN_FIELDS
from tillroll.sources.tables import read_export_records, create_small_table
from tillroll.sources.warehouse import Warehouse


def test_transaction_types_follow_rule_precedence(spark):
    cases = {
        ("1", 1, 2.0): "Sale",
        ("c1", 1, 2.0): "Sale",
        (" C1", 1, 2.0): "Sale",
        ("1", -1, 2.0): "Adjustment",
        ("1", -1, -2.0): "Adjustment",
        ("C1", -1, 2.0): "Cancellation",
        ("C1", 1, 2.0): "Cancellation",
        ("1", 1, 0.0): "Other",
        ("A1", 1, -5.0): "Other",
        ("1", 0, 2.0): "Other",
    }
    raw = frame(
        spark,
        [make_line(invoice_no, quantity=q, unit_price=p) for invoice_no, q, p in cases],
    )
    lines = cleaning.clean_lines(raw)
    assert dict(lines.dtypes) == CLEAN_FIELDS
    classified = lines.select(
        "invoice_no", "quantity", "unit_price", "transaction_type"
    )
    assert {row[:3]: row.transaction_type for row in classified.collect()} == cases


def test_strip_whitespace_removes_only_surrounding_whitespace(spark):
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(WHITE_SPACE)
        == set(filter(str.isspace, map(chr, range(sys.maxunicode)))) - separators
    )
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        *(f"{space}a{space}é{space}" for space in WHITE_SPACE),
        "à",
        "\x1fa",
    ]
    result = create_small_table(spark, zip(texts), "text string").selectExpr(
        "text", strip_whitespace("text")
    )
    assert dict(result.collect()) == {
        text: text and text.strip(WHITE_SPACE) for text in texts
    }


def test_cleaning_writes_compressed_output(spark, tmp_path):
    raw = frame(spark, [make_line(i % 500, day=i % 500) for i in range(1000)])
    lines = ingest.clean(Warehouse(spark, str(tmp_path)), raw)
    assert {name.rpartition(".")[2] for name in lines.inputFiles()} == {"parquet"}
    parts = tmp_path.glob(f"{ingest.CLEAN}/*/{ingest.CLEAN_CSV}/part-*")
    records_by_file = [
        gzip.decompress(part.read_bytes()).decode().splitlines() for part in parts
    ]
    assert {records[0] for records in records_by_file} == {",".join(CLEAN_FIELDS)}
    assert sum(len(records) - 1 for records in records_by_file) == lines.count() == 500


def test_export_records_get_first_matching_verdict(spark, odd_dir):
    parsed = sorted(
        exports.parse_records(read_export_records(spark, odd_dir)).collect()
    )
    assert [(r.verdict, r.field_name) for r in parsed] == [
        case[1:] for case in made_up.LABELLED_RECORDS
    ]
    quoted, empty, signed = parsed[4:7]
    assert (quoted.description, quoted.customer_id) == ('A, "B" \\', 7)
    assert (empty.description, empty.customer_id) == (None, None)
    assert (signed.description, signed.quantity, signed.unit_price) == ("NA", -7, -3.0)
