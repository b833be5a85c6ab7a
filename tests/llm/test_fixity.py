"""Fixity tests using synthetic archives and simulated corruption."""

import gzip
import hashlib
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import generate_text, with_conflicting_columns
from tillroll.llm import fixity, warc
from tillroll.sources.tables import create_small_table

REPLICAS = ("a", "b", "c")


def make_warc_record(record_id, body=None):
    body = generate_text(record_id, 30).encode() if body is None else body
    headers = b"WARC-Record-ID: <%d>\r\nWARC-Target-URI: http://example.org/%d" % (
        record_id,
        record_id,
    )
    return b"WARC/1.0\r\n%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        headers,
        len(body),
        body,
    )


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def make_archives_df(spark, rows):
    return create_small_table(
        spark, rows, "replica string, archive string, content binary"
    )


def collect_findings(df):
    return {
        (row.archive, row.replica, row.finding, row.record_id) for row in df.collect()
    }


FRAGMENTS = st.sampled_from(
    [make_warc_record(1), make_warc_record(2)[:70], gzip.compress(make_warc_record(3))]
)


@given(st.lists(FRAGMENTS | st.binary()))
def test_records_cover_every_byte(parts):
    content, position = b"".join(parts), 0

    for offset, length, digest, *_ in warc.split_records(content):
        assert offset == position and length > 0
        assert digest == hashlib.sha256(content[offset : offset + length]).hexdigest()
        position += length
    assert position == len(content)


def test_nested_record_is_parsed_as_body():
    assert [
        record[3]
        for record in warc.split_records(make_warc_record(1, make_warc_record(2)))
    ] == ["<1>"]


def test_locates_corruption_by_traversing_only_mismatched_branches(spark, tmp_path):
    records = [make_warc_record(record_id) for record_id in range(300)]
    compressed = [gzip.compress(record, mtime=0) for record in records]
    offsets = [0, *accumulate(map(len, records))]
    for replica in REPLICAS:
        (tmp_path / replica / "2024").mkdir(parents=True)
        (tmp_path / replica / "one.warc").write_bytes(b"".join(records))
        (tmp_path / replica / "2024/two.warc.gz").write_bytes(b"".join(compressed))
    (tmp_path / "a/one.warc").write_bytes(flip_bit(b"".join(records), offsets[201] - 9))
    corrupted = [*compressed[:7], flip_bit(compressed[7], 50), *compressed[8:]]
    (tmp_path / "c/2024/two.warc.gz").write_bytes(b"".join(corrupted))
    archives_df = warc.read_replicas(
        spark, {name: str(tmp_path / name) for name in REPLICAS}
    )

    forest = fixity.MerkleForest.build(
        archives_df, REPLICAS, range_bytes=1024, fan_out=10
    )
    result = fixity.locate_corruption(forest).orderBy("replica").collect()

    assert (
        len(forest.levels) == 3
        and forest.roots.select("digest").distinct().count() == 4
    )
    assert forest.disputed_records().count() < 40
    assert [
        (row.archive, row.finding, row.record_id, row.repair_from) for row in result
    ] == [
        ("one.warc", "altered", "<200>", "b"),
        ("2024/two.warc.gz", "altered", "<7>", "a"),
    ]
    assert (result[0].offset, result[0].length) == (offsets[200], len(records[200]))


def test_detects_missing_unexpected_and_moved_records_in_edge_case_rows(spark):
    intact = make_warc_record(1) + make_warc_record(2, b"") + make_warc_record(3)
    large_record = make_warc_record(4, b"x" * 3_000_000)
    variants = {
        "shifted": make_warc_record(2, b"") + make_warc_record(3),
        "cut": intact[:-20],
        "grown": intact + b"junk",
        "null": None,
        "empty": b"",
        "sound": intact,
    }
    rows = [(replica, name, intact) for replica in "ab" for name in variants]
    rows += [("c", name, content) for name, content in variants.items()]
    rows += [(replica, "long", large_record) for replica in REPLICAS]
    rows += [
        rows[0],
        ("a", "stray", make_warc_record(9)),
        (None, "sound", b"x"),
        ("a", None, b"x"),
    ]

    result = fixity.audit(
        with_conflicting_columns(make_archives_df(spark, rows), "digest", "node"),
        REPLICAS,
    )

    moved_df = (
        result.filter("finding = 'moved'")
        .orderBy("offset")
        .select("offset", "found_offset")
    )
    missing_length = len(make_warc_record(1))
    second_length = len(make_warc_record(2, b""))
    assert moved_df.collect() == [
        (missing_length, 0),
        (missing_length + second_length, second_length),
    ]
    assert collect_findings(result) == {
        ("shifted", "c", "missing", "<1>"),
        ("shifted", "c", "moved", "<2>"),
        ("shifted", "c", "moved", "<3>"),
        ("cut", "c", "altered", "<3>"),
        ("grown", "c", "unexpected", None),
        ("stray", "a", "unexpected", "<9>"),
        *(
            (name, "c", "missing", f"<{n}>")
            for name in ("null", "empty")
            for n in (1, 2, 3)
        ),
    }


@pytest.mark.parametrize("replicas", ["ab", "ba"])
def test_tie_break_prefers_first_replica(spark, replicas):
    rows = [
        ("a", "x", make_warc_record(1, b"yes")),
        ("b", "x", make_warc_record(1, b"yet")),
    ]

    result = fixity.audit(make_archives_df(spark, rows), list(replicas))

    assert collect_findings(result) == {("x", replicas[1], "altered", "<1>")}


def test_empty_table(spark):
    assert fixity.audit(make_archives_df(spark, []), REPLICAS).collect() == []


def test_groups_contiguous_moved_records_into_one_incident_listing_all_records(spark):
    records = [make_warc_record(record_id) for record_id in range(60)]
    corrupted = [
        *records[:5],
        *records[6:40],
        flip_bit(records[40], len(records[40]) - 9),
        *records[41:],
    ]
    rows = [
        (name, "one", b"".join(corrupted if name == "b" else records))
        for name in REPLICAS
    ]
    findings_df = fixity.audit(make_archives_df(spark, rows), REPLICAS)

    result = fixity.group_into_incidents(findings_df).orderBy("offset")

    offsets = [0, *accumulate(map(len, records))]
    assert result.select(
        "finding", "record_id", "n_records", "end_offset"
    ).collect() == [
        ("missing", "<5>", 1, offsets[6]),
        ("moved", "<6>", 34, offsets[40]),
        ("unexpected", "<40>", 1, offsets[41] - len(records[5])),
        ("missing", "<40>", 1, offsets[41]),
        ("moved", "<41>", 19, offsets[60]),
    ]
    exploded_df = result.selectExpr("archive", "replica", "inline(records)").select(
        findings_df.columns
    )
    assert sorted(exploded_df.collect(), key=str) == sorted(
        findings_df.collect(), key=str
    )
