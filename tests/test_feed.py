"""Tests for incremental and streaming jobs under restarts, duplicates and out-of-order delivery."""

from pathlib import Path

import pytest

from tests import made_up
from tests.made_up import MONDAY, frame, make_line
from tillroll.sources import files
from tillroll.sources.schemas import CLEAN_FIELDS, FEED_FIELDS
from tillroll.sources.tables import INVOICE_FEED, stream_invoice_feed
from tillroll.streaming.arrivals import ArrivalStream
from tillroll.streaming.lines import CleanLineStream
from tillroll.streaming.sales import DailySalesStream


def write_feed_batch(data_dir, batch_id, messages):
    made_up.write_rows(
        data_dir / INVOICE_FEED / f"{batch_id}.parquet", messages, FEED_FIELDS
    )


def as_messages(lines):
    return [
        row | {"message_id": i, "received_at": MONDAY} for i, row in enumerate(lines)
    ]


def split_into_two_batches(feed, out_of_order):
    if out_of_order:
        return feed[::2], feed[1::2]
    cutoff = sorted(message["received_at"] for message in feed)[len(feed) // 2]
    return [
        [m for m in feed if (m["received_at"] > cutoff) == is_after]
        for is_after in (False, True)
    ]


@pytest.fixture
def failing_tables(monkeypatch):
    """Return a mutable set of tables whose batches fail after the write, just before the commit."""
    tables, original_touch = set(), files.touch

    def failing_touch(spark, path):
        if Path(path).parents[1] in tables:
            raise OSError("stopped on purpose")
        original_touch(spark, path)

    monkeypatch.setattr(files, "touch", failing_touch)
    return tables


def test_replaying_completed_batch_is_idempotent(spark, tmp_path):
    class FailingArrivalStream(ArrivalStream):
        def _apply(self, batch_id, changes):
            super()._apply(batch_id, changes)
            if batch_id == 2:
                raise OSError("stopped on purpose")

    for i, day in enumerate([1, 0, 2]):
        write_feed_batch(tmp_path, i, as_messages([make_line("1", day=day)]))
    feed = stream_invoice_feed(spark, str(tmp_path), files_per_batch=1)
    output_dir = str(tmp_path / "out")
    with pytest.raises(Exception, match="stopped on purpose"):
        FailingArrivalStream(spark, output_dir).catch_up(feed)
    assert ArrivalStream(spark, output_dir).catch_up(feed).collect() == [(MONDAY, 1)]


def test_streamed_transactions_match_clean_schema(spark, tmp_path):
    write_feed_batch(tmp_path, 1, as_messages([make_line(), make_line()]))
    table = CleanLineStream(spark, str(tmp_path / "out")).catch_up(
        stream_invoice_feed(spark, str(tmp_path))
    )
    assert (dict(table.dtypes), table.count()) == (CLEAN_FIELDS, 1)


def test_hot_keys_are_deduplicated_per_task_before_state_store(spark, tmp_path):
    hot_line = made_up.make_edge_case_history()[0] | {
        "description": None,
        "quantity": 1,
        "unit_price": 2.0,
    }
    same_invoice = [hot_line | {"stock_code": f"part {i}"} for i in range(300)]
    write_feed_batch(tmp_path, 1, as_messages([hot_line] * 3000 + same_invoice))
    job = DailySalesStream(spark, str(tmp_path / "output"))

    query = job.start(stream_invoice_feed(spark, str(tmp_path)), availableNow=True)
    query.awaitTermination()

    dedupe_ops = [
        op
        for op in query.recentProgress[0].stateOperators
        if op.operatorName == "dedupe"
    ]
    assert [op.customMetrics["numDroppedDuplicateRows"] for op in dedupe_ops] == [0, 0]
    assert job.table().select("line_count", "invoices", "net_amount").collect() == [
        (301, 1, 602.0)
    ]
