"""Streaming results must match batch results across restarts and duplicate deliveries."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from servery import Export, Store
from servery.model.tables import LINE_COLUMNS, Table
from servery.plans.sql import load_sql
from servery.sources.inbox import (
    CHANGE_FILES,
    SNAPSHOT_FILES,
    write_to_inbox,
    stream_files,
)
from servery.streaming.loading import start_loader, start_session_tracker
from servery.streaming.revenue import start_hourly_revenue
from tests.support.datasets import plan_runs
from tests.support.load_model import LoadModel
from tests.support.rows import assert_same_rows, select_columns, rows_of


def first_half(df, order_by="seq"):
    return df.filter(
        f"{order_by} <= {df.selectExpr(f'percentile_approx({order_by}, 0.5)').first()[0]}"
    )


def run_loader(spark, location, store_dir):
    """Load the feed, then the snapshots, over two query runs each; the second run redelivers the first half."""
    export = Export(spark, location)
    changes_dir = f"{store_dir}-changes"
    snapshots_dir = f"{store_dir}-snapshots"
    feed_df = export["change_feed"]
    snapshots_df = export.dataset("session_snapshots")
    deliveries_by_run = [
        [(first_half(feed_df), CHANGE_FILES, changes_dir)],
        [
            (feed_df, CHANGE_FILES, changes_dir),
            (first_half(snapshots_df), SNAPSHOT_FILES, snapshots_dir),
        ],
        [(snapshots_df, SNAPSHOT_FILES, snapshots_dir)],
    ]
    for deliveries in deliveries_by_run:
        for delivery in deliveries:
            write_to_inbox(*delivery)
        store = Store(spark, store_dir, location)
        start_loader(
            store, f"{store_dir}-progress", changes_dir, snapshots_dir, interval=None
        ).awaitTermination()
    return store["change_outcomes"]


def run_tracker(spark, location, store_dir):
    snapshots_df = Export(spark, location).dataset("session_snapshots")
    inbox = f"{store_dir}-snapshots"
    for batch_df in (first_half(snapshots_df), snapshots_df):
        write_to_inbox(batch_df, SNAPSHOT_FILES, inbox)
        store = Store(spark, store_dir, location)
        start_session_tracker(
            store, f"{store_dir}-progress", inbox, interval=None
        ).awaitTermination()
    return store["session_transitions"]


def run_hourly_revenue(spark, location, store_dir):
    """Fail the first query run right after its store commit, so the restart replays that micro-batch."""

    class FailingStore(Store):
        @contextmanager
        def transaction(self):
            with super().transaction() as transaction:
                yield transaction
            raise ConnectionError("lost right after the commit")

    def run_query(store: Store) -> Store:
        stream_df = stream_files(spark, table_spec, inbox)
        start_hourly_revenue(
            store, f"{store_dir}-progress", stream_df, interval=None
        ).awaitTermination()
        return store

    lines_df = Export(spark, location)["item_sales_fact"]
    table_spec = Table(LINE_COLUMNS)
    inbox = f"{store_dir}-lines"
    write_to_inbox(lines_df.filter("isf_guid < '8'"), table_spec, inbox)
    with pytest.raises(StreamingQueryException, match="lost right after the commit"):
        run_query(FailingStore(spark, store_dir))
    write_to_inbox(lines_df.filter("isf_guid >= '8'"), table_spec, inbox)
    return run_query(Store(spark, store_dir))["hourly_revenue"].drop("sale_month")


RUNS = plan_runs(run_loader, run_tracker, run_hourly_revenue, on=["made_up_small"])


@pytest.fixture
def streamed(made_up_small):
    return made_up_small


def assert_frame_matches(df, expected):
    assert_same_rows(rows_of(df), select_columns(expected, *df.columns))


def test_tracker_logs_each_transition_once(runs, streamed):
    store = runs[streamed, run_tracker].store
    model = LoadModel(
        streamed.rows("session_snapshots"), [], streamed.rows("dim_sessions")
    )
    assert_frame_matches(store["session_transitions"], model.transitions)
    assert_frame_matches(store["dim_sessions"], model.sessions.values())


def test_hourly_revenue_counts_each_line_once(runs, streamed):
    runs[streamed, run_hourly_revenue].assert_returns(
        streamed.sql(load_sql("hourly_revenue"))
    )
