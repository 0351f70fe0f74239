"""Test that streaming jobs recover from failures and are independent of batch boundaries."""

import os
from contextlib import contextmanager
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from quayline.learning import live_rates
from quayline.queries import streams_sql
from quayline.schema.tables import TABLES
from quayline.sources.inputs import Inputs
from quayline.sources.store import Snapshot, Store
from quayline.streaming import (
    carrier_delays,
    csv_ingest,
    demand_load,
    feed_validation,
    feedback,
    order_matching,
    reorder_alerts,
    shipment_tracking,
)
from quayline.streaming.backfill import LandingZone, backfill
from quayline.streaming.runner import read_feed_stream, read_register_stream
from quayline.streaming.state import UpsertTable, compact_small_folders
from tests.support import (
    query_duckdb,
    assert_rows,
    assert_tables_equal,
    day,
    make_feed_df,
    make_df,
    noon,
    make_register_df,
    parametrize_query_runs,
    make_table_df,
    collect_tuples,
)


def event(day_number, status=None):
    ids = {"shipment_id": "S", "order_id": "P", "shipping_carrier": "Fast"}
    return {**ids, "event_timestamp": noon(day_number), "status": status}


def write_landing_batch(df, folder):
    df.coalesce(1).write.mode("append").parquet(str(folder))
    return str(folder)


@contextmanager
def crashing(store, published):
    """Fail the store's next micro-batch just before or after its snapshot is published."""
    original_publish = Snapshot.publish

    def failing_publish(snapshot, **report):
        if snapshot.store is not store or not snapshot.progress:
            return original_publish(snapshot, **report)
        if published:
            original_publish(snapshot, **report)
        raise OSError("a crash made up for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Snapshot, "publish", failing_publish)
        yield


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
@pytest.mark.parametrize(
    ("job", "table"),
    [
        (feed_validation, feed_validation.QUARANTINE),
        (shipment_tracking, shipment_tracking.TRACKING),
    ],
    ids=["stateless", "stateful"],
)
def test_failed_batch_is_applied_exactly_once(
    spark, store, tmp_path, job, table, published
):
    feed_stream = read_feed_stream(
        spark, write_landing_batch(make_feed_df(spark, event(1)), tmp_path / "feed")
    )
    with crashing(store, published):
        job.start(feed_stream, store).awaitTermination()
    job.start(feed_stream, store).awaitTermination()
    assert collect_tuples(store.current().read(table), "shipment_id") == [("S",)]


@pytest.mark.parametrize("deliveries", [1, 7])
@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (demand_load, demand_load.TABLE, streams_sql.STREAM_DEMAND_LOAD),
        (reorder_alerts, reorder_alerts.ALERTS, streams_sql.STREAM_REORDER_ALERTS),
    ],
    ids=["demand", "alerts"],
)
def test_results_are_unaffected_by_batching_and_crash_recovery(
    spark, data_dirs, tmp_path, job, table, statement, deliveries
):
    inputs = Inputs(spark, data_dirs["small"])
    store = inputs.copy_store(str(tmp_path / "store"), "product")
    landing_zone = LandingZone.of_rows(
        inputs.feed().select(*job.FEED_INPUT), str(tmp_path / "in"), deliveries
    )
    feed_stream = read_feed_stream(spark, landing_zone.path)
    with crashing(store, published=deliveries > 1):
        backfill(lambda: job.start(feed_stream, store), landing_zone)
    backfill(lambda: job.start(feed_stream, store), landing_zone)
    expected = query_duckdb(data_dirs["small"], statement)
    assert list(store.current().progress.values()) == [deliveries - 1]
    assert_tables_equal(
        store.current().read(table).select(expected.column_names).toArrow(), expected
    )


def test_sql_returns_one_row_per_shipment_across_micro_batches(spark, store, tmp_path):
    for day_number, status in ((3, "delivered"), (1, None), (2, "delayed")):
        folder = write_landing_batch(
            make_feed_df(spark, event(day_number, status)), tmp_path / "feed"
        )
    shipment_tracking.start(
        read_feed_stream(spark, folder, batch_bytes=1), store
    ).awaitTermination()
    snapshot = store.current()
    columns = "status, first_event, last_event, ever_delayed"
    assert snapshot.progress == {"shipment_tracking": 2}
    assert snapshot.table_names() == ["shipment_tracking"]
    tracking_df = snapshot.sql(f"SELECT {columns} FROM shipment_tracking")
    assert collect_tuples(tracking_df) == [("delivered", noon(1), noon(3), True)]


def test_late_event_updates_only_its_own_windows(spark, store, tmp_path):
    folder = write_landing_batch(make_feed_df(spark, event(10)), tmp_path / "feed")
    query = carrier_delays.start(
        read_feed_stream(spark, folder), store, "0 seconds", window_days=2
    )
    try:
        query.processAllAvailable()
        write_landing_batch(make_feed_df(spark, event(9, "delayed"), event(10)), folder)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        store.current().read(carrier_delays.WINDOWS).drop("shipping_carrier"),
        [(day(8), 1, 1, 1.0), (day(9), 1, 1, 1.0), (day(10), 1, 0, 0.0)],
    )


def test_buffered_events_match_order_arriving_after_restart(spark, store, tmp_path):
    events_path = write_landing_batch(
        make_feed_df(spark, event(1), event(2), event(5), event(6)), tmp_path / "feed"
    )
    for batch in ([], [{"po_id": "P", "po_date": day(2)}] * 2):
        orders_path = write_landing_batch(
            make_register_df(spark, *batch), tmp_path / "register"
        )
        streams = read_register_stream(spark, orders_path), read_feed_stream(
            spark, events_path
        )
        order_matching.start(*streams, store, max_days=3).awaitTermination()
    matches_df = store.current().read(order_matching.MATCHES)
    assert_rows(matches_df.select("days_since_order"), [(0,), (3,)])


def test_ingests_late_file_with_old_modification_time(store, tmp_path):
    folder = tmp_path / "landing" / "demand"
    folder.mkdir(parents=True)
    for name, mtime in (("fresh", 1_700_000_000), ("delayed", 1_600_000_000)):
        (folder / f"{name}.csv").write_text(f"sku_id\n{name}\n")
        os.utime(folder / f"{name}.csv", (mtime, mtime))
        csv_ingest.start(str(folder.parent), store).awaitTermination()
    assert_rows(
        store.current().read("raw_demand").select("sku_id"), [("fresh",), ("delayed",)]
    )


def test_upsert_table_keeps_latest_row_per_key(spark, store):
    table = UpsertTable("_t", {"id": "string", "age": "bigint"}, ["id"], ["age"])
    snapshot = store.current()
    for rows in ([("a", 1), ("b", 1)], [("a", 3)], [("a", 2)]):
        snapshot = table.upsert(snapshot, make_df(spark, "id string, age bigint", rows))
    assert_rows(table.read(snapshot), [("a", 3), ("b", 1)])
    assert_rows(
        table.rows_for(snapshot, make_df(spark, "id string", [("a",)])), [("a", 3)]
    )
    (compacted_folder,) = (
        compact_small_folders(snapshot, "_t", count=3).tables["_t"].folders
    )
    assert_rows(
        spark.read.parquet(compacted_folder).select("id", "age"), [("a", 3), ("b", 1)]
    )


def test_compacts_appended_folders_by_generation_without_data_loss(spark, store):
    snapshot, folder_counts = store.current(), []
    for row_id in range(5):
        batch = store.stage("t", make_df(spark, "id bigint", [(row_id,)]))
        snapshot = compact_small_folders(
            snapshot.with_appended({"t": batch}), "t", count=2
        )
        folder_counts.append(len(snapshot.tables["t"].folders))
    assert folder_counts == [1, 1, 2, 1, 2]
    assert_rows(snapshot.read("t"), [(row_id,) for row_id in range(5)])


SAFETY_STOCK_COLUMNS = "warehouse_id sku_id safety_stock"


def compute_expected_decisions(feed_df):
    model_df = live_rates.update_model(
        live_rates.deduplicate_observations(live_rates.extract_facts(feed_df))
    )
    inventory_df = make_table_df(
        feed_df.sparkSession, "inventory", SAFETY_STOCK_COLUMNS, ("W", "A", 1)
    )
    return sorted(
        collect_tuples(
            live_rates.derive_decisions(model_df, inventory_df),
            "decision",
            "subject",
            "advice",
        )
    )


class TestLearningLoop:
    @parametrize_query_runs("learning_feedback_loop")
    def test_incremental_learning_matches_full_recompute(self, spark, run):
        snapshot = Store(spark, f"{run.out_dir}/store").current()
        observations_df = snapshot.read(feedback.OBSERVATIONS)
        expected_df = live_rates.derive_decisions(
            live_rates.update_model(observations_df), snapshot.read("inventory")
        )
        assert_tables_equal(run.result, expected_df.toArrow())

    @parametrize_query_runs("learning_feedback_loop")
    def test_forecast_is_exponentially_weighted_mean_of_first_daily_readings(self, run):
        # The "awkward" dataset ends in June 2020, except for an outlier date in the next year.
        date_filter = (
            "date < '2021-01-01'" if "awkward" in run.data_dir.name else "true"
        )
        expected = run.ask(f"""
            WITH sales AS (
                SELECT sku_id, date, first(units_sold ORDER BY row_seq NULLS FIRST) AS units
                FROM (FROM stored_demand UNION ALL BY NAME FROM supply_feed)
                WHERE units_sold >= 0 AND sku_id IS NOT NULL AND date IS NOT NULL AND {date_filter}
                GROUP BY ALL)
            SELECT sku_id, sum(weight * units) / sum(weight) AS mean
            FROM (SELECT *, 0.5 ^ ((max(date) OVER (PARTITION BY sku_id) - date) / 60) AS weight
                  FROM sales)
            GROUP BY sku_id""")
        forecasts = {
            row["subject"]: row["value"]
            for row in run.rows
            if row["decision"] == "demand_forecast"
        }
        assert forecasts == pytest.approx(
            {row["sku_id"]: row["mean"] for row in expected}
        )

    def test_derives_decisions_from_observations(self, spark):
        lane = {
            "origin_lat": 1.5,
            "origin_lng": 2.5,
            "destination_lat": 3,
            "destination_lng": 4,
        }
        rows = [
            {
                **lane,
                **{"date": day(n), "sku_id": "A", "units_sold": 10 * (n % 2)},
                **{"po_id": f"P{n}", "vendor_id": "V", "inspection_results": "fail"},
                **{"po_date": day(n), "promised_delivery_date": day(n + 9)},
                **{"shipment_id": f"S{n}", "status": "delivered"},
                "shipping_carrier": "Slow" if n % 2 else "Timely",
                "estimated_delivery_date": day(n + 2),
                "actual_delivery_date": day(n + 2 + n % 2),
            }
            for n in range(1, 9)
        ]
        assert compute_expected_decisions(make_feed_df(spark, *rows, *rows)) == [
            ("demand_forecast", "A", None),
            ("route_priority", "1,2 to 3,4", "Timely"),
            ("safety_buffer", "A", "raise"),
            ("vendor_alert", "V", "quality"),
        ]

    def test_alert_expires_for_inactive_vendor(self, spark):
        failures = [
            {
                "po_id": f"P{n}",
                "vendor_id": vendor,
                "po_date": po_date,
                "inspection_results": "fail",
            }
            for vendor, po_date in (
                ("former", day(1).replace(year=2020)),
                ("current", day(1)),
            )
            for n in range(9)
        ]
        assert compute_expected_decisions(make_feed_df(spark, *failures)) == [
            ("vendor_alert", "current", "quality")
        ]

    @pytest.mark.parametrize(
        "orders, alerts", [(1, []), (9, [("vendor_alert", "V", "late")])]
    )
    def test_lateness_is_counted_per_order_not_per_parcel(self, spark, orders, alerts):
        order = {"vendor_id": "V", "po_date": day(1), "promised_delivery_date": day(5)}
        parcels = [
            {
                **order,
                "po_id": f"P{order_number}",
                "status": "delivered",
                "actual_delivery_date": day(n),
            }
            for order_number in range(orders)
            for n in range(5, 15)
        ]
        assert compute_expected_decisions(make_feed_df(spark, *parcels)) == alerts

    @pytest.mark.parametrize(
        "held, advice", [(None, "raise"), (25, "keep"), (90, "lower")]
    )
    def test_advice_uses_latest_reported_safety_stock(self, spark, held, advice):
        order = {"po_id": "P", "po_date": day(1), "promised_delivery_date": day(10)}
        readings = [
            {"date": day(1), "units_sold": 0, "safety_stock": held and 1},
            {"date": day(2), "units_sold": 10, "safety_stock": held},
        ]
        rows = [
            {**order, **row, "sku_id": "A", "warehouse_id": "W"} for row in readings
        ]
        assert ("safety_buffer", "A", advice) in compute_expected_decisions(
            make_feed_df(spark, *rows)
        )

    def test_batch_defers_future_dated_rows_and_writes_only_updated_series(
        self, spark, store, tmp_path
    ):
        sales = [
            (sku, day(1) - timedelta(days_ago), 10)
            for sku in "ABC"
            for days_ago in range(100)
        ]
        store.current().with_created(TABLES.values()).publish()
        store.replace_table(
            "demand", make_table_df(spark, "demand", "sku_id date units_sold", *sales)
        )
        feedback.bootstrap_model(store)
        before = store.current()
        future_row = {"sku_id": "A", "date": date(2031, 1, 1), "units_sold": 500}
        feed_df = make_feed_df(
            spark, future_row, {"sku_id": "D", "date": day(1), "units_sold": 7}
        )
        feedback.start(
            read_feed_stream(spark, write_landing_batch(feed_df, tmp_path / "feed")),
            store,
        ).awaitTermination()

        after = store.current()
        forecasts = dict(
            collect_tuples(feedback.get_current_decisions(after), "subject", "value")
        )
        assert forecasts == pytest.approx({"A": 10, "B": 10, "C": 10, "D": 7})
        assert collect_tuples(after.read(feedback.DEFERRED_OBSERVATIONS), "value") == [
            (500,)
        ]
        written_df = spark.read.parquet(after.tables[feedback.MODEL.name].folders[-1])
        assert collect_tuples(written_df, "subject") == [("D",)]
        assert after.tables[feedback.DECISIONS] == before.tables[feedback.DECISIONS]

    def test_deduplicates_observations_with_one_shuffle_and_no_sort(
        self, spark, capsys
    ):
        sales = [
            {"sku_id": "A", "date": day(n // 10), "units_sold": n}
            for n in (10, 11, 20, 21)
        ]
        existing_df = live_rates.extract_facts(make_feed_df(spark, sales[0]))
        new_df = live_rates.deduplicate_observations(
            live_rates.extract_facts(make_feed_df(spark, *sales)), existing_df
        )
        new_df.explain()
        plan = capsys.readouterr().out
        assert plan.count("Exchange") == 1 and "Sort" not in plan
        assert collect_tuples(new_df, "day", "value") == [(day(2), 20)]

    def test_deferred_observations_are_added_to_batch_when_due(self, spark, store):
        def stage_dates(*dates):
            return store.stage(
                "days", make_df(spark, "day date", [(d,) for d in dates])
            )

        future_date = date(2031, 1, 1)
        snapshot = store.current().with_tables(
            {feedback.DEFERRED_OBSERVATIONS: stage_dates(day(2), future_date)}
        )
        new_batch = stage_dates(day(1))
        current_day = (day(1) - date(1970, 1, 1)).days
        due, future = feedback._split_due_and_future(snapshot, new_batch, current_day)
        assert set(new_batch.folders) < set(due.folders)
        assert_rows(due.read(spark), [(day(1),), (day(2),)])
        assert_rows(future.read(spark), [(future_date,)])

    def test_current_day_estimate_ignores_volume_spikes_and_outlier_dates(self):
        daily_counts = dict.fromkeys(range(365), 900)
        outlier_counts = dict.fromkeys(range(3_000, 4_000), 1)
        assert (
            live_rates.estimate_current_day(
                {**daily_counts, 9: 10**9, **outlier_counts}
            )
            == 364
        )

    def test_forecast_beats_naive_baseline_on_holdout(self, spark, data_dirs):
        facts_df = live_rates.extract_facts(Inputs(spark, data_dirs["medium"]).feed())
        sales_df = live_rates.deduplicate_observations(facts_df).filter(
            "topic = 'sales'"
        )
        model_df = live_rates.update_model(sales_df.filter("day < '2021-06-01'"))
        holdout_df = sales_df.filter("day >= '2021-06-01'").join(model_df, "subject")
        mae_exprs = "avg(abs(value - total / weight))", "avg(abs(value - latest))"
        model_mae, naive_mae = holdout_df.selectExpr(*mae_exprs).first()
        assert model_mae < 0.95 * naive_mae
