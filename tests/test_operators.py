"""Tests for the generic operators, using hand-written rows and Python reference implementations."""

import itertools
import math
import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quayline.operators import (
    dedup,
    graph,
    integrity,
    joins,
    ordering,
    sampling,
    shaping,
)
from quayline.operators.pruning import MAX_SPANS, DateRanges
from quayline.schema import rules
from tests.support import assert_rows, day, make_df, collect_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


class TestShaping:
    def test_project_reports_all_missing_columns(self, spark):
        with pytest.raises(shaping.ColumnMismatchError, match="b, c"):
            shaping.project(make_df(spark, "a string", []), ["a", "b", "c"])

    def test_handles_special_characters_in_column_names(self, spark):
        df = make_df(
            spark, "Unit no. string, a`b double", [("x", math.nan), (None, 1.0)]
        )
        cleaned_df = shaping.drop_nulls(shaping.nan_to_null(df), ["Unit no."])
        assert_rows(
            shaping.project_existing(cleaned_df, ["a`b", "absent", "Unit no."]),
            [(None, "x")],
        )

    def test_defaults_fill_missing_columns_but_not_nulls(self, spark):
        df = make_df(spark, "extra string, held bigint", [("x", None)])
        columns = dict.fromkeys(("held", "safety", "other"), "bigint")
        assert_rows(
            shaping.conform_to_schema(df, columns, {"held": 0, "safety": 0}),
            [(None, 0, None)],
        )

    def test_fill_preserves_zero_and_adds_missing_column(self, spark):
        df = shaping.fill_nulls(
            make_df(spark, "days bigint", [(0,), (None,)]), "absent", 1
        )
        filled_df = shaping.fill_missing_column(
            shaping.fill_missing_column(df, "days", F.lit(9)), "new", F.lit(5)
        )
        assert_rows(filled_df, [(0, 5), (9, 5)])

    def test_to_dates_uses_pattern_and_raises_on_unparseable_text(self, spark):
        df = make_df(spark, "sent string", [("01/02/2021",), (None,)])
        assert_rows(
            shaping.to_dates(df, ["sent", "absent"], "MM/dd/yyyy"), [(day(2),), (None,)]
        )
        with pytest.raises(
            PySparkException, match="Unreadable value in sent: 01/02/2021"
        ):
            shaping.to_dates(df, ["sent"]).collect()


class TestDuplicates:
    @pytest.fixture
    def reports(self, spark):
        rows = [
            (3, "a", None),
            (1, "a", 10),
            (2, None, None),
            (5, None, 7),
            (4, "a", None),
        ]
        return make_df(spark, "seq bigint, id string, cost bigint", rows)

    def test_dedup_keeps_whole_rows_and_groups_null_keys(self, reports):
        first_df = dedup.keep_first(reports, ["id"], ["seq"], rows=F.count("*"))
        assert_rows(first_df, [(1, "a", 10, 3), (2, None, None, 2)])
        assert_rows(
            dedup.keep_last(reports, ["id"], ["seq"]), [(4, "a", None), (5, None, 7)]
        )

    def test_counts_duplicates_by_key_or_all_columns(self, reports):
        assert_rows(dedup.count_duplicates(reports, ["id"]), [(3,)])
        assert_rows(dedup.count_duplicates(reports.drop("seq")), [(1,)])

    def test_sample_contains_earliest_duplicates(self, reports):
        sample_df = dedup.first_duplicate_rows(reports, ["id"], ["seq"], 2)
        assert_rows(sample_df.select("sample_position", "seq"), [(1, 3), (2, 4)])

    def test_exact_duplicates_must_match_on_microseconds_and_nulls(self, spark):
        noon = datetime(2021, 1, 1, 12)
        later = datetime(2021, 1, 1, 12, 0, 0, 1)
        df = make_df(
            spark,
            "seq bigint, a string, b string, size double, seen timestamp_ntz",
            [
                (1, "", None, 0.0, noon),
                (2, None, "", 0.0, noon),
                (3, "", None, 0.0, later),
                (4, "", None, -0.0, noon),
            ],
        )
        assert_rows(
            dedup.rank_exact_duplicates(df, "seq"),
            [(1, 1, 1), (2, 2, 1), (3, 3, 1), (4, 1, 2)],
        )


class TestJoins:
    def test_enrich_fans_out_matches_null_keys_and_suffixes_shared_columns(self, spark):
        left_df = make_df(
            spark, "id string, note string", [("a", "l1"), (None, "l2"), ("b", "l3")]
        )
        right_df = make_df(
            spark, "id string, note string", [("a", "r1"), ("a", "r2"), (None, "r3")]
        )
        joined_df = joins.enrich(left_df, right_df, ["id"])
        assert joined_df.columns == ["id", "note_x", "note_y"]
        expected = [
            ("a", "l1", "r1"),
            ("a", "l1", "r2"),
            (None, "l2", "r3"),
            ("b", "l3", None),
        ]
        assert_rows(joined_df, expected)

    def test_filters_apply_sequentially_and_never_match_nulls(self, spark):
        pairs = [("a", "a"), ("a", "?"), ("?", "?"), (None, "a"), ("", "a")]
        df = make_df(spark, "sku string, vendor string", pairs)
        lookup_df = make_df(spark, "id string", [("a",), ("a",), (None,)])
        allowed = {"sku": lookup_df, "absent": lookup_df, "vendor": lookup_df}
        assert_rows(joins.filter_allowed_values(df, allowed), [("a", "a")])
        assert_rows(joins.count_orphans(df, allowed), [("sku", 3), ("vendor", 1)])


class TestIntegrity:
    def test_bounds_are_inclusive_and_nulls_violate_only_required(self, spark):
        validation_rules = [
            rules.between("rate", 0, 1),
            rules.positive("rate"),
            rules.one_of("grade", "it's ok"),
            *rules.required("grade"),
        ]
        values = [(1.0, "it's ok"), (0.0, "It's ok"), (1.01, "it's ok"), (None, None)]
        checked_df = integrity.with_violated_rules(
            make_df(spark, "rate double, grade string", values), validation_rules
        )
        assert [
            violations for (violations,) in collect_tuples(checked_df, "broken_rules")
        ] == [
            None,
            "allowed:grade,bounds:rate",
            "bounds:rate",
            "required:grade",
        ]

    def test_not_before_accepts_date_on_same_day_as_timestamp(self, spark):
        event_time = datetime(2021, 1, 1, 10)
        df = make_df(
            spark,
            "event timestamp_ntz, done date",
            [(event_time, day(1)), (event_time, date(2020, 12, 31))],
        )
        violation_flags_df = df.select(rules.not_before("done", "event").is_broken())
        assert collect_tuples(violation_flags_df) == [(False,), (True,)]

    def test_audit_times_are_in_utc(self):
        local_time = datetime(2021, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
        assert integrity.resolve_audit_time(local_time) == datetime(2021, 1, 1, 10)


class TestOrdering:
    def test_positions_are_consecutive_across_partitions_with_nulls_last(self, tuned):
        names = [f"ART-{number}" for number in range(60)] + ["～", "\U0001f69a"]
        df = make_df(
            tuned(NO_COALESCE_CONF), "name string", [(name,) for name in [None, *names]]
        )
        numbered_df = ordering.with_position(df, ["name"], "position")
        assert collect_tuples(numbered_df) == list(
            enumerate([*sorted(names), None], start=1)
        )

    @pytest.mark.parametrize("blocks", [1, 7])
    def test_running_aggregates_are_independent_of_block_count(self, spark, blocks):
        rng = random.Random(1)
        keys = ["hot", "hot", "b", None]
        rows = [(n**3, rng.choice(keys), rng.randint(1, 99)) for n in range(90)]
        expected = []
        for seq, key, size in rows:
            preceding = [row[2] for row in rows if row[1] == key and row[0] < seq]
            expected.append(
                (seq, key, size, sum(preceding), max(preceding, default=None))
            )

        df = make_df(spark, "seq bigint, key string, size bigint", rows)
        size = F.col("size")
        result_df = ordering.with_running_aggregates(
            ordering.with_blocks(df, F.col("seq"), blocks),
            ["key"],
            ["seq"],
            total=ordering.running_sum(size),
            most=ordering.running_max(size),
        )
        assert_rows(result_df, expected)


def test_stratified_sample_depends_on_seed_not_row_order(spark):
    rows = [(f"id{n}", "big" if n < 195 else None) for n in range(200)]

    def collect_sample(input_rows, seed):
        df = make_df(spark, "id string, kind string", input_rows)
        return set(
            collect_tuples(sampling.stratified_sample(df, ["kind"], "id", 10, seed))
        )

    sampled_rows = collect_sample(rows, 1)
    assert Counter(kind for _, kind in sampled_rows) == {"big": 20, None: 1}
    assert sampled_rows == collect_sample(rows[::-1], 1) != collect_sample(rows, 2)


def test_date_ranges_isolate_outliers_and_cover_all_dates(spark):
    def compute_spans(epoch_days):
        df = make_df(spark, "number bigint", [(epoch_day,) for epoch_day in epoch_days])
        return DateRanges.of(
            df.selectExpr("date_from_unix_date(number) AS day"), "day"
        ).spans

    assert compute_spans([18_003, 0, 18_000, None]) == [(0, 0), (18_000, 18_003)]
    sparse_days = [number**2 for number in range(40)]
    spans = compute_spans(sparse_days)
    assert len(spans) == MAX_SPANS
    assert all(
        any(start <= epoch_day <= end for start, end in spans)
        for epoch_day in sparse_days
    )


class TestGraphs:
    def test_connected_components_handles_chain_and_star_graphs(self, spark):
        chain = [(n, n + 1) for n in range(40)]
        star = [(100, n) for n in range(101, 140)]
        edges_df = make_df(
            spark, "source bigint, target bigint", [*chain, *star, (500, 500)]
        )
        components_df = (
            graph.connected_components(edges_df)
            .groupBy("component")
            .agg(F.collect_list("node"))
        )
        members = sorted(sorted(nodes) for _, nodes in collect_tuples(components_df))
        assert members == [list(range(41)), list(range(100, 140))]

    def test_shortest_paths_match_floyd_warshall(self, spark):
        rng, nodes = random.Random(2), range(9)
        pairs = rng.sample(list(itertools.permutations(nodes, 2)), 18)
        edge_costs = {pair: float(rng.randrange(6)) for pair in pairs}
        min_costs = dict(edge_costs)
        for via, source, target in itertools.product(nodes, repeat=3):
            if (
                source != target
                and (source, via) in min_costs
                and (via, target) in min_costs
            ):
                via_cost = min_costs[source, via] + min_costs[via, target]
                min_costs[source, target] = min(
                    via_cost, min_costs.get((source, target), math.inf)
                )

        schema = "source bigint, target bigint, cost double"
        edges_df = make_df(
            spark, schema, [(*pair, cost) for pair, cost in edge_costs.items()]
        )
        paths_df = graph.shortest_paths(edges_df)
        assert_rows(
            paths_df,
            [(*pair, cost, edge_costs.get(pair)) for pair, cost in min_costs.items()],
        )
