"""Tests that task retries and resumed jobs do not duplicate or double-count rows."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quayline.plans.checks import run_check
from quayline.schema.rules import positive
from quayline.sources.csv_tables import CsvFolder
from quayline.sources.store import OUTCOME, Store
from quayline.streaming.backfill import LandingZone
from tests.support import assert_rows

NUM_ROWS = 1_000


@pytest.fixture
def flaky(spark):
    """Return a DataFrame of IDs whose tasks fail on their first attempt after emitting all rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost executor, made up for the test")

    return spark.range(0, NUM_ROWS, numPartitions=2).mapInArrow(fail_once, "id bigint")


def test_staged_rows_are_counted_once(spark, flaky, tmp_path):
    store = Store(spark, str(tmp_path / "a store, 100% new"))
    output = store.stage_by_outcome(
        "ids", flaky.withColumn(OUTCOME, F.lit("kept")), ["kept"]
    )
    assert output.counts == {"kept": NUM_ROWS}
    assert output.table("kept").read(spark).count() == NUM_ROWS


def test_written_and_checked_rows_are_counted_once(spark, flaky, tmp_path):
    folder = CsvFolder(spark, str(tmp_path))
    assert folder.overwrite("ids", flaky) == folder.read("ids").count() == NUM_ROWS
    findings = run_check(flaky, [positive("id")], str(tmp_path / "findings"))
    assert (findings.checked_rows, findings.counts) == (NUM_ROWS, {"bounds:id": 1})
    assert_rows(findings.violations, [(0, "bounds:id")])


def test_interrupted_backfill_resumes_with_remaining_batches(spark, tmp_path):
    df = spark.range(NUM_ROWS).toDF("row_seq")
    assert LandingZone.of_rows(df, str(tmp_path)).deliver_next()
    resumed_zone = LandingZone.of_rows(df, str(tmp_path))
    assert [resumed_zone.deliver_next() for _ in range(3)] == [True, True, False]
    landed_df = spark.read.parquet(resumed_zone.path, recursiveFileLookup=True)
    assert_rows(landed_df, [(number,) for number in range(NUM_ROWS)])
