"""Tests for URL rule matching and exact Bloom cascade membership within a known key universe."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quayline.llm import queries, queries_sql
from quayline.llm.bloom_cascade import BloomCascade
from quayline.llm.url_filter import keep_allowed, with_verdict
from tests.llm.corpus import assert_matches_sql
from tests.support import assert_rows, make_df

RULES = [
    *queries.URL_RULES,
    ("allow", "Both.Test", None),
    ("block", "both.test", ""),
    ("allow", "a.tie", "/"),
    ("block", "tie", "/ab"),
    (None, "net", "/"),
    ("block", None, "/"),
]

# These URLs are synthetic.
URL_CASES = [
    (
        "http://A.Example.ORG/es/1?x#y",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/19", "example.org", "/en/19", "example.org/en/1", "block"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("x://com/de/?u=http://b.org/", "com", "/de/", "com/de/", "block"),
    ("x://com/de/?u=http://b.org/", "com", "/de/", "com/de/", "block"),
    ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
    (
        "http://a.com/de/\n" + "x" * 50_000,
        "a.com",
        "/de/\n" + "x" * 50_000,
        "com/de/",
        "block",
    ),
    ("http://both.test", "both.test", "", "both.test", "block"),
    ("http://a.tie/ab", "a.tie", "/ab", "a.tie/", "allow"),
    ("http://a.net/", "a.net", "/", None, "allow"),
    (":///de/", "", "/de/", None, "allow"),
    ("a.com/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def rules_of(spark, rules):
    return make_df(spark, "verdict string, host string, path string", rules)


def make_pages_df(spark):
    return make_df(spark, "url string", [row[:1] for row in URL_CASES])


def test_cascade_eliminates_false_positives_of_first_filter(spark):
    universe_df = spark.range(20_000).withColumn("key", F.concat(F.lit("key-"), "id"))
    is_member = F.col("id") % 9 == 0
    cascade = BloomCascade.build(universe_df.filter(is_member), universe_df)
    assert len(cascade.filters) > 3
    assert (
        universe_df.filter(
            cascade.filters[0].lets_through(F.col("key")) != is_member
        ).count()
        > 100
    )
    assert universe_df.filter(cascade.contains(F.col("key")) != is_member).isEmpty()
    assert 8 * sum(len(bloom.words) for bloom in cascade.filters) < 14 * 20_000 / 9


@pytest.mark.parametrize("rules_per_pass", [100, 3])
def test_longest_matching_rule_takes_precedence(spark, rules_per_pass):
    verdicts_df = with_verdict(
        make_pages_df(spark), rules_of(spark, RULES), rules_per_pass=rules_per_pass
    )
    assert_rows(verdicts_df, URL_CASES)


def test_query_matches_sql_without_join_shuffle_or_python_udf(spark, data_dirs):
    verdicts_df = queries.url_verdicts(spark, data_dirs["medium"])
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Join", "Exchange", "Python", "html")
    )
    assert_matches_sql(verdicts_df, data_dirs["medium"], queries_sql.URL_VERDICTS)


def test_handles_empty_rules_or_pages(spark):
    default_verdicts_df = with_verdict(
        make_pages_df(spark), rules_of(spark, []), default="block"
    )
    assert_rows(
        default_verdicts_df.select("rule", "verdict").distinct(), [(None, "block")]
    )
    assert with_verdict(make_pages_df(spark).limit(0), rules_of(spark, RULES)).isEmpty()


def test_filter_preserves_input_columns_with_conflicting_names(spark):
    pages_df = make_pages_df(spark).withColumns(
        {name: F.lit(7) for name in ("host", "verdict", "key")}
    )
    expected = [(row[0], 7, 7, 7) for row in URL_CASES if row[-1] == "allow"]
    assert_rows(keep_allowed(pages_df, rules_of(spark, RULES)), expected)


def test_malformed_rule_raises(spark):
    with pytest.raises(PySparkException, match="Malformed URL rule"):
        with_verdict(make_pages_df(spark), rules_of(spark, [("deny", "com", "/")]))
