"""Test that chat windows respect the token budget and round-trip every turn (synthetic data)."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from quayline.llm.chat import (
    WindowOptions,
    _with_blockwise_prefix_sums,
    escape,
    format_by_length,
    format_conversations,
    parse_windows,
    unescape,
)
from tests.llm.corpus import add_conflicting_columns
from tests.support import make_df, collect_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def broken(text):
    """Escape the control strings in ``text``, which must not contain backslashes."""
    for control in CONTROL_STRINGS:
        text = text.replace(control, f"{control[0]}\\{control[1:]}")
    return text


def written(*turns):
    return "".join(
        f"<|turn|>{broken(role)}<|text|>{broken(text)}<|end|>\n" for role, text in turns
    )


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    parts = ("<", "[", "\\", "|", "/", "s>", "INST]", "SYS>>", "$1")
    texts = make_df(
        spark, "text string", [("".join(combo),) for combo in product(parts, repeat=4)]
    )
    escaped = escape(F.col("text"))
    for text, escaped_text, restored in collect_tuples(
        texts.select("text", escaped, unescape(escaped))
    ):
        assert restored == text and not any(
            control in escaped_text for control in CONTROL_STRINGS
        )
    plain_text = r"a[i] < b \n <b>"
    assert spark.range(1).select(escape(F.lit(plain_text))).first()[0] == plain_text


def test_windows_match_hand_computed_example(spark):
    messages = [("system", "s")] + [
        (("user", "assistant")[i % 2], str(i)) for i in range(7)
    ]
    turns = make_df(
        spark, TURNS_SCHEMA, [(1, i, *turn) for i, turn in enumerate(messages)]
    )
    windows = format_conversations(
        turns, WindowOptions(budget=50, history=20), F.lit(6)
    )
    parsed_df = parse_windows(windows).orderBy("first_turn")
    assert collect_tuples(
        parsed_df, "first_turn", "n_repeated", "n_tokens", "text", "loss_text"
    ) == [
        (0, 0, 50, written(*messages[:5]), "13"),
        (5, 3, 50, written(messages[0], *messages[3:7]), "5"),
        (7, 3, 40, written(messages[0], *messages[5:]), ""),
    ]


@pytest.mark.parametrize(
    "options", [WindowOptions(90, 30), WindowOptions(90, 30, "assistant", 2)]
)
def test_round_trip_recovers_each_turn_and_loss_target_once(spark, options):
    rng = random.Random(2)
    rows = [(1, -1, "system", "be <|end|>\n brief")] + [
        (
            1,
            40 * i,
            ("user", "assistant")[i % 2],
            f"{i}\U0001f600" + "x" * rng.randrange(90),
        )
        for i in range(400)
    ]
    rows += [(1, 41, "assistant", "long " * 9_000), (2, 0, "system", "alone")]
    rows += [
        (None, None, None, None),
        (None, 1, "<|text|>\n", ""),
        (None, 0, "assistant", "<"),
    ]
    rows += [(3, 0, "assistant", "</s>[INST] ok [/INST]")] * 3 + [
        (3, 0, "user", "a tie")
    ]
    windows = parse_windows(
        format_conversations(
            add_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows)), options
        )
    )

    expected = defaultdict(list)
    actual = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1:])
    ):
        expected[conv_id].append((role or "", text or ""))
    for window in windows.orderBy("first_turn").collect():
        prior_turns, new_turns = actual[window.conv_id], list(map(tuple, window.turns))
        system_prompt = prior_turns[:1] if window.conv_id == 1 else []
        history = prior_turns[
            len(prior_turns) - window.n_repeated + len(system_prompt) :
        ]
        assert window.text == written(*system_prompt, *history, *new_turns)
        assert window.n_tokens <= options.budget or (len(new_turns), history) == (1, [])
        assert (
            history
            or not prior_turns
            or "long " in prior_turns[-1][1] + new_turns[0][1]
        )
        assert window.loss_text == "".join(
            text for role, text in new_turns if role == "assistant"
        )
        prior_turns += new_turns
    assert actual == expected


@pytest.mark.parametrize("number", ["NULL", "7", "id * 1000000"])
def test_long_conversation_avoids_skew_for_any_turn_numbering(tuned, number):
    spark = tuned({"spark.sql.adaptive.coalescePartitions.enabled": False})
    num_turns = 30_000
    exprs = (
        "bigint(NULL) AS conv_id",
        "'user' AS role",
        "'again' AS text",
        "5L AS tokens",
    )
    sums_df = _with_blockwise_prefix_sums(
        spark.range(num_turns).selectExpr(f"bigint({number}) AS turn", *exprs)
    )
    actual = collect_tuples(
        sums_df.select("position", "before", F.spark_partition_id().alias("task"))
    )
    assert sorted(row[:2] for row in actual) == [(i, 5 * i) for i in range(num_turns)]
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < 0.6 * num_turns
    )


def test_short_conversations_are_shuffled_once_even_if_regrouped(spark):
    (windows,) = format_by_length(
        make_df(spark, TURNS_SCHEMA, [(i, 0, "user", "hi") for i in range(9)])
    )
    regrouped_df = windows.groupBy("conv_id").agg(F.collect_list("text"))
    plan = regrouped_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    assert format_conversations(make_df(spark, TURNS_SCHEMA, [])).isEmpty()
    windows = format_conversations(make_df(spark, TURNS_SCHEMA, [(1, 0, "user", "hi")]))
    assert "Python" not in windows._jdf.queryExecution().executedPlan().toString()
