"""Format conversations as training windows that fit a token budget.

A turn is rendered as ``<|turn|>role<|text|>text<|end|>`` plus a newline. Control tokens inside a
role or text are escaped with a backslash after their first character. A token that already has
backslashes there gets one more, so escaping is reversible and leaves all other text unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.frames import union_all
from quayline.llm.documents import sanitize_text
from quayline.operators.joins import lookup_join
from quayline.operators.ordering import (
    BLOCK,
    with_running_aggregates,
    running_min,
    running_sum,
    with_position,
)
from quayline.workspace import materialize

TURN_MARK = "<|turn|>"
TEXT_MARK = "<|text|>"
END_MARK = "<|end|>\n"

# Per-turn overhead: the three delimiters and the role.
TEMPLATE_TOKENS = 4

# Prefix sums for long conversations are computed within blocks of this size, then across blocks.
TURNS_PER_BLOCK = 4096

# Matches the first character of a control token from this or another common chat template, even
# if followed by backslashes: <|...  <s>  </s>  <<SYS>>  <</SYS>>  [INST]  [/INST]
_CONTROL_TOKEN_PATTERN = r"(<(?=\\*(?:\||/?s>|/?SYS>>))|\[(?=\\*/?INST\]))"

_TURN_ORDER = ("turn", "role", "text")
_TURN_FIELDS = ("position", "before", "tokens", "role", "text")


@dataclass(frozen=True)
class WindowOptions:
    """A window has up to ``budget`` tokens, of which up to ``history`` repeat earlier turns.

    Loss is computed on the texts of ``target_role``. To keep a very long conversation out of a
    single task, a new window also starts every ``section_windows * budget`` tokens. This may
    underfill one window per section, but drops no turns or history.
    """

    budget: int = 1024
    history: int = 256
    target_role: str = "assistant"
    section_windows: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.history < self.budget or self.section_windows < 1:
            raise ValueError(
                "history must be less than the budget, and a section not empty"
            )

    @property
    def section_tokens(self) -> int:
        """The number of tokens per section, the part of a conversation collected into one row."""
        return self.section_windows * self.budget


def escape(text: Column) -> Column:
    """Escape every control token in the text."""
    return F.regexp_replace(text, _CONTROL_TOKEN_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Invert ``escape``, restoring the original text exactly."""
    return F.regexp_replace(text, _CONTROL_TOKEN_PATTERN + r"\\", "$1")


def format_conversations(
    turns: DataFrame,
    options: WindowOptions = WindowOptions(),
    token_count: Column | None = None,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

    Conversations are split into spans of whole turns using prefix sums of ``token_count`` (default:
    one token per four bytes of text). A window holds the initial system turn, if any, then the most
    recent earlier turns that fit, then its span. The result has ``conv_id``, the span's zero-based
    ``first_turn``, the ``n_repeated`` turns before it, ``n_tokens``, the formatted ``text`` and
    ``loss_spans``. Loss spans are the zero-based code point ranges of the span's target texts, so
    targets repeated as history are masked and each contributes to the loss exactly once.

    Turns are never split: one that exceeds the budget gets its own window, with the system turn.
    Null roles and texts are treated as empty, and null ids form one conversation. Null turn numbers
    sort last, ties are broken by role and text, and duplicate rows count as separate turns.
    Other columns are ignored, and empty input produces no windows.
    """
    return union_all(format_by_length(turns, options, token_count))


def format_by_length(
    turns: DataFrame,
    options: WindowOptions = WindowOptions(),
    token_count: Column | None = None,
) -> list[DataFrame]:
    """Return the rows of ``format_conversations``, split into DataFrames by conversation length.

    The first holds conversations that fit in one section. Their texts are shuffled once and stay
    partitioned by ``conv_id``, so regrouping their windows needs no further shuffle. Longer
    conversations, if any, follow in a second DataFrame, each distributed across many tasks.
    """
    if token_count is None:
        token_count = F.ceil(F.octet_length(sanitize_text()) / 4)
    with_tokens = turns.select(
        "conv_id",
        F.col("turn").cast("bigint"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
        (F.greatest(token_count.cast("bigint"), F.lit(0)) + TEMPLATE_TOKENS).alias(
            "tokens"
        ),
    )
    totals = with_tokens.groupBy("conv_id").agg(F.sum("tokens").alias("tokens"))
    long_ids = materialize(
        totals.filter(F.col("tokens") > options.section_tokens).drop("tokens")
    )
    short, long = (
        lookup_join(with_tokens, long_ids, ["conv_id"], how, match_nulls=True)
        for how in ("left_anti", "left_semi")
    )
    parts = [_with_prefix_sums(short)] + (
        [] if long_ids.isEmpty() else [_with_blockwise_prefix_sums(long)]
    )
    return [
        _render_windows(
            _split_into_windows(_gather_sections(part, options), options), options
        )
        for part in parts
    ]


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text into the ``turns`` of its span, and its ``loss_text``."""
    text = F.col("text")
    rendered_turns = F.split(text, rf"\Q{END_MARK}\E")

    def parse_turn(turn: Column) -> Column:
        role, content = (F.substring_index(turn, TEXT_MARK, side) for side in (1, -1))
        role = F.substring_index(role, TURN_MARK, -1)
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    def is_new(turn: Column, index: Column) -> Column:
        return (index >= F.col("n_repeated")) & (turn != "")

    target_texts = F.transform(
        "loss_spans",
        lambda span: unescape(text.substr(span["start"] + 1, span["length"])),
    )
    return windows.withColumns(
        {
            "turns": F.transform(F.filter(rendered_turns, is_new), parse_turn),
            "loss_text": F.array_join(target_texts, ""),
        }
    )


def _system_turn() -> Column:
    """Return a system turn as a struct with escaped text, or null for other roles."""
    turn = F.struct("tokens", "role", escape(F.col("text")).alias("text"))
    return F.when(F.col("role") == "system", turn)


def _with_prefix_sums(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position``, token offset (``before``) and the initial ``system`` turn."""
    ordered_window = Window.partitionBy("conv_id").orderBy(
        *map(F.asc_nulls_last, _TURN_ORDER)
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return turns.withColumns(
        {
            "position": F.count("*").over(running_window) - 1,
            "before": F.sum("tokens").over(running_window) - F.col("tokens"),
            "system": F.first(_system_turn()).over(running_window),
        }
    )


def _with_blockwise_prefix_sums(turns: DataFrame) -> DataFrame:
    """Add the columns of ``_with_prefix_sums`` for conversations too large for a single task.

    Blocks are assigned by rank, since turn numbers may be null, duplicated or sparse.
    """
    # Duplicate rows are interchangeable, so salt by source partition to avoid skew in the sort.
    salted = turns.withColumn("origin", F.spark_partition_id())
    ranked = with_position(salted, ["conv_id", *_TURN_ORDER, "origin"], "rank")
    current_turn = F.struct("rank", _system_turn().alias("system"))
    with_sums = with_running_aggregates(
        ranked.withColumns(
            {"itself": current_turn, BLOCK: F.expr(f"rank div {TURNS_PER_BLOCK}")}
        ),
        ["conv_id"],
        ["rank"],
        position=running_sum(F.lit(1)),
        before=running_sum(F.col("tokens")),
        opening=running_min(F.col("itself")),
    )
    return with_sums.withColumn("system", F.coalesce("opening", "itself")["system"])


def _gather_sections(turns: DataFrame, options: WindowOptions) -> DataFrame:
    """Collect each section's escaped ``turns``, preceded by those it may need as history."""
    first_section, last_section = (
        F.expr(f"(before + {offset}) div {options.section_tokens}")
        for offset in (0, options.history)
    )
    escaped = turns.withColumns(
        {name: escape(F.col(name)) for name in ("role", "text")}
    )
    exploded = escaped.withColumn(
        "section", F.explode(F.sequence(first_section, last_section))
    )
    system = F.col("system")
    zero = F.lit(0).cast("bigint")
    system_turn = F.struct(zero.alias("position"), zero.alias("before"), "system.*")
    return exploded.groupBy("conv_id", "section").agg(
        F.sort_array(F.collect_list(F.struct(*_TURN_FIELDS))).alias("turns"),
        F.first(F.when(system.isNotNull(), system_turn)).alias("system"),
    )


def _split_into_windows(sections: DataFrame, options: WindowOptions) -> DataFrame:
    """Return one row per window, with its ``turns`` and the position of its span's ``first_turn``."""
    turns = F.col("turns")
    system = F.col("system")
    section_spans = F.col("cuts")
    system_tokens = F.coalesce(system["tokens"], F.lit(0))

    def end_offset(turn: Column) -> Column:
        return turn["before"] + turn["tokens"]

    def extend_or_start_span(spans: Column, turn: Column) -> Column:
        span = F.try_element_at(spans, F.lit(-1))
        reserved_tokens = F.when(
            span["start"] > 0, system_tokens + options.history
        ).otherwise(0)
        fits_budget = (
            reserved_tokens + end_offset(turn) - span["start"] <= options.budget
        )
        extended = F.array_append(
            F.slice(spans, 1, F.size(spans) - 1),
            span.withField("stop", end_offset(turn)),
        )
        new_span = F.struct(
            turn["position"].alias("first_turn"),
            turn["before"].alias("start"),
            end_offset(turn).alias("stop"),
        )
        return (
            F.when(turn["before"] < F.col("section") * options.section_tokens, spans)
            .when(fits_budget | (span["stop"] == system_tokens), extended)
            .otherwise(F.array_append(spans, new_span))
        )

    def build_window(span: Column) -> Column:
        remaining_tokens = (
            options.budget - system_tokens - (span["stop"] - span["start"])
        )
        history_tokens = F.greatest(
            F.least(remaining_tokens, F.lit(options.history)), F.lit(0)
        )
        min_offset = F.greatest(span["start"] - history_tokens, system_tokens)
        selected = F.filter(
            turns, lambda turn: turn["before"].between(min_offset, span["stop"] - 1)
        )
        window_turns = F.array_compact(F.array_prepend(selected, system))
        return F.struct(
            span["first_turn"].alias("first_turn"), window_turns.alias("turns")
        )

    empty_spans = F.array().cast(
        "array<struct<first_turn: bigint, start: bigint, stop: bigint>>"
    )
    with_spans = sections.withColumn(
        "cuts", F.aggregate(turns, empty_spans, extend_or_start_span)
    )
    return with_spans.select(
        "conv_id", F.inline(F.transform(section_spans, build_window))
    )


def _render_windows(windows: DataFrame, options: WindowOptions) -> DataFrame:
    turns = F.col("turns")
    first_turn = F.col("first_turn")
    return windows.select(
        "conv_id",
        first_turn,
        F.size(
            F.filter(turns["position"], lambda position: position < first_turn)
        ).alias("n_repeated"),
        F.aggregate(turns["tokens"], F.lit(0).cast("bigint"), lambda a, b: a + b).alias(
            "n_tokens"
        ),
        F.array_join(F.transform(turns, _render_turn), "").alias("text"),
        _loss_spans(
            turns,
            lambda turn: (turn["position"] >= first_turn)
            & (turn["role"] == options.target_role),
        ).alias("loss_spans"),
    )


def _render_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(TURN_MARK), turn["role"], F.lit(TEXT_MARK), turn["text"], F.lit(END_MARK)
    )


def _loss_spans(turns: Column, is_target: Callable[[Column], Column]) -> Column:
    def add_turn(state: Column, turn: Column) -> Column:
        start = (
            state["written"] + len(TURN_MARK) + F.length(turn["role"]) + len(TEXT_MARK)
        )
        span = F.struct(start.alias("start"), F.length(turn["text"]).alias("length"))
        spans = F.when(is_target(turn), F.array_append(state["spans"], span))
        end_offset = start + F.length(turn["text"]) + len(END_MARK)
        return F.struct(
            end_offset.alias("written"), spans.otherwise(state["spans"]).alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial_state = F.struct(F.lit(0).alias("written"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial_state, add_turn, lambda state: state["spans"])
