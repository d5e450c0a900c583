"""Repair conversations so that each has an optional system turn followed by user/assistant turn pairs.

Input turns have ``conv_id``, ``turn``, ``role`` and ``text``. Each turn is labelled with the first fault that applies:

| Fault | Meaning | Consequence |
|---|---|---|
| ``blank`` | The text is empty or whitespace only | Must be deleted |
| ``duplicate`` | The same role and text appear earlier in the conversation | Must be deleted |
| ``truncated`` | The text does not end in ``.``, ``!`` or ``?`` | Keeping it incurs a penalty |

Spark sorts and diagnoses the turns in a single shuffle. Each turn is encoded as one character for ``turn_edits``,
which finds the minimum-cost edits for Spark to apply. A conversation too large for one task is split into parts:
each part is reduced to a transition table over four states, the tables are chained to find the boundary states,
and each part is then repaired independently.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema

from larder.functions.sql import case_when, literal, aliased_columns
from larder.llm.expressions import WORD_PATTERN
from larder.llm.long_conversations import (
    CONVERSATION_KEY,
    PART_BYTES,
    split_by_size,
    assign_parts,
)
from larder.llm.tables import join_staged_table
from larder.llm.turn_edits import (
    END,
    START,
    UNUSABLE,
    EditCosts,
    TurnEditor,
    Path,
    iter_edited_turns,
    find_state_path,
)
from larder.llm.words import ddl_to_arrow_type
from larder.sources.scratch import staged

FAULT_COLUMNS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_COLUMNS, "illegal", "cost")

_TURN_ORDER = ("turn", "role", "text")
_WHITESPACE = literal(" \t\n\x0b\x0c\r")
_TRANSITION_SCHEMA = "array<array<struct<state: int, cost: bigint>>>"
_REPAIR_SCHEMA = "cost bigint, audit string, kept array<struct<place: int, edit: string, role: string>>"

# Default boundary columns for an unsplit conversation, whose only part has no neighbours.
_UNSPLIT_DEFAULTS = {
    "is_split": "false",
    "first_state": str(START),
    "last_state": str(START),
    "is_last": "true",
    "initial_before": "string(NULL)",
    "turn_before": "bigint(NULL)",
}


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_bytes: int = PART_BYTES
) -> DataFrame:
    """Return one row per conversation with its fault counts, ``audit`` string and repaired ``turns``.

    ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions between adjacent turns.
    Ties between equal-cost repairs go to the audit that sorts first in ASCII order. Each repaired turn has its
    original ``turn`` (null if inserted), ``role``, ``text`` and a one-letter ``edit`` code. A conversation larger
    than ``part_bytes`` is flagged ``is_split`` and returned as one row per ``part``. Summing the counts and
    concatenating the audits and turns in ``part`` order gives exactly the unsplit result.

    Roles are identified by their first character. Null roles and texts become empty strings, and a null id is a
    regular grouping key. Null turn numbers sort first and ties are ordered by role and text, so a repeated row
    is a duplicate. Text is never truncated. Other columns are ignored, and empty input produces empty output.
    """
    editor = TurnEditor(costs)
    coalesce_exprs = (f"coalesce({name}, '') AS {name}" for name in ("role", "text"))
    regular_df, oversized_df = split_by_size(
        turns.selectExpr("conv_id", "bigint(turn) AS turn", *coalesce_exprs), part_bytes
    )
    unsplit_df = regular_df.repartition("conv_id").selectExpr(
        "*", "0L AS part", "false AS said_before"
    )
    parts = _diagnose_parts(unsplit_df).select(
        "*", *aliased_columns(**_UNSPLIT_DEFAULTS)
    )
    if oversized_df is not None:
        split_df = _flag_cross_part_duplicates(
            assign_parts(oversized_df, _TURN_ORDER, part_bytes)
        ).repartition("conv_id", "part")
        parts = parts.unionByName(
            _with_boundary_states(staged(_diagnose_parts(split_df)), editor)
        )
    return _repair_parts(parts, editor)


def explode_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode ``repair_conversations`` output to one row per turn; ``part`` and ``place`` give the turn order."""
    exploded_df = repaired.selectExpr(
        "conv_id", "part", "posexplode(turns) AS (place, repaired)"
    )
    return exploded_df.select("conv_id", "part", "place", "repaired.*")


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Aggregate ``repair_conversations`` output into counts, an audit and ``repaired_sha256`` per conversation.

    The digest covers the repaired turns formatted as ``role:text`` lines. Partial SHA-256 digests cannot be merged,
    so the parts of a split conversation are streamed in order through a single task.
    """
    lines_expr = (
        "array_join(transform(turns, turn -> concat(turn.role, ':', turn.text)), '\\n')"
    )
    parts = repaired.selectExpr(
        "conv_id",
        "part",
        "is_split",
        *COUNT_COLUMNS,
        "audit",
        f"binary({lines_expr}) AS lines",
    )
    unsplit_df = parts.where("NOT is_split").selectExpr(
        "conv_id", *COUNT_COLUMNS, "audit", "sha2(lines, 256) AS repaired_sha256"
    )
    schema = unsplit_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, part_rows in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_merge_part_reports(part_rows)}], arrow_schema
            )

    split_df = (
        parts.where("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return unsplit_df.union(split_df.mapInArrow(merge_parts, schema))


def _flag_cross_part_duplicates(turns: DataFrame) -> DataFrame:
    """Flag turns whose role and text appear in an earlier part as ``said_before``. Groups by digest, not full text."""
    keyed_df = turns.selectExpr(
        "*", "struct(conv_id, role, unhex(sha2(text, 256)) AS digest) AS saying"
    )
    part_ranges = keyed_df.groupBy("saying").agg(
        *aliased_columns(first_part="min(part)", last_part="max(part)")
    )
    duplicate_keys = staged(
        part_ranges.where("first_part < last_part").drop("last_part")
    )
    return join_staged_table(keyed_df, duplicate_keys, "saying", how="left").selectExpr(
        *turns.columns, "first_part < part AS said_before"
    )


def _diagnose_parts(turns: DataFrame) -> DataFrame:
    """Aggregate each part into sorted ``rows``, ``symbols``, role ``initials``, fault counts and turn number stats."""
    fault_expr = case_when(
        [
            (f"NOT text RLIKE {WORD_PATTERN}", "blank"),
            ("said_before OR occurrence > 1", "duplicate"),
            (
                f"right(trim(TRAILING {_WHITESPACE} FROM text), 1) NOT IN ('.', '!', '?')",
                "truncated",
            ),
        ]
    )
    role_code_expr = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')"
    symbol_expr = f"IF(fault IS NULL, {role_code_expr}, IF(fault = 'truncated', upper({role_code_expr}), '{UNUSABLE}'))"
    aggregations = aliased_columns(
        rows=f"sort_array(collect_list(struct({', '.join(_TURN_ORDER)}, occurrence, {symbol_expr} AS symbol)))",
        first_turn="min(turn)",
        last_turn="max(turn)",
        numbered="size(collect_set(turn))",
        **{name: f"count_if(fault = '{name}')" for name in FAULT_COLUMNS},
    )
    return (
        turns.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY conv_id, part, role, text ORDER BY turn) AS occurrence",
        )
        .selectExpr("*", f"{fault_expr} AS fault")
        .groupBy("conv_id", "part")
        .agg(*aggregations)
        .selectExpr(
            "*",
            "array_join(rows.symbol, '') AS symbols",
            "transform(rows.role, r -> left(r, 1)) AS initials",
        )
    )


def _with_boundary_states(parts: DataFrame, editor: TurnEditor) -> DataFrame:
    """Add each part's start and end states on the minimum-cost repair path, plus context from the previous part."""
    arrow_type = ddl_to_arrow_type(_TRANSITION_SCHEMA)

    @arrow_udf(_TRANSITION_SCHEMA)
    def compute_transitions(symbols: pa.Array) -> pa.Array:
        transitions = map(editor.transition, symbols.to_pylist())
        cost_tables = [
            [[(state, path.cost) for state, path in paths.items()] for paths in table]
            for table in transitions
        ]
        return pa.array(cost_tables, arrow_type)

    def resolve_boundary_states(conversation: pa.Table) -> pa.Table:
        conversation = conversation.sort_by("part")
        cost_tables = conversation["transition"].to_pylist()
        transitions = [
            [
                {entry["state"]: Path(entry["cost"]) for entry in entries}
                for entries in table
            ]
            for table in cost_tables
        ]
        states = pa.array(
            find_state_path([*transitions, editor.transition(END)], START, START),
            pa.int32(),
        )
        part_keys = conversation.select(["conv_id", "part"])
        return part_keys.append_column("first_state", states[:-2]).append_column(
            "last_state", states[1:-1]
        )

    join_keys = ["conversation", "part"]
    window_spec = "PARTITION BY conv_id ORDER BY part"
    schema = parts.selectExpr(
        "conv_id", "part", "0 AS first_state", "0 AS last_state"
    ).schema.toNullable()
    transitions_df = parts.select(
        "conv_id", "part", compute_transitions("symbols").alias("transition")
    )
    states_df = (
        transitions_df.groupBy("conv_id")
        .applyInArrow(resolve_boundary_states, schema)
        .selectExpr(CONVERSATION_KEY, "* EXCEPT (conv_id)")
    )
    boundaries_df = parts.selectExpr(
        "conv_id", "part", "last_turn", "element_at(initials, -1) AS last_initial"
    ).selectExpr(
        CONVERSATION_KEY,
        "part",
        "true AS is_split",
        f"lead(part) OVER ({window_spec}) IS NULL AS is_last",
        f"lag(last_initial) OVER ({window_spec}) AS initial_before",
        f"lag(last_turn) OVER ({window_spec}) AS turn_before",
    )
    return join_staged_table(
        parts.selectExpr("*", CONVERSATION_KEY),
        staged(states_df.join(boundaries_df, join_keys)),
        *join_keys,
    ).drop("conversation")


def _repair_parts(parts: DataFrame, editor: TurnEditor) -> DataFrame:
    def count_between(low: str, high: str) -> str:
        return f"CAST({high} AS decimal(20)) - {low} - 1"

    inner_gaps_expr = (
        f"coalesce({count_between('first_turn', 'last_turn')} + 2 - numbered, 0)"
    )
    gaps_expr = f"try_cast({inner_gaps_expr} + greatest({count_between('turn_before', 'first_turn')}, 0) AS bigint)"
    role_pairs_expr = "zip_with(array_prepend(initials, initial_before), initials, (one, next) -> concat(one, next))"
    turn_expr = """struct(get(rows, step.place).turn AS turn, coalesce(step.role, get(rows, step.place).role) AS role,
                     coalesce(get(rows, step.place).text, '') AS text, step.edit AS edit)"""
    return parts.withColumn("repair", _min_cost_repair(editor)).selectExpr(
        "conv_id",
        "part",
        "is_split",
        f"{gaps_expr} AS gaps",
        *FAULT_COLUMNS,
        f"bigint(size(filter({role_pairs_expr}, pair -> pair NOT IN ('su', 'ua', 'au')))) AS illegal",
        "repair.cost",
        "repair.audit",
        f"transform(repair.kept, step -> {turn_expr}) AS turns",
    )


def _min_cost_repair(editor: TurnEditor) -> Column:
    arrow_type = ddl_to_arrow_type(_REPAIR_SCHEMA)

    def repair_part(
        symbols: str, first_state: int, last_state: int, is_last: bool
    ) -> tuple:
        cost, audit = (
            editor.cheapest(symbols + END, first_state)
            if is_last
            else editor.cheapest(symbols, first_state, last_state)
        )
        return cost, audit, list(iter_edited_turns(symbols, audit, first_state))

    @arrow_udf(_REPAIR_SCHEMA)
    def repair_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(repair_part, *(column.to_pylist() for column in columns)), arrow_type
        )

    return repair_batch("symbols", "first_state", "last_state", "is_last")


def _merge_part_reports(parts: Iterator[dict]) -> dict:
    counts = Counter()
    audits = []
    digest = hashlib.sha256()
    separator = b""
    for part in parts:
        counts.update({name: part[name] or 0 for name in COUNT_COLUMNS})
        audits.append(part["audit"])
        if part["lines"]:
            digest.update(separator + part["lines"])
            separator = b"\n"
    return {**counts, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
