"""Reconstruct conversations from an event log and render them as training text with a loss mask.

Each event has a message key (``conv_id``, ``turn`` and ``message_id``), a log sequence number
``seq``, a ``role``, a ``text`` and a ``kind``:

| Kind | Effect on the message |
|---|---|
| ``start`` | Creates it with the event's text |
| ``delta`` | Appends streamed text |
| ``edit`` | Replaces its text |
| ``regenerate`` | Discards the current response and starts a new one |
| ``delete`` | Deletes it, unless a later event recreates it |

The log is shuffled once, by conversation. Conversations too large for one task are instead partitioned
by message for replay, then rendered in parts in parallel.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from larder.functions.sql import literal, aliased_columns
from larder.llm.long_conversations import PART_BYTES, split_by_size, assign_parts

_MESSAGE_KEY = ("conv_id", "turn", "message_id")
_MESSAGE_ORDER = ("has_no_turn", "turn", "role", "text")
_EVENT_KINDS = "'start', 'delta', 'edit', 'regenerate', 'delete'"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``start`` role ``body`` text ``end``, with loss computed on the text of ``trained_role``.

    Within roles and texts, ``escape`` is doubled, and is also inserted after the first character of each marker
    and ``reserved`` special token of common tokenizers. This prevents turn injection and is fully reversible.
    """

    start: str = "<|turn|>"
    body: str = "<|text|>"
    end: str = "<|end|>\n"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|",
    )
    escape: str = "␛"
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or any(
            len(control) < 2 or self.escape in control for control in self._controls
        ):
            raise ValueError(
                "control strings need two characters, and the escape must be one that none of them has"
            )
        markers = (self.start, self.body, self.end)
        if len(set(markers)) < 3 or any(
            marker[0] in other[1:] for marker in markers for other in markers
        ):
            raise ValueError(
                "the markers must differ, and none may be able to begin inside another"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.start, self.body, self.end, *self.reserved)

    def escaped(self, text: str) -> str:
        """Return a SQL expression that escapes all control strings in ``text``."""
        doubled_escapes = (
            f"replace({text}, {literal(self.escape)}, {literal(2 * self.escape)})"
        )
        control_pattern = literal(
            f"(?s)(?={'|'.join(map(_escape_regex, self._controls))})."
        )
        return f"regexp_replace({doubled_escapes}, {control_pattern}, {literal('$0' + chr(92) + self.escape)})"

    def unescaped(self, text: str) -> str:
        """Return a SQL expression that reverses ``escaped``."""
        return f"regexp_replace({text}, {literal(f'(?s){_escape_regex(self.escape)}(.)')}, '$1')"

    def turns_of(self, formatted: str) -> str:
        """Return a SQL expression that parses rendered text into an array of (``role``, ``text``) structs."""
        turn_pattern = literal(
            f"(?s){_escape_regex(self.start)}(.*?){_escape_regex(self.body)}(.*?){_escape_regex(self.end)}"
        )
        roles, texts = (
            f"regexp_extract_all({formatted}, {turn_pattern}, {group})"
            for group in (1, 2)
        )
        turn_expr = f"struct({self.unescaped('role')} AS role, {self.unescaped('text')} AS text)"
        return f"zip_with({roles}, {texts}, (role, text) -> {turn_expr})"

    def trained_texts(self, formatted: str, loss_spans: str) -> str:
        """Return a SQL expression for the array of unescaped texts covered by ``loss_spans``."""
        span_text_expr = self.unescaped(
            f"substring({formatted}, span.start + 1, span.length)"
        )
        return f"transform({loss_spans}, span -> {span_text_expr})"


def reconstruct_messages(events: DataFrame) -> DataFrame:
    """Return the final ``role`` and ``text`` of each message, keyed by ``conv_id``, ``turn`` and ``message_id``.

    Events are deduplicated, and those with an unknown or null kind are dropped. Events with a null ``seq``
    sort last; ties put deltas after other kinds, then sort by text. The first non-null role is used.
    Null texts and roles become empty strings, and null is a valid id or turn.
    """
    return _replay_events(_filter_known_events(events).repartition(*_MESSAGE_KEY))


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_parts: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the ``formatted`` text and its ``loss_spans`` (start and length in code points) per ``conv_id``.

    Messages are rebuilt as in ``reconstruct_messages`` and ordered by turn (nulls last), role and text.
    Text is never truncated, and an empty log produces no rows. With ``keep_parts``, a conversation larger
    than ``part_bytes`` is returned as separate rows with increasing ``part`` instead of being concatenated.
    """

    def build_messages(partitioned_df: DataFrame) -> DataFrame:
        return _replay_events(partitioned_df).selectExpr(
            "*", "turn IS NULL AS has_no_turn"
        )

    regular_df, oversized_df = split_by_size(_filter_known_events(events), part_bytes)
    rendered_df = _render_messages(
        build_messages(regular_df.repartition("conv_id")).selectExpr("*", "0L AS part"),
        template,
    )
    if oversized_df is None:
        return rendered_df if keep_parts else rendered_df.drop("part")
    parts_df = _render_messages(
        assign_parts(
            build_messages(oversized_df.repartition(*_MESSAGE_KEY)),
            _MESSAGE_ORDER,
            part_bytes,
        ),
        template,
    )
    return (
        rendered_df.union(parts_df)
        if keep_parts
        else rendered_df.drop("part").union(_concat_parts(parts_df))
    )


def _filter_known_events(events: DataFrame) -> DataFrame:
    return events.where(f"kind IN ({_EVENT_KINDS})").select(
        *_MESSAGE_KEY, "seq", "kind", "role", "text"
    )


def _replay_events(events: DataFrame) -> DataFrame:
    partition_clause = f"PARTITION BY {', '.join(_MESSAGE_KEY)}"
    order_clause = "ORDER BY seq NULLS LAST, kind = 'delta', kind, text, role"
    return (
        events.distinct()
        .selectExpr(
            "*", f"row_number() OVER ({partition_clause} {order_clause}) AS step"
        )
        .selectExpr(
            "*",
            f"step >= max(IF(kind = 'delta', 0, step)) OVER ({partition_clause}) AS stands",
        )
        .groupBy(*_MESSAGE_KEY)
        .agg(
            *aliased_columns(
                role="coalesce(min_by(role, step) FILTER (WHERE role IS NOT NULL), '')",
                text="concat_ws('', sort_array(collect_list(IF(stands, struct(step, text), NULL))).text)",
                deleted="bool_or(stands AND kind = 'delete')",
            )
        )
        .where("NOT deleted")
        .drop("deleted")
    )


def _render_messages(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    header_expr = f"concat({literal(template.start)}, {template.escaped('role')}, {literal(template.body)})"
    cumulative_window = f"PARTITION BY conv_id, part ORDER BY {', '.join(_MESSAGE_ORDER)} ROWS UNBOUNDED PRECEDING"
    span_expr = f"struct(int(stop - {len(template.end)} - length(body)) AS start, length(body) AS length)"
    return (
        messages.selectExpr("*", f"{template.escaped('text')} AS body")
        .selectExpr(
            "*", f"concat({header_expr}, body, {literal(template.end)}) AS rendered"
        )
        .selectExpr("*", f"sum(length(rendered)) OVER ({cumulative_window}) AS stop")
        .groupBy("conv_id", "part")
        .agg(
            *aliased_columns(
                formatted="concat_ws('', sort_array(collect_list(struct(stop, rendered))).rendered)",
                loss_spans=f"sort_array(collect_list(IF(role = {literal(template.trained_role)}, {span_expr}, NULL)))",
            )
        )
    )


def _concat_parts(parts_df: DataFrame) -> DataFrame:
    offset_expr = "int(sum(length(formatted)) OVER (PARTITION BY conv_id ORDER BY part) - length(formatted)) AS before"
    shifted_spans_expr = "transform(loss_spans, span -> struct(before + span.start AS start, span.length))"
    aggregations = aliased_columns(
        formatted="concat_ws('', sort_array(collect_list(struct(part, formatted))).formatted)",
        loss_spans=f"sort_array(flatten(collect_list({shifted_spans_expr})))",
    )
    return parts_df.selectExpr("*", offset_expr).groupBy("conv_id").agg(*aggregations)


def _escape_regex(text: str) -> str:
    """Return a Java regex that matches ``text`` literally."""
    return "".join(
        character if character.isalnum() else f"\\x{{{ord(character):x}}}"
        for character in text
    )
