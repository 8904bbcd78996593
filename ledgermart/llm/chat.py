"""Format conversations for training with a declarative chat template. Runs entirely in the JVM.

Turn order is validated by a finite-state machine whose state is the previous turn's role. Each
turn is rendered as text segments with a loss mask flag. Control strings in the input text are
escaped by inserting a backslash after their first character. Already escaped control strings get
an additional backslash, so escaping is always reversible.
"""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    expr,
    format_string,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    when,
)

from ledgermart.llm.columns import text_or_empty
from ledgermart.operators.hot_keys import HotKeys
from ledgermart.operators.ordered import (
    NextValue,
    PreviousValue,
    RunningTotal,
    with_window_columns,
)


@dataclass(frozen=True)
class Role:
    """Formatting, loss masking and state transitions for one chat role.

    Attributes:
        followed_by: the roles allowed in the next turn.
        loss: whether to include the text in the training loss.
        closing_loss: whether to train on the closing marker too, so the model learns to stop.
        may_end: whether a conversation may end with this role.
    """

    opening: str
    closing: str
    followed_by: Collection[str]
    loss: bool = False
    closing_loss: bool = False
    may_end: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format in which every marker starts with one of the ``control_strings``.

    Attributes:
        begin: the prefix written before the first turn.
        first_roles: the roles allowed to start a conversation.
        other_role: fallback markers used to keep turns with an unknown role. They are written
            before the role, before the text and after the text, respectively.
    """

    control_strings: Collection[str]
    begin: str
    roles: Mapping[str, Role]
    first_roles: Collection[str]
    other_role: tuple[str, str, str]

    def __post_init__(self):
        controls = tuple(self.control_strings)
        reserved_chars = {control[:1] for control in controls} | {"\\"}
        if any(
            len(c) < 2 or c[0] == "\\" or reserved_chars & set(c[1:]) for c in controls
        ):
            raise ValueError(
                "control strings may not hold a backslash or overlap one another"
            )
        openings = [self.other_role[0], *(role.opening for role in self.roles.values())]
        closings = [
            *self.other_role[1:],
            *(role.closing for role in self.roles.values()),
        ]
        if not all(marker.startswith(controls) for marker in openings + closings):
            raise ValueError("every marker must start with a control string")
        markers = [self.begin, *openings, *closings]
        if any(
            sum(opening in marker for marker in markers) > 1 for opening in openings
        ):
            raise ValueError("an opening may not be part of another marker")

    def escape(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        return regexp_replace(text, self._control_starts(""), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return regexp_replace(text, rf"({self._control_starts(r'\\')})\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""
        before_role, before_text, _ = map(re.escape, self.other_role)
        openings = "|".join(re.escape(role.opening) for role in self.roles.values())
        controls = "|".join(map(re.escape, self.control_strings))
        pattern = rf"(?s)(?:({openings})|{before_role}(.*?){before_text})(.*?)(?={controls}|\z)"
        role_by_opening = {role.opening: name for name, role in self.roles.items()}

        def parse_turn(turn: Column) -> Column:
            opening, other_role, text = (
                regexp_extract(turn, pattern, i) for i in (1, 2, 3)
            )
            role = coalesce(
                _map_lookup(opening, role_by_opening), self.unescape(other_role)
            )
            return struct(role.alias("role"), self.unescape(text).alias("text"))

        return transform(regexp_extract_all(formatted, lit(pattern), 0), parse_turn)

    def _control_starts(self, escape_pattern: str) -> str:
        return "|".join(
            rf"{re.escape(control[0])}(?={escape_pattern}\\*{re.escape(control[1:])})"
            for control in self.control_strings
        )


INSTRUCTION_TEMPLATE = ChatTemplate(
    control_strings="<s> </s> [SYS] [/SYS] [INST] [/INST] [REPLY] [ROLE] [TEXT] [/ROLE]".split(),
    begin="<s>",
    roles={
        "system": Role("[SYS]", "[/SYS]", followed_by=["user"]),
        "user": Role("[INST]", "[/INST]", followed_by=["assistant"]),
        "assistant": Role(
            "[REPLY]", "</s>", followed_by=["user"], loss=True, may_end=True
        ),
    },
    first_roles=["system", "user"],
    other_role=("[ROLE]", "[TEXT]", "[/ROLE]"),
)


def format_turns(
    turns_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Format each turn, returning ``conv_id``, 1-based ``position``, ``segments`` and ``error``.

    Each segment has ``text`` and ``loss`` fields. ``error`` is null, ``unknown_role``,
    ``out_of_order`` or ``unfinished``; invalid turns are still formatted. Very long conversations
    are split across tasks.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept. A
    null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored. Empty input gives an empty result.
    """
    df = turns_df.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    window_cols = {
        "position": RunningTotal("1"),
        "state": PreviousValue("role"),
        "goes_on": NextValue("true"),
    }
    order_by = ["unnumbered", "turn", "role", "text"]
    return with_window_columns(
        df, ["conv_id"], order_by, window_cols, HotKeys(df, ["conv_id"])
    ).select(
        "conv_id",
        "position",
        _build_segments(template).alias("segments"),
        _validate_turn(template).alias("error"),
    )


def assemble_conversations(
    formatted_df: DataFrame, *, most_turns: int | None = None
) -> DataFrame:
    """Aggregate formatted turns into training examples.

    Returns ``conv_id``, ``part``, ``segments``, ``text`` and ``error`` (from the first invalid
    turn, or null). Each example is a single row, so it must fit in a task's memory. If set,
    ``most_turns`` splits conversations into 0-indexed parts of at most that many turns.
    """
    part = expr(f"(position - 1) div {most_turns}" if most_turns else "0L").alias(
        "part"
    )
    segments = "flatten(sort_array(collect_list(struct(position, segments))).segments) AS segments"
    first_error = "min_by(error, if(error IS NULL, NULL, position)) AS error"
    return (
        formatted_df.groupBy("conv_id", part)
        .agg(expr(segments), expr(first_error))
        .selectExpr(
            "conv_id",
            "part",
            "segments",
            "array_join(segments.text, '') AS text",
            "error",
        )
    )


def audit_examples(
    df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse assembled examples and return sizes and SHA-256 digests for round-trip checks.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped segments included in the training loss.
    """
    loss_segments = F.filter("segments", lambda segment: segment.loss)
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    parsed_cols = {
        "turns": template.parse(col("text")),
        "loss": array_join(
            transform(loss_segments, lambda s: template.unescape(s.text)), ""
        ),
    }
    return df.withColumns(parsed_cols).select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "error",
    )


def _build_segments(template: ChatTemplate) -> Column:
    def get_role_attr(attribute: str, default: Column) -> Column:
        values = {
            name: getattr(role, attribute) for name, role in template.roles.items()
        }
        return coalesce(_map_lookup(col("role"), values), default)

    before_role, before_text, after_text = map(lit, template.other_role)
    opening = get_role_attr(
        "opening", concat(before_role, template.escape(col("role")), before_text)
    )
    prefix = when(col("position") == 1, template.begin).otherwise("")
    segments = [
        (concat(prefix, opening), lit(False)),
        (template.escape(col("text")), get_role_attr("loss", lit(False))),
        (
            get_role_attr("closing", after_text),
            get_role_attr("closing_loss", lit(False)),
        ),
    ]
    return array(
        *(struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )


def _validate_turn(template: ChatTemplate) -> Column:
    role = col("role")
    previous_role = col("state")
    is_allowed = when(previous_role.isNull(), role.isin(*template.first_roles))
    for name, role_spec in template.roles.items():
        is_allowed = is_allowed.when(
            previous_role == name, role.isin(*role_spec.followed_by)
        )
    final_states = [
        name for name, role_spec in template.roles.items() if role_spec.may_end
    ]
    return (
        when(~role.isin(*template.roles), "unknown_role")
        .when(~is_allowed.otherwise(False), "out_of_order")
        .when(isnull("goes_on") & ~role.isin(final_states), "unfinished")
    )


def _map_lookup(key: Column, mapping: Mapping[str, str | bool]) -> Column:
    return create_map(*(lit(part) for pair in mapping.items() for part in pair))[key]
