"""Format the best paths of reply trees as training conversations with a loss mask, and parse them back."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrapanel.llm.expressions import let, sanitize_text
from terrapanel.llm.reply_trees import (
    select_best_paths,
    conversations_to_links,
    conversations_to_messages,
)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders each turn as ``opening``, role, newline, text, ``closing``.

    To prevent marker injection, the first character of every ``control`` string in the text is escaped as a numeric
    character reference, as is the ``&`` of ``&#``. The defaults also cover the markers of other common templates.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    control: tuple[str, ...] = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if not (
            self.opening.startswith(self.control)
            and self.closing.startswith(self.control)
        ):
            raise ValueError("Both markers must begin with a control string")
        if not all(
            re.match(r"[^&#;0-9]", sequence) and sequence[0] not in sequence[1:]
            for sequence in self.control
        ):
            raise ValueError(
                "A control string must begin with a character that neither it nor a reference repeats"
            )

    def escape(self, text: Column) -> Column:
        for sequence in ("&#", *self.control):
            text = F.replace(
                text,
                F.lit(sequence),
                F.lit(_to_character_reference(sequence[0]) + sequence[1:]),
            )
        return text

    def unescape(self, text: Column) -> Column:
        for character in dict.fromkeys(
            ["\n", *(sequence[0] for sequence in self.control), "&"]
        ):
            text = F.replace(
                text, F.lit(_to_character_reference(character)), F.lit(character)
            )
        return text

    def header(self, role: Column) -> Column:
        """Build a turn's header: the opening marker, the escaped role and a newline."""
        escaped_role = F.replace(
            self.escape(role), F.lit("\n"), F.lit(_to_character_reference("\n"))
        )
        return F.concat(F.lit(self.opening), escaped_role, F.lit("\n"))

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the original ``(role, text)`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role_end = F.instr(turn, "\n")
            text = turn.substr(
                role_end + 1, F.length(turn) - role_end - len(self.closing)
            )
            role = F.substring_index(turn, "\n", 1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.filter(
                F.split(formatted, re.escape(self.opening)), lambda _, index: index > 0
            ),
            parse_turn,
        )

    def read_trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract the original texts covered by the loss mask of a formatted conversation, in order."""

        def extract_texts(formatted_bytes: Column) -> Column:
            parts = F.transform(
                loss_spans,
                lambda span: formatted_bytes.substr(
                    span.byte_start + 1, span.byte_length
                ),
            )
            return F.transform(parts, lambda part: self.unescape(part.cast("string")))

        return let(formatted.cast("binary"), extract_texts)


def format_conversations(
    conversations_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Apply :func:`format_reply_trees` to a flat conversation log.

    See :func:`~terrapanel.llm.reply_trees.conversations_to_messages` for the input format.
    """
    return format_reply_trees(
        conversations_to_messages(conversations_df),
        template,
        links=conversations_to_links(conversations_df),
    )


def format_reply_trees(
    messages_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches: int = 1,
    links: DataFrame | None = None,
) -> DataFrame:
    """Format one conversation per path selected by :func:`~terrapanel.llm.reply_trees.select_best_paths`.

    A null role or text is treated as empty. Trees can be any size, but each conversation must fit in one row. Returns
    ``tree_id``, ``branch``, ``branch_score``, ``formatted`` and ``loss_spans``. The spans locate the trained role's
    texts in ``formatted``: zero-based ``start`` and ``length`` in code points, and ``byte_start`` and ``byte_length``
    in UTF-8 bytes.
    """
    path_cols = ["tree_id", "branch", "branch_score"]
    header = template.header(sanitize_text("role"))
    body = template.escape(sanitize_text())
    best_paths_df = select_best_paths(messages_df, branches, links)
    turns_df = best_paths_df.select(
        *path_cols, "position", "role", header.alias("header"), body.alias("body")
    )

    turn_text = F.concat("header", "body", F.lit(template.closing))
    cumulative_window = (
        Window.partitionBy("tree_id", "branch")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span_fields = []
    for prefix, length_fn in (("", F.length), ("byte_", F.octet_length)):
        start = (
            F.sum(length_fn(turn_text)).over(cumulative_window)
            - length_fn(turn_text)
            + length_fn("header")
        )
        span_fields += [
            start.cast("int").alias(f"{prefix}start"),
            length_fn("body").alias(f"{prefix}length"),
        ]
    loss_span = F.when(F.col("role") == template.trained_role, F.struct(*span_fields))

    turn_spans_df = turns_df.select(
        *path_cols,
        F.struct(
            "position", turn_text.alias("text"), loss_span.alias("loss_span")
        ).alias("turn"),
    )
    conversations_df = turn_spans_df.groupBy(*path_cols).agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    return conversations_df.selectExpr(
        *path_cols,
        "array_join(turns.text, '') AS formatted",
        "array_compact(turns.loss_span) AS loss_spans",
    )


def _to_character_reference(character: str) -> str:
    return f"&#{ord(character)};"
