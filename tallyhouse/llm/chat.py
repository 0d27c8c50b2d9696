"""Format conversations as training examples: one per assistant turn, with a loss mask covering only that reply."""

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, let
from tallyhouse.llm.rows import text_or_empty

_EXAMPLES_PER_TASK_ROW = 32


def _escape_replacement(literal: str) -> str:
    return re.sub(r"[\\$]", r"\\\g<0>", literal)


@dataclass(frozen=True)
class ChatTemplate:
    r"""A template that formats each turn as `opener`, role, `separator`, text, `closer` and a newline.

    The three control strings must start with the same character, which may not occur elsewhere in them. A control
    string inside a role or text is escaped by inserting a backslash after that character: `</turn>` becomes
    `<\/turn>`, and `<\/turn>` becomes `<\\/turn>`. All other text is unchanged.
    """

    opener: str = "<turn>"
    separator: str = "<says>"
    closer: str = "</turn>"

    def __post_init__(self):
        prefix = self.opener[:1]
        if not all(
            len(c) > 1 and c[0] == prefix and prefix not in c[1:] and "\\" not in c
            for c in astuple(self)
        ):
            raise ValueError(
                "Control strings must share their first character, not repeat it, and hold no backslash."
            )

    def _rest_of_control(self) -> str:
        return rf"(?=\\*(?:{'|'.join(re.escape(control[1:]) for control in astuple(self))}))"

    def escape(self, text: ColumnOrName) -> Column:
        prefix = self.opener[0]
        return F.regexp_replace(
            text,
            re.escape(prefix) + self._rest_of_control(),
            _escape_replacement(prefix + "\\"),
        )

    def unescape(self, text: ColumnOrName) -> Column:
        prefix = self.opener[0]
        return F.regexp_replace(
            text,
            re.escape(prefix + "\\") + self._rest_of_control(),
            _escape_replacement(prefix),
        )

    def parse(self, transcript: ColumnOrName) -> Column:
        """Parse a formatted transcript into an array of turns with their original `role` and `text`."""

        def to_struct(parts: Column) -> Column:
            return F.struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        turn_pattern = f"(?s){re.escape(self.opener)}(.*?){re.escape(self.closer)}"
        turns = F.regexp_extract_all(transcript, F.lit(turn_pattern), 1)
        return F.transform(
            turns,
            lambda body: let(F.split(body, re.escape(self.separator), 2), to_struct),
        )


def _build_transcripts(
    turns: DataFrame, template: ChatTemplate, target_role: str, learn_closer: bool
) -> DataFrame:
    """Return one row per conversation, with its formatted `text` and each example's end and loss offsets in `cuts`."""
    window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    suffix = f"{template.closer}\n"
    header = F.concat(
        F.lit(template.opener), template.escape("role"), F.lit(template.separator)
    )
    with_offsets = (
        turns.select(
            "conv_id",
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            text_or_empty().alias("text"),
        )
        .withColumns(
            {
                "n_turns": F.count("*").over(running_window),
                "is_last": F.lead("role").over(window).isNull(),
            }
        )
        .withColumn("body", template.escape("text"))
        .withColumn("formatted", F.concat(header, "body", F.lit(suffix)))
        .withColumn("end", F.sum(F.length("formatted")).over(running_window))
    )
    is_target = F.col("role") == target_role
    body_end = F.col("end") - len(suffix)
    boundary = F.struct(
        "n_turns",
        "end",
        F.when(is_target, body_end - F.length("body"))
        .otherwise(F.col("end"))
        .alias("loss_start"),
        F.when(is_target, body_end + len(template.closer) * learn_closer)
        .otherwise(F.col("end"))
        .alias("loss_end"),
        is_target.alias("trainable"),
        "is_last",
    )
    formatted = F.sort_array(F.collect_list(F.struct("n_turns", "formatted")))[
        "formatted"
    ]
    boundaries = F.sort_array(
        F.collect_list(F.when(is_target | F.col("is_last"), boundary))
    )
    return with_offsets.groupBy("conv_id").agg(
        F.array_join(formatted, "").alias("text"), boundaries.alias("cuts")
    )


def _rebalance_long_transcripts(transcripts: DataFrame) -> DataFrame:
    """Batch and repartition the `cuts` of long conversations to avoid skew, as output is quadratic in their length."""
    is_long = F.size("cuts") > _EXAMPLES_PER_TASK_ROW
    batch_starts = F.sequence(F.lit(1), F.size("cuts"), F.lit(_EXAMPLES_PER_TASK_ROW))
    batches = (
        transcripts.filter(is_long)
        .withColumn("first", F.explode(batch_starts))
        .withColumn("cuts", F.slice("cuts", F.col("first"), _EXAMPLES_PER_TASK_ROW))
        .withColumn("text", F.left("text", F.element_at("cuts", -1)["end"]))
    )
    return transcripts.filter(~is_long).unionByName(
        batches.repartition("conv_id", "first").drop("first")
    )


def build_chat_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    learn_closer: bool = False,
) -> DataFrame:
    """Build one example per reply in `turns` (`conv_id`, `turn`, `role`, `text`), with all prior turns as context.

    Each example has `conv_id`, `n_turns`, the formatted `text`, and a loss mask from `loss_start` to `loss_end`
    in code points. The mask covers the text of the final reply, plus its closing marker if `learn_closer` is set.
    To avoid losing turns, a conversation that does not end in a reply gets an extra row with all its turns, an empty
    mask and `trainable` false. `is_last` flags the row with the full conversation, which must fit in a single value.

    A null text or role is treated as empty. Turns are ordered by `turn` (nulls last), then by role and text.
    Duplicate rows are kept as separate turns, and rows with a null `conv_id` form one conversation. Empty input
    produces no examples. Other columns are ignored.
    """
    transcripts = _rebalance_long_transcripts(
        _build_transcripts(turns, template, target_role, learn_closer)
    )
    examples = transcripts.select("conv_id", "text", F.inline_outer("cuts")).withColumn(
        "text", F.left("text", "end")
    )
    return examples.select(
        "conv_id", "n_turns", "text", "loss_start", "loss_end", "trainable", "is_last"
    )


def extract_target_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return template.unescape(
        F.substring(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )
