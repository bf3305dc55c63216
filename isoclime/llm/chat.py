"""Convert conversations to training examples: one per assistant turn, with all earlier turns as context.

Only the final reply in an example contributes to the loss, so each reply is trained on exactly once.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isoclime.llm.text import let, or_empty
from isoclime.session import shuffle_partitions

ASSISTANT = "assistant"
# Output size is quadratic in conversation length, so long conversations are split across tasks.
EXAMPLES_PER_TASK = 32

_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    r"""Control strings that delimit turns, with escaping to prevent message text from injecting them.

    `markers` maps each role to its opening and closing markers. For any other role, the role name is
    written between the first two strings of `other`, and the third closes the turn.

    A control string in message text is escaped with a backslash after its first character: `</s>` becomes
    `<\/s>`, and `<\/s>` becomes `<\\/s>`, so escaping is reversible. All other text is unchanged.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(default_factory=_MARKERS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")

    def __post_init__(self):
        controls = self._controls()
        inner_chars = {character for control in controls for character in control[1:]}
        openers = [self.other[0], *(opener for opener, _ in self.markers.values())]
        if ASSISTANT not in self.markers or len(set(openers)) < len(openers):
            raise ValueError(
                "every role needs an opening string of its own, the assistant included"
            )
        if any(
            len(control) < 2 or control[0] in inner_chars or "\\" in control
            for control in controls
        ):
            raise ValueError(
                "a control string needs a first character that is inside none, and no backslash"
            )
        if any(a != b and a.startswith(b) for a in controls for b in controls):
            raise ValueError("no control string may start with another")

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(
            text, f"[{self._first_characters()}]{self._inside_control()}", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(
            text, rf"([{self._first_characters()}]){self._inside_control()}\\", "$1"
        )

    def render(self, role: Column, text: Column) -> Column:
        """Render a single turn with its role markers."""
        prefix = F.concat(F.lit(self.other[0]), self.escape(role), F.lit(self.other[1]))
        suffix = F.lit(self.other[2])
        for name, (opener, closer) in self.markers.items():
            prefix = F.when(role == name, opener).otherwise(prefix)
            suffix = F.when(role == name, closer).otherwise(suffix)
        return F.concat(prefix, self.escape(text), suffix)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (role, text) structs, one per turn."""
        openers, closers = zip(*self.markers.values())
        custom_role_pattern = (
            f"{re.escape(self.other[0])}(.*?){re.escape(self.other[1])}"
        )
        pattern = f"(?s)(?:{_regex_alternation(openers)}|{custom_role_pattern})(.*?){_regex_alternation([*closers, self.other[2]])}"

        def parse_turn(turn: Column) -> Column:
            role = self.unescape(F.regexp_extract(turn, pattern, 1))
            for name, (opener, _) in self.markers.items():
                role = F.when(turn.startswith(opener), name).otherwise(role)
            return F.struct(
                role.alias("role"),
                self.unescape(F.regexp_extract(turn, pattern, 2)).alias("text"),
            )

        return F.transform(
            F.regexp_extract_all(formatted, F.lit(pattern), 0), parse_turn
        )

    def _controls(self) -> list[str]:
        return sorted(
            {
                self.begin,
                *self.other,
                *(marker for pair in self.markers.values() for marker in pair),
            }
        )

    def _first_characters(self) -> str:
        return re.escape("".join(sorted({control[0] for control in self._controls()})))

    def _inside_control(self) -> str:
        """Build a zero-width regex that matches after the first character of a control string, escaped or not."""
        lookarounds = (
            rf"(?<={re.escape(control[0])})(?=\\*{re.escape(control[1:])})"
            for control in self._controls()
        )
        return f"(?:{'|'.join(lookarounds)})"


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
) -> DataFrame:
    """Expand (conv_id, turn, role, text) rows into (conv_id, n_turns, text, loss_start, loss_end, last) examples.

    Each example contains the first `n_turns` turns of its conversation and ends with an assistant turn.
    The loss mask covers that turn's escaped text as the zero-based code point range [`loss_start`,
    `loss_end`); only the closing marker follows. `last` flags each conversation's longest example.

    Turns after the last reply contribute no loss and are dropped. With `keep_unanswered`, a conversation
    with such turns produces one extra example containing all its turns and an empty mask.

    Rows are ordered by turn (nulls last), then by role and text. Duplicate rows are kept as separate
    turns. A null role or text is treated as empty, and rows with a null conv_id form one conversation.
    Each example is a single value, so a conversation must fit in a task's memory.
    """
    role = or_empty("role").alias("role")
    text = or_empty("text").alias("text")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.col("turn").isNull(), "turn", role, text))
    )
    conversations = turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))

    def get_example_end(turn: Column, i: Column) -> Column:
        return F.when(
            (turn["role"] == ASSISTANT)
            | ((i + 1 == F.size("turns")) & F.lit(keep_unanswered)),
            i + 1,
        )

    rendered = conversations.select(
        "conv_id",
        F.transform(
            "turns", lambda turn: template.render(turn["role"], turn["text"])
        ).alias("pieces"),
        F.array_compact(F.transform("turns", get_example_end)).alias("ends"),
    )
    chunks = _split_long_conversations(
        rendered.withColumn("longest", F.array_max("ends"))
    )
    examples = chunks.select(
        "conv_id", "pieces", "longest", F.explode("ends").alias("n_turns")
    )
    examples = examples.select(
        "conv_id",
        "n_turns",
        F.concat(
            F.lit(template.begin),
            F.array_join(F.slice("pieces", 1, F.col("n_turns")), ""),
        ).alias("text"),
        F.element_at("pieces", F.col("n_turns")).alias("final_turn"),
        (F.col("n_turns") == F.col("longest")).alias("last"),
    )

    opener, closer = template.markers[ASSISTANT]
    is_reply = F.col("final_turn").startswith(opener)
    loss_start = F.length("text") - F.when(
        is_reply, F.length("final_turn") - len(opener)
    ).otherwise(0)
    loss_end = F.length("text") - F.when(is_reply, len(closer)).otherwise(0)
    return examples.select(
        "conv_id",
        "n_turns",
        "text",
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
        "last",
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation checksums from the formatted examples, for reconciliation with the source.

    n_turns and turns_sha256 (over role, LF, text, LF per turn) come from parsing the longest example.
    loss_chars and loss_sha256 cover the unescaped text of all loss masks, concatenated in order.
    """

    def compute_digest(turns: Column) -> Column:
        lines = F.transform(
            turns,
            lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
        )
        return F.struct(
            F.size(turns).cast("long").alias("count"),
            F.sha2(F.array_join(lines, ""), 256).alias("sha256"),
        )

    loss_text = F.substring(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )
    parsed = examples.select(
        "conv_id",
        F.when(F.col("last"), let(template.parse(F.col("text")), compute_digest)).alias(
            "turns"
        ),
        F.struct("n_turns", template.unescape(loss_text).alias("text")).alias("loss"),
        F.length("text").alias("chars"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.max("turns").alias("turns"),
        F.array_join(F.sort_array(F.collect_list("loss"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return conversations.select(
        "conv_id",
        F.col("turns.count").alias("n_turns"),
        F.col("turns.sha256").alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _split_long_conversations(conversations: DataFrame) -> DataFrame:
    """Chunk and repartition the `ends` of long conversations, keeping only the `pieces` each chunk needs."""
    is_long = F.size("ends") > EXAMPLES_PER_TASK
    chunk_starts = F.sequence(F.lit(1), F.size("ends"), F.lit(EXAMPLES_PER_TASK))
    chunks = conversations.filter(is_long).withColumn("run", F.explode(chunk_starts))
    chunks = chunks.withColumn("ends", F.slice("ends", F.col("run"), EXAMPLES_PER_TASK))
    chunks = chunks.withColumn("pieces", F.slice("pieces", 1, F.array_max("ends")))
    repartitioned = chunks.repartition(
        shuffle_partitions(conversations.sparkSession), "conv_id", "run"
    )
    return conversations.filter(~is_long).unionByName(repartitioned.drop("run"))


def _regex_alternation(strings: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, strings))})"
