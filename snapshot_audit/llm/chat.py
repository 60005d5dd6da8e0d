"""Format conversations for training, by a declarative template.

The template says which pieces a turn is written as, which of them are learned,
and which role may follow which. That last table is a finite-state machine whose
state is the last role, so each turn can be judged from the turn before it; a
very long conversation is cut into stretches for that.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Pieces are literal strings, or ``role`` and ``text`` for the turn's own."""

    pieces: tuple = (("literal", "<|im_start|>"), ("role", ""), ("literal", "\n"), ("text", ""), ("literal", "<|im_end|>\n"))
    learned: frozenset = frozenset({"assistant"})
    #: Roles allowed after each role; "" is the start.
    follows: dict = field(default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: frozenset = frozenset({"assistant"})


CHATML = ChatTemplate()
#: Turns of one conversation that are looked at together.
STRETCH = 4096


def escape(text: Column) -> Column:
    """Put ``~`` between ``<`` and ``|``, and one more where some stand there, so that no control string is left."""
    return F.regexp_replace(text, "<(~*)\\|", "<~$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, "<~(~*)\\|", "<$1|")


def format_turns(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """(conv_id, turn, place, role, in_order, closes, segments) for every row of ``turns``.

    segments is the turn as an array of (text, loss): what a model reads, and
    whether it learns to write it. in_order tells if the role may follow the
    one before; closes, if a conversation may end here. Turns are ordered by
    turn, role and text, null first; repeated rows are turns of their own. A null
    text is empty, a null role is written as an empty one and never in order.
    """
    rows = turns.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text")).withColumn("stretch", F.floor(F.col("turn") / STRETCH))
    w = Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text")
    name = F.coalesce("role", F.lit("?"))
    rows = rows.withColumns({"at": F.row_number().over(w), "before": F.lag(name).over(w)})
    ends = rows.groupBy("conv_id", "stretch").agg(F.count("*").alias("n"), F.max_by(name, "at").alias("end"))
    chain = Window.partitionBy("conv_id").orderBy("stretch")
    ends = ends.select(
        F.col("conv_id").alias("c"), F.col("stretch").alias("s"), F.lag("end").over(chain).alias("earlier"), (F.sum("n").over(chain) - F.col("n")).alias("skipped")
    )
    rows = rows.join(ends, F.col("conv_id").eqNullSafe(F.col("c")) & F.col("stretch").eqNullSafe(F.col("s")))
    before = F.coalesce("before", "earlier", F.lit(""))
    allowed = F.lit(False)
    for state, roles in template.follows.items():
        allowed = allowed | ((before == state) & F.coalesce(F.col("role").isin(*roles), F.lit(False)))
    learns = F.coalesce(F.col("role").isin(*template.learned), F.lit(False))
    value = {"role": F.url_encode(F.coalesce("role", F.lit(""))), "text": escape(F.col("text"))}
    segments = [F.struct(value.get(kind, F.lit(literal)).alias("text"), (learns if kind == "text" else F.lit(False)).alias("loss")) for kind, literal in template.pieces]
    return rows.select(
        "conv_id", "turn", (F.col("skipped") + F.col("at")).alias("place"), "role", allowed.alias("in_order"),
        F.coalesce(F.col("role").isin(*template.last), F.lit(False)).alias("closes"), F.array(*segments).alias("segments"),
    )


def conversations(formatted: DataFrame) -> DataFrame:
    """(conv_id, valid, segments): one training example per conversation.

    An example is one value, so a conversation must fit into a row here.
    """
    turns = F.array_sort(F.collect_list(F.struct("place", "segments", "closes", "in_order")))
    return formatted.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", (F.forall("turns", lambda t: t["in_order"]) & F.element_at("turns", -1)["closes"]).alias("valid"), F.flatten("turns.segments").alias("segments")
    )


def read_examples(examples: DataFrame) -> DataFrame:
    """Parse ``conversations`` written by CHATML: (conv_id, valid, formatted, turns, learned).

    turns are (role, text) as they were before formatting; learned is all text
    under the loss mask, in order.
    """
    formatted = examples.select("conv_id", "valid", F.array_join("segments.text", "").alias("formatted"), F.filter("segments", lambda s: s["loss"])["text"].alias("loss"))
    parts = F.filter(F.split("formatted", "<\\|im_start\\|>", -1), lambda part: part != "")

    parsed = F.transform(
        parts,
        lambda part: F.struct(
            F.url_decode(F.substring_index(part, "\n", 1)).alias("role"),
            unescape(F.regexp_extract(part, "(?s)^[^\n]*\n(.*)<\\|im_end\\|>\n$", 1)).alias("text"),
        ),
    )
    return formatted.select("conv_id", "valid", "formatted", parsed.alias("turns"), F.array_join(F.transform("loss", unescape), "").alias("learned"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all ``turns`` and describe every conversation from the formatted text."""
    read = read_examples(conversations(format_turns(turns)))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
        "valid",
    )
