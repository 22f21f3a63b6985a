"""Chat transcripts as training text with a loss flag for every segment.

A declarative template names the control strings that mark turns, the roles
that bear loss and the order in which roles may follow each other.  All work is
done with built-in functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, and which roles the model learns to produce.

    ``after`` is the state machine of turn order: for each role, the roles
    that may follow it (``""`` stands for the start).  A conversation may end
    only after one of the ``final`` roles.  ``reserved`` are further control
    strings of the tokenizer that no text may contain as they are.
    """

    opening: str = "<s>[ROLE]"
    body: str = "[TEXT]"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "[ROLE]")
    learned: tuple[str, ...] = ("assistant",)
    after: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",),
        "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)

    def _marks(self) -> tuple[str, str]:
        """What control strings start with, and what follows in them."""
        marks = {self.opening, self.body, self.closing, *self.reserved}
        return ("[" + "".join(sorted({re.escape(m[0]) for m in marks})) + "]",
                "|".join(re.escape(m[1:]) for m in sorted(marks)))

    def escape(self, text: Column) -> Column:
        """Put a backslash after the first character of every control string.

        Strings that already have backslashes there get one more, so that
        ``unescape`` gives back every text exactly.
        """
        first, rest = self._marks()
        return F.regexp_replace(text, rf"({first})(\\*)(?={rest})", r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        first, rest = self._marks()
        return F.regexp_replace(text, rf"({first})\\(\\*)(?={rest})", "$1$2")


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Format conversations given as rows ``conv_id, turn, role, text``.

    Returns one row per conversation: ``conv_id``; ``valid``, whether its roles
    follow the template's turn order; and ``segments``, an array of ``text``
    and ``loss`` whose texts make up the training text in order.  Loss falls on
    the texts of learned roles and on nothing else.

    Turns that break the order are formatted too, so callers decide what to do
    with such conversations.  Null roles and texts count as empty.  Turns with
    the same number are ordered by role and text, null numbers come first, and
    repeated rows are repeated turns.  Null ids form one conversation.  Other
    columns are ignored.  A training text is one value, so the turns of a
    conversation meet in one row; nothing else is gathered.
    """
    empty = F.lit("")
    turn = F.struct(F.col("turn"), F.coalesce("role", empty).alias("role"),
                    F.coalesce("text", empty).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    allowed = F.array(*[F.lit(f"{before}\n{role}") for before, roles in template.after.items()
                        for role in roles])
    broken = F.lit("\n")  # no role leads out of this state
    last = F.aggregate("turns", empty, lambda state, t: F.when(
        F.array_contains(allowed, F.concat(state, F.lit("\n"), t["role"])), t["role"])
        .otherwise(broken))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(t: Column) -> Column:
        header = F.concat(F.lit(template.opening), template.escape(t["role"]),
                          F.lit(template.body))
        return F.array(segment(header, F.lit(False)),
                       segment(template.escape(t["text"]), t["role"].isin(*template.learned)),
                       segment(F.lit(template.closing), F.lit(False)))

    return chats.select("conv_id", last.isin(*template.final).alias("valid"),
                        F.flatten(F.transform("turns", written)).alias("segments"))


def chat_text(segments: Column) -> Column:
    """The training text that the segments make up."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Roles and original texts back from a training text, in order."""
    def turn(written: Column) -> Column:
        parts = F.split(written, re.escape(template.body), 2)
        return F.struct(template.unescape(parts[0]).alias("role"),
                        template.unescape(parts[1]).alias("text"))

    # Every turn starts with the opening; what precedes the first is nothing.
    turns = F.split(text, re.escape(template.closing) + "(?:" + re.escape(template.opening)
                    + r"|\z)", -1)
    first = F.substring(turns[0], len(template.opening) + 1, 2**31 - 1)
    bodies = F.concat(F.array(first), F.slice(turns, 2, F.greatest(F.size(turns) - 2, F.lit(0))))
    return F.transform(bodies, turn)


def learned_text(segments: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """The original text under the loss mask, segment after segment."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: template.unescape(s["text"])), "")
