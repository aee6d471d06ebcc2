"""Conversations as training text, with a loss mask, that reads back as the same turns.

A turn is written as ``### role:``, its text from the next line on, and ``</turn>``. Each turn is parsed again as it is
written. Where the parser finds other turns than were given, control strings in the role or text get a
backslash behind their first character, until both agree; other turns stay as they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Window, functions as F

from agroclimate.llm.common import map_texts

OPEN, NAMED, CLOSE = "### ", ":\n", "</turn>"
#: A control string with any number of backslashes behind its first character.
INSIDE = r"(?<=#)%s(?=\\*## )|(?<=:)%s(?=\\*\n)|(?<=<)%s(?=\\*/turn>)"
PLAIN, ESCAPED = (re.compile(INSIDE % ((mark,) * 3)) for mark in ("", r"\\"))


def escape(text: str) -> str:
    """Add a backslash to every control string."""
    return PLAIN.sub(r"\\", text)


def unescape(text: str) -> str:
    """Take one backslash from every control string that has any."""
    return ESCAPED.sub("", text)


def parse_chat(chat: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a formatted conversation: each ``###`` opens one, the next ``</turn>`` ends its text."""
    turns = []
    for part in chat.split(OPEN)[1:]:
        role, _, rest = part.partition(NAMED)
        turns.append((unescape(role), unescape(rest.partition(CLOSE)[0])))
    return turns


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn, and where its text begins and ends there."""
    given = [(role, text)]
    while True:
        head = f"{OPEN}{role}{NAMED}"
        written = f"{head}{text}{CLOSE}\n"
        if parse_chat(written) == given:
            return written, len(head), len(head) + len(text)
        role, text = escape(role), escape(text)


def format_conversations(
    rows: DataFrame,
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    loss_role: str = "assistant",
) -> DataFrame:
    """Per conversation its id as ``conv``, the formatted ``chat`` and ``loss_spans`` (``from``, ``to``) in it.

    ``rows`` hold one turn each. They are ordered by turn, null first, and equal turns by what is written; repeated rows
    are turns of their own. Null roles and texts are empty. The spans count code points and cover
    the texts of ``loss_role``. Rows without a conversation id form one conversation. Other columns are
    not read. A conversation becomes one value, which Spark limits to 2 GB.
    """

    def start() -> Callable[[str, str | None], list[tuple]]:
        return lambda text, role: [write_turn(role or "", text)]

    turns = rows.select(
        F.col(id_col).alias("conv"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col) == loss_role, F.lit(False)).alias("learned"),
        F.col(role_col).cast("string").alias("role"),
        F.col(text_col).cast("string").alias("text"),
    )
    written = map_texts(turns, "written string, `from` int, `to` int", start, using="role")
    before = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "written").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum(F.char_length("written")).over(before), F.lit(0))
    placed = written.withColumn("begin", begin)
    spans = F.transform(
        F.filter("turns", lambda t: t["learned"]),
        lambda t: F.struct((t["begin"] + t["from"]).alias("from"), (t["begin"] + t["to"]).alias("to")),
    )
    return (
        placed.groupBy("conv")
        .agg(F.sort_array(F.collect_list(F.struct("begin", "written", "learned", "from", "to"))).alias("turns"))
        .select("conv", F.array_join(F.transform("turns", lambda t: t["written"]), "").alias("chat"), spans.alias("loss_spans"))
    )


def describe_chat(chat: str, spans: Iterable[dict]) -> tuple[int, str, int, str, int]:
    """Turns and a digest of them, length and digest of the text under the loss mask, length of the whole."""
    turns = parse_chat(chat)
    learned = "".join(unescape(chat[span["from"] : span["to"]]) for span in spans)
    said = "".join(f"{role}\n{text}\n" for role, text in turns)
    digests = (hashlib.sha256(text.encode()).hexdigest() for text in (said, learned))
    return len(turns), next(digests), len(learned), next(digests), len(chat)


def read_back(chats: DataFrame) -> DataFrame:
    """What formatted conversations say when they are parsed again: see :func:`describe_chat`."""

    def start() -> Callable[[str, list[dict]], list[tuple]]:
        return lambda chat, spans: [describe_chat(chat, spans)]

    added = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return map_texts(chats.withColumnRenamed("chat", "text"), added, start, using="loss_spans")
