"""Formatting conversations for training, with a mask of what to learn from.

The chat template is a black box: a function from turns to a string.  Where a
turn stands in its output is found by rendering one more turn at a time and
comparing each output with the one before.  This works for any template that
appends; one that rewrites earlier turns is detected and reported.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role, text
Template = Callable[[list[Turn]], str]

#: Strings with a meaning to chat models: those of this template and others in wide use.
CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[])(\\*)\\(\||/?s>|/?INST\])")
TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.S)
#: Stands in for a text to see where the template puts it.
PROBE = "\ue000\ue001\ue000"
#: Turns rendered as one history by templates that format each turn by itself, so that work grows with the length.
HISTORY = 256
#: Formatted text and conversations handed back to Spark at once.
FRAME_CHARS, FRAME_ROWS = 4_000_000, 1_000


@lru_cache(maxsize=64)  # Growing histories ask for the same texts again.
def escape(text: str) -> str:
    """Put a backslash into control strings, one more where there are some already."""
    return CONTROL.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn's role and text between markers."""
    return "".join(f"<|turn|>{escape(role)}<|text|>{escape(text)}<|end|>\n" for role, text in turns)


#: Declares that the output for a conversation is that for its parts, joined.  Other templates get all turns before.
marked_turns.each_turn_alone = True


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` was given."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def locate(turns: list[Turn], template: Template) -> tuple[str, list[tuple[int, int] | None], bool]:
    """The formatted turns, where each text stands in them, and whether history stayed as it was.

    If a later turn changes what was rendered before, the positions of texts
    before the change no longer hold, so no positions are given.  A text that
    the template leaves out has None.
    """
    rendered, places, kept = "", [], True
    for i, (role, text) in enumerate(turns):
        longer = template(turns[:i + 1])
        kept = kept and longer.startswith(rendered)
        probe = template([*turns[:i], (role, PROBE)])
        start = probe.find(PROBE, len(rendered))
        places.append(None if start < 0 else (start, len(longer) - (len(probe) - start - len(PROBE))))
        rendered = longer
    return rendered, places if kept else [None] * len(turns), kept


def format_turns(turns: list[Turn], learn_from: str, template: Template) -> tuple[str, list[tuple[int, int]], bool]:
    """The whole conversation, the spans to learn from, and whether the template kept its history."""
    parts, spans, size, all_kept = [], [], 0, True
    step = HISTORY if getattr(template, "each_turn_alone", False) else max(len(turns), 1)
    for i in range(0, len(turns), step):
        part = turns[i:i + step]
        text, places, kept = locate(part, template)
        spans += [(size + place[0], size + place[1]) for place, (role, _) in zip(places, part)
                  if place and role == learn_from]
        parts.append(text)
        size, all_kept = size + len(text), all_kept and kept
    return "".join(parts), spans, all_kept


def conversations_in(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str | None, list[Turn]]]:
    """Conversations from rows that are sorted by conversation, also across frames."""
    rows = (row for f in frames for row in zip(f["conv_id"], f["role"].fillna(""), f["text"].fillna("")))
    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        yield conv_id, [(role, text) for _, role, text in turns]


def format_conversations(turns: DataFrame, learn_from: str = "assistant",
                         template: Template = marked_turns) -> DataFrame:
    """Each conversation as one training text.

    ``turns`` has conv_id, turn, role and text.  Returns conv_id, text (the
    formatted conversation), learn (spans of the texts by ``learn_from``, in
    code points, end exclusive) and history_kept.  NULL roles and texts are
    empty; rows without a conv_id form one conversation.  Rows that tie on
    turn are ordered by role and text, and repeated rows stay.

    A template is given all turns of a conversation up to each one, so its work
    grows with the square of their number, unless it has the attribute
    ``each_turn_alone``, as the default one does.

    A conversation becomes one string and so has to fit one task; others
    stream past it.
    """
    # Ids pass through pandas as text, which keeps all their digits beside a missing one.
    conv_type = turns.schema["conv_id"].dataType
    ordered = (turns.select(F.col("conv_id").cast("string"), "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))

    def run(frames):
        rows, size = [], 0
        for conv_id, own in conversations_in(frames):
            text, spans, kept = format_turns(own, learn_from, template)
            rows.append((conv_id, text, [{"start": a, "end": b} for a, b in spans], kept))
            size += len(text)
            if size >= FRAME_CHARS or len(rows) >= FRAME_ROWS:
                yield pd.DataFrame(rows, columns=columns)
                rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    columns = ["conv_id", "text", "learn", "history_kept"]

    found = ordered.mapInPandas(run, "conv_id string, text string, learn array<struct<start: long, end: long>>, "
                                     "history_kept boolean")
    return found.withColumn("conv_id", F.col("conv_id").cast(conv_type))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Check values of formatted conversations, read back from the formatted text.

    ``formatted`` comes from ``format_conversations`` with the default
    template.  Returns conv_id, n_turns, turns_sha256 (role, line feed, text,
    line feed for each turn), loss_chars and loss_sha256 (the text to learn
    from, unescaped) and formatted_chars.
    """
    def run(frames):
        for f in frames:
            rows = []
            for text, spans in zip(f["text"], f["learn"]):
                turns = read_turns(text)
                learnt = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                rows.append((len(turns), _sha256("".join(f"{role}\n{said}\n" for role, said in turns)), len(learnt),
                             _sha256(learnt), len(text)))
            columns = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pd.concat([f[["conv_id"]], pd.DataFrame(rows, columns=columns, index=f.index)], axis=1)

    found = formatted.select(F.col("conv_id").cast("string"), "text", "learn").mapInPandas(
        run, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")
    return found.withColumn("conv_id", F.col("conv_id").cast(formatted.schema["conv_id"].dataType))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
