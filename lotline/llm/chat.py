"""Rebuild conversations from an event log and format them for training.

A log holds what happened to each message in order: it began, streamed pieces
were added, it was edited, or generated anew. Folding the events of a message
gives its final text. Messages are folded on their own before a conversation is put together,
so a conversation with a large share of all events is spread over many tasks.

A formatted conversation is one string of turns, each ``<turn ROLE>TEXT</turn>``
and a line break. ``<`` inside a text is escaped, so no text can open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
_CLOSE = "</turn>\n"


def fold_events(events: DataFrame) -> DataFrame:
    """``conversation``, ``message``, ``role`` and final ``text`` from a log of events.

    Events have a ``conversation``, a ``sequence`` number, the number of the ``message``, a
    ``role``, a ``kind`` and a ``text``. Kinds: ``delta`` adds its text, ``edit`` puts its text in place of
    all before, and ``regenerate`` clears the message for new deltas. An event
    delivered twice counts once; a null text is empty; the last known role holds.
    """
    event = F.struct("sequence", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.array_sort(F.collect_set(event))
    last = F.array_max(F.transform("events", lambda e: F.when(e["kind"] != "delta", e["sequence"])))
    kept = F.filter("events", lambda e: F.col("last").isNull() | (e["sequence"] >= F.col("last")))
    messages = events.groupBy("conversation", "message").agg(ordered.alias("events")).withColumn("last", last)
    roles = F.array_compact(F.transform("events", lambda e: e["role"]))
    return messages.select(
        "conversation", "message", F.try_element_at(roles, F.lit(-1)).alias("role"),
        F.array_join(F.transform(kept, lambda e: F.when(e["kind"] == "regenerate", "").otherwise(e["text"])), "").alias("text"),
    )


def escape(text: Column) -> Column:
    r"""Write ``\``, ``<`` and ``>`` as ``\\``, ``\l`` and ``\g``."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("<"), F.lit("\\l")), F.lit(">"), F.lit("\\g"))


def unescape(text: Column) -> Column:
    """The text before :func:`escape`."""
    parts = F.split(text, r"\\\\")
    plain = F.transform(parts, lambda p: F.replace(F.replace(p, F.lit("\\l"), F.lit("<")), F.lit("\\g"), F.lit(">")))
    return F.array_join(plain, "\\")


def format_conversations(messages: DataFrame) -> DataFrame:
    """``conversation``, ``formatted`` and ``loss``, the spans of text to learn from.

    ``loss`` has the start (from 0) and length, in characters of ``formatted``, of each
    assistant text, in order. A null role or text is empty. One conversation makes one row.
    """
    opening = F.concat(F.lit("<turn "), escape(F.coalesce("role", F.lit(""))), F.lit(">"))
    turns = messages.select(
        "conversation", "message", (F.coalesce("role", F.lit("")) == LEARNED_ROLE).alias("learned"),
        opening.alias("opening"), escape(F.coalesce("text", F.lit(""))).alias("body"),
    )
    before = Window.partitionBy("conversation").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("opening") + F.length("body") + len(_CLOSE)
    turns = turns.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("opening"))
    span = F.when(F.col("learned"), F.struct("start", F.length("body").cast("long").alias("length")))
    turn = F.struct("message", F.concat("opening", "body", F.lit(_CLOSE)).alias("turn"))
    rows = turns.groupBy("conversation").agg(F.array_sort(F.collect_list(turn)).alias("turns"), F.array_sort(F.collect_list(span)).alias("loss"))
    return rows.select("conversation", F.array_join("turns.turn", "").alias("formatted"), "loss")


def read_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of every turn of a formatted conversation."""
    turns = F.filter(F.split(formatted, _CLOSE), lambda t: t != "")
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.substring_index(F.substring(t, len("<turn ") + 1, 1 << 30), ">", 1)).alias("role"),
            unescape(F.substring(t, F.instr(t, ">") + 1, F.length(t))).alias("text"),
        ),
    )


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
