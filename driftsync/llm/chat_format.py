"""Chat training texts from logs of message events.

A log holds whole messages, streamed deltas, edits and regenerations.  They are
folded into the final message of each turn, and the turns of a conversation are
rendered with a template.  Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A control string inside a text gets one more backslash after its first
# character, so no text can open or close a turn, and one less restores it.
_CONTROL = r"(\\*)(\||/?s>|/?INST\])"
ESCAPE = rf"regexp_replace({{0}}, r'([<\[]){_CONTROL}', r'$1\\$2$3')"
UNESCAPE = rf"regexp_replace({{0}}, r'([<\[])\\{_CONTROL}', '$1$2$3')"
END = "<|end|>\n"
_TURN = r"r'(?s)(<\|[^|]*\|>\n)(.*?)(<\|end\|>\n)'"


def fold_events(events: DataFrame) -> DataFrame:
    """(conversation, turn, message, role, text): the final state of each message of a log.

    ``events`` has conversation, turn, message (tells apart messages of one
    turn), seq, kind, role and text.  By ``seq``, a ``delta`` adds to the text;
    any other kind (``message``, ``edit``, ``regenerate``) replaces it.  The last
    known role counts.  Null texts are empty; an event delivered twice counts once.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    log = events.groupBy("conversation", "turn", "message").agg(F.sort_array(F.collect_set(event)).alias("log"))
    fresh = "greatest(1, coalesce(array_max(transform(log, (e, i) -> if(e.kind <=> 'delta', 0, i + 1))), 1))"
    text = f"array_join(transform(slice(log, {fresh}, size(log)), e -> e.text), '')"
    role = "coalesce(try_element_at(filter(log, e -> e.role IS NOT NULL), -1).role, '')"
    return log.select("conversation", "turn", "message", F.expr(role).alias("role"), F.expr(text).alias("text"))


def format_conversations(events: DataFrame, learn: str = "assistant") -> DataFrame:
    """(conversation, formatted, mask) per conversation of an event log; see :func:`fold_events` for its columns.

    Each turn reads ``<|role|>``, a line break, the escaped text, ``<|end|>`` and a
    line break.  ``mask`` lists runs of characters (length, loss) that cover
    ``formatted`` in order; loss is true for the texts of the role ``learn``.

    Turns are sorted by turn, then message.  A null conversation is one of its
    own.  An empty log gives no rows.
    """
    mark = F.concat(F.lit("<|"), F.url_encode("role"), F.lit("|>\n"))
    turn = F.struct("turn", "message", mark.alias("mark"), F.expr(ESCAPE.format("text")).alias("body"), (F.col("role") == learn).alias("loss"))
    turns = fold_events(events).groupBy("conversation").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    runs = f"""flatten(transform(turns, t -> array(
        struct(char_length(t.mark) AS length, false AS loss),
        struct(char_length(t.body) AS length, t.loss AS loss),
        struct({len(END)} AS length, false AS loss))))"""
    formatted = "array_join(transform(turns, t -> t.mark || t.body || '<|end|>\\n'), '')"
    return turns.select("conversation", F.expr(formatted).alias("formatted"), F.expr(runs).alias("mask"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """(conversation, turns, learned, formatted): roles and texts read back from rendered conversations.

    ``learned`` is all text under the loss mask, unescaped.
    """
    parts = [f"regexp_extract_all(formatted, {_TURN}, {k})" for k in (1, 2, 3)]
    split = formatted.select("conversation", "formatted", "mask", *(F.expr(p).alias(n) for p, n in zip(parts, ("marks", "bodies", "ends"))))
    role = "url_decode(substr(m, 3, length(m) - 5))"
    turns = f"zip_with(marks, bodies, (m, b) -> struct({role} AS role, {UNESCAPE.format('b')} AS text))"
    pieces = "flatten(zip_with(arrays_zip(marks, bodies), ends, (t, e) -> array(t.marks, t.bodies, e)))"
    masked = f"zip_with({pieces}, mask, (p, r) -> if(r.loss AND char_length(p) = r.length, {UNESCAPE.format('p')}, ''))"
    return split.select("conversation", F.expr(turns).alias("turns"), F.expr(f"array_join({masked}, '')").alias("learned"), "formatted")
