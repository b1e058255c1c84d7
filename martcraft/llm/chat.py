"""Formats conversations into training windows of bounded length.

Turns are laid out along a line by the running sum of their tokens.  The line is
cut at multiples of the room a window has for new turns; a turn that crosses a
cut gets a window of its own, so windows hold whole turns and only a turn longer
than the room exceeds it.  Each window opens with the conversation's system turn
and repeats the last turns before it as far as the history allowance goes.
Repeated turns are masked: every assistant text is learned exactly once.

A turn is written ``<|role|>text</s>``.  Where a text itself holds a control
string, a backslash is put after its first character, and one more where there
are some already, so that texts can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEW_TOKENS = 1_024
HISTORY_TOKENS = 256
# Control strings of common chat templates, as an opening character and the rest.
_CONTROLS = r"(\||/?s>|/?INST\]|/?SYS>|<SYS>>|</SYS>>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROLS, r"$1\\$2$3")


def restored(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROLS, r"$1$2$3")


def estimated_tokens(text: Column) -> Column:
    """About four characters a token, and one for the turn's markup."""
    return F.ceil(F.length(text) / 4) + 1


def format_windows(turns: DataFrame, new_tokens: int = NEW_TOKENS, history_tokens: int = HISTORY_TOKENS,
                   tokens=estimated_tokens) -> DataFrame:
    """``conv_id, window, formatted, spans`` for rows ``conv_id, turn, role, text``.

    ``spans`` describes each turn in ``formatted``: its position ``number`` in the
    conversation, ``start`` and ``length`` of the whole turn and ``text_start`` and
    ``text_length`` of its text, in code points from 0; ``repeated`` turns appear as
    new in an earlier window, and ``learned`` ones are under the loss mask.

    Null roles and texts are empty.  Turns are ordered by ``turn`` (null first),
    then role and text; repeated rows are turns of their own.  Rows with a null
    ``conv_id`` form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    laid = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("tokens", tokens(F.col("text")).cast("long"))
            .withColumns({"number": F.row_number().over(order), "end": F.sum("tokens").over(so_far),
                          "opening": F.first(F.struct("role", "text")).over(so_far)}))
    begin = F.col("end") - F.col("tokens")
    cut = F.floor(begin / new_tokens)
    crosses = F.floor((F.col("end") - 1) / new_tokens) > cut
    # Windows are numbered 2k for the turns within cut k and 2k + 1 for the one that crosses its end.
    laid = laid.withColumns({"begin": begin, "own": (2 * cut + crosses.cast("int")).cast("long")})
    # A turn is history of the windows that start within the allowance after it.
    last = 2 * F.floor((F.col("begin") + history_tokens) / new_tokens) + 1
    copies = laid.withColumn("window", F.explode(F.sequence("own", F.greatest("own", last.cast("long")))))
    turn = F.struct("number", "begin", "role", "text", (F.col("own") < F.col("window")).alias("repeated"))
    grouped = copies.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), F.min(F.when(F.col("own") == F.col("window"), F.col("begin"))).alias("first"),
        F.min("opening").alias("opening")).where("first is not null")
    near = F.filter("turns", lambda t: ~t["repeated"] | (t["begin"] >= F.col("first") - history_tokens))
    system = F.struct(F.lit(1).alias("number"), F.lit(0).cast("long").alias("begin"), F.col("opening.role").alias("role"),
                      F.col("opening.text").alias("text"), F.lit(True).alias("repeated"))
    kept = grouped.withColumn("turns", near).withColumn("turns", F.when(
        (F.col("opening.role") == "system") & (F.get("turns", 0)["number"] > 1), F.concat(F.array(system), "turns")).otherwise(F.col("turns")))
    written = kept.withColumn("written", F.transform("turns", lambda t: F.struct(
        t["number"].alias("number"), F.concat(F.lit("<|"), escaped(t["role"]), F.lit("|>")).alias("head"),
        escaped(t["text"]).alias("text"), t["repeated"].alias("repeated"), (~t["repeated"] & (t["role"] == "assistant")).alias("learned"))))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<number:int,start:int,length:int,text_start:int,text_length:int,repeated:boolean,learned:boolean>>").alias("spans"))

    def add(state, t):
        head, text = F.length(t["head"]), F.length(t["text"])
        size = head + text + len("</s>")
        span = F.struct(t["number"].alias("number"), state["at"].alias("start"), size.alias("length"), (state["at"] + head).alias("text_start"),
                        text.alias("text_length"), t["repeated"].alias("repeated"), t["learned"].alias("learned"))
        return F.struct((state["at"] + size).alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return written.select(
        "conv_id", "window",
        F.array_join(F.transform("written", lambda t: F.concat(t["head"], t["text"], F.lit("</s>"))), "").alias("formatted"),
        F.aggregate("written", nothing, add)["spans"].alias("spans"))


def read_windows(windows: DataFrame) -> DataFrame:
    """One row per conversation, restored from its formatted windows.

    ``n_turns`` and ``turns_sha256`` cover each turn once, in order, as role,
    line feed, text, line feed; ``loss_chars`` and ``loss_sha256`` all text under
    the loss mask; ``formatted_chars`` is the length of all windows.
    """
    def cut(start, length):
        return F.substring(F.col("formatted"), start + 1, length)

    turns = F.transform(F.filter("spans", lambda s: ~s["repeated"]), lambda s: F.struct(
        s["number"].alias("number"), restored(cut(s["start"] + 2, s["text_start"] - s["start"] - 4)).alias("role"),
        restored(cut(s["text_start"], s["text_length"])).alias("text"), s["learned"].alias("learned")))
    whole = windows.groupBy("conv_id").agg(
        F.flatten(F.collect_list(turns)).alias("turns"), F.sum(F.length("formatted")).alias("formatted_chars")).withColumn("turns", F.sort_array("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["text"]), "")
    return whole.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
