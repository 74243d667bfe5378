"""Format conversations as training windows of bounded size.

A conversation longer than the budget becomes several windows. Prefix sums of
the turns' token counts decide which turns a window adds, so each turn is
added by exactly one window and windows start and end between turns. Every
window begins with the conversation's system turn, repeats the turns just
before its own as history, and is trained on its own assistant turns only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapemeter.llm.columns import running_total, text_of

END = "<|end|>"
# Control strings of this template and of common others. A backslash is put
# behind their first character, and backslashes of the text are doubled, so
# no text can open or close a turn and every text can be read back.
_CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|/?SYS>>|<SYS>>)"
_TURN_MARKS = 6  # tokens that the marks around a turn take
_TURNS_PER_BUCKET = 256


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def token_estimate(text: Column) -> Column:
    """Tokens a text takes, counted as letter, digit and symbol runs of at most four characters."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,4}|\p{N}{1,3}|[^\s\p{L}\p{N}]{1,4}"))


def chat_windows(turns: DataFrame, new_tokens: int = 1536, history_tokens: int = 512) -> DataFrame:
    """Windows of at most ``new_tokens`` added and ``history_tokens`` repeated tokens.

    ``turns`` has (conv_id, turn, role, text). A turn longer than
    ``new_tokens`` gets a window of its own, whole. Null roles and texts count
    as empty; null conversation ids form one conversation, null turn numbers
    come first; rows that repeat a turn number are turns of their own, ordered
    by role and text. Other columns are ignored. An empty table has no windows.

    Columns: conv_id, window (its place in the conversation), n_turns (turns
    it adds), formatted (the text to train on), new_from (characters before
    the first added turn) and segments, an array of (text, trained) whose
    texts joined are ``formatted``: loss is taken where ``trained`` is true.
    """
    if not 0 <= history_tokens <= new_tokens:
        raise ValueError("history_tokens must lie between 0 and new_tokens")
    rows = turns.select(turns["conv_id"], turns["turn"].cast("long").alias("turn"),
                        text_of(turns, "role").alias("role"), text_of(turns, "text").alias("text"))
    rows = (rows.withColumn("bucket", F.expr(f"turn div {_TURNS_PER_BUCKET} - if(turn < 0, 1, 0)"))
            .withColumn("tokens", (token_estimate(F.col("text")) + _TURN_MARKS).cast("long")))
    placed = running_total(rows, ["conv_id"], "bucket", ["turn", "role", "text"], "tokens", "before")
    first_cell = F.expr(f"before div {new_tokens}")
    last_cell = F.expr(f"(before + tokens - 1) div {new_tokens}")
    # Turns that lie inside one budget cell share a window, numbered 2c. A turn
    # that crosses into the next cell would overfill it and has window 2c + 1.
    placed = placed.withColumn("window", first_cell * 2 + F.when(first_cell == last_cell, 0).otherwise(1))
    starts = (placed.groupBy("conv_id", "window").agg(F.min("before").alias("start"))
              .select(F.col("conv_id").alias("__conv"), F.col("window").alias("__window"), "start"))
    # History reaches back no further than one cell, so the next three windows
    # are all that can repeat a turn.
    ahead = placed.withColumn("later", F.explode(F.sequence(F.col("window") + 1, F.col("window") + 3)))
    history = (ahead.where(F.expr(f"(later div 2) * {new_tokens} - before <= {history_tokens}"))
               .join(starts, F.col("conv_id").eqNullSafe(F.col("__conv"))
                     & (F.col("later") == F.col("__window")))
               .where(F.col("start") - F.col("before") <= history_tokens)
               .withColumn("window", F.col("later")))
    retained = (placed.where((F.col("before") == 0) & (F.col("role") == "system"))
                .select("conv_id", "turn", "role", "text", "before")
                .join(starts.where("start > 0"), F.col("conv_id").eqNullSafe(F.col("__conv")))
                .withColumn("window", F.col("__window")))
    columns = ["conv_id", "window", "before", "turn", "role", "text"]
    pieces = (placed.select(*columns, F.lit(True).alias("new"))
              .unionByName(history.where("before > 0 or role <> 'system'")
                           .select(*columns, F.lit(False).alias("new")))
              .unionByName(retained.select(*columns, F.lit(False).alias("new"))))
    turn = F.struct("before", "new", F.concat(
        F.lit("<|"), F.regexp_replace("role", r"([\\|<\[])", r"\\$1"), F.lit("|>")).alias("open"), escape(F.col("text")).alias("body"),
        (F.col("new") & (F.col("role") == "assistant")).alias("trained"))
    windows = (pieces.groupBy("conv_id", "window")
               .agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(t["open"].alias("text"), F.lit(False).alias("trained")),
        F.struct(t["body"].alias("text"), t["trained"].alias("trained")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("trained")))))
    repeated = F.transform(F.filter("turns", lambda t: ~t["new"]),
                           lambda t: F.concat(t["open"], t["body"], F.lit(END)))
    return (windows.withColumn("segments", segments)
            .select("conv_id", "window",
                    F.size(F.filter("turns", lambda t: t["new"])).cast("long").alias("n_turns"),
                    F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                    F.length(F.array_join(repeated, "")).alias("new_from"), "segments"))


def read_back(windows: DataFrame) -> DataFrame:
    """Parse formatted windows into what they add, per conversation.

    Columns: conv_id, n_turns, turns (role, line feed, text, line feed for
    each turn, in order), trained (all text under the loss mask, in order),
    formatted_chars. A conversation's texts are joined here, so this is for
    checking and for conversations that fit in one row.
    """
    added = F.split(F.expr("substring(formatted, new_from + 1)"), r"<\|end\|>")
    parsed = F.transform(F.slice(added, 1, F.greatest(F.size(added) - 1, F.lit(0))), lambda t: F.concat(
        unescape(F.regexp_extract(t, r"(?s)^<\|((?:[^\\|]|\\.)*)\|>", 1)), F.lit("\n"),
        unescape(F.regexp_replace(t, r"(?s)^<\|(?:[^\\|]|\\.)*+\|>", "")), F.lit("\n")))
    trained = F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescape(s["text"]))
    parts = windows.select("conv_id", "n_turns", F.length("formatted").alias("chars"), F.struct(
        "window", F.array_join(parsed, "").alias("turns"),
        F.array_join(trained, "").alias("trained")).alias("part"))
    joined = parts.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list("part")).alias("parts"))
    return joined.select(
        "conv_id", "n_turns", F.array_join(F.col("parts.turns"), "").alias("turns"),
        F.array_join(F.col("parts.trained"), "").alias("trained"), "formatted_chars")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of its trained text, read back from the windows."""
    return read_back(chat_windows(turns)).select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")
