"""Chat formatting: conversations as training windows of a bounded number of tokens.

Prefix sums over the turns' tokens cut every conversation at turn boundaries.  Each
window repeats the system turn and a little history, so that the model sees the
context, but only turns that are new in a window count for the loss: every
assistant turn is learned once.  Control strings inside a turn's text are escaped,
and reading a window back restores the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows the opening bracket in control strings of common chat templates, this one included.
CONTROL = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` with a backslash behind the first character of every control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2")


def estimated_tokens(text: Column) -> Column:
    """About one token for four characters, and one for the turn's marks."""
    return F.ceil(F.length(text) / 4) + 1


def format_windows(conversations: DataFrame, budget: int = 1024, history: int = 128, tokens=estimated_tokens) -> DataFrame:
    """Training windows of ``conversations`` (conv_id, turn, role, text).

    One row for each window: ``conv_id``, ``window`` (ascending, may have gaps),
    ``formatted``, ``n_repeated`` (leading turns that earlier windows hold too),
    ``n_tokens``, and ``loss``, the character spans (start from 0, length) of the
    assistant texts to learn.  ``tokens`` estimates a text's length.  A window holds
    at most ``budget`` tokens unless a single turn and the system turn exceed it.

    Null texts and roles count as empty, null conversation ids as one conversation.
    Turns that share a number are ordered by role and text; a null number comes
    first.  Repeated rows stay repeated.  Other columns are ignored.
    """
    in_order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    whole = W.partitionBy("conv_id")
    is_system = (F.col("at") == 0) & (F.col("role") == "system")
    turns = (
        conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("tokens", tokens(F.col("text")).cast("long"))
        .withColumn("at", F.row_number().over(in_order).cast("long") - 1)
        .withColumn("system", is_system)
        .withColumn("counted", F.when(F.col("system"), F.lit(0)).otherwise(F.col("tokens")))
        .withColumn("before", F.sum("counted").over(in_order.rowsBetween(W.unboundedPreceding, 0)) - F.col("counted"))
        .withColumn("fixed", F.max(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(whole) + F.max("counted").over(whole))
        # A span ends with the turn that reaches it, so room for the longest turn is set aside.
        .withColumn("history", F.when(F.col("fixed") + history + budget // 8 <= budget, F.lit(history)).otherwise(0))
        .withColumn("span", budget - F.col("fixed") - F.col("history"))
        # With little room left, every turn gets a window of its own.
        .withColumn("own", F.when(F.col("span") < budget // 8, F.greatest(F.col("at") - F.max(F.col("system").cast("long")).over(whole), F.lit(0))).otherwise(F.floor(F.col("before") / F.col("span"))))
        .withColumn("last", F.max("own").over(whole))
    )
    until = F.when(F.col("system"), F.col("last")).otherwise(F.when(F.col("history") == 0, F.col("own")).otherwise(F.least("last", F.floor((F.col("before") + F.col("history")) / F.col("span")))))
    header = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    pieces = (
        turns.select("conv_id", "at", "role", "tokens", "own", header.alias("header"), escape(F.col("text")).alias("body"), until.alias("until"))
        .withColumn("window", F.explode(F.sequence("own", "until")))
    ).withColumn("piece", F.concat("header", "body", F.lit(END)))
    along = W.partitionBy("conv_id", "window").orderBy("at")
    fresh = F.col("window") == F.col("own")
    return (
        pieces.repartition("conv_id", "window")
        .withColumn("start", F.sum(F.length("piece")).over(along.rowsBetween(W.unboundedPreceding, 0)) - F.length("piece") + F.length("header"))
        .groupBy("conv_id", "window")
        .agg(
            F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("pieces"),
            F.count(F.when(~fresh, 1)).alias("n_repeated"),
            F.count(F.when(fresh, 1)).alias("n_new"),
            F.sum("tokens").alias("n_tokens"),
            F.array_sort(F.collect_list(F.when(fresh & (F.col("role") == "assistant"), F.struct("start", F.length("body").cast("long").alias("length"))))).alias("loss"),
        )
        .where("n_new > 0")
        .select("conv_id", "window", F.array_join("pieces.piece", "").alias("formatted"), "n_repeated", "n_tokens", "loss")
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """The new turns of every window, read back from its formatted text.

    Columns: ``conv_id``, ``window``, ``turns`` (role, text), ``learned`` (the texts
    under the loss spans) and ``formatted_chars``.
    """
    parts = F.slice(F.split("formatted", r"<\|end\|>"), F.col("n_repeated").cast("int") + 1, F.size(F.split("formatted", r"<\|end\|>")))
    turns = F.transform(
        F.filter(parts, lambda p: p != ""),
        lambda p: F.struct(
            unescape(F.substring(F.substring_index(p, TEXT, 1), F.lit(len(TURN) + 1), F.length(p))).alias("role"),
            unescape(F.substring(p, F.instr(p, F.lit(TEXT)) + len(TEXT), F.length(p))).alias("text"),
        ),
    )
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return windows.select("conv_id", "window", turns.alias("turns"), learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))


def round_trip_digests(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation as its training windows give it back.

    Comparing them with digests of the source proves that formatting lost nothing:
    ``turns_sha256`` covers role and text of each turn, a line each;
    ``loss_sha256`` and ``loss_chars`` all text that will be learned.
    """
    whole = (
        read_windows(format_windows(conversations))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("window", "turns", "learned"))).alias("w"), F.sum("formatted_chars").alias("formatted_chars"))
        .select("conv_id", "formatted_chars", F.flatten("w.turns").alias("turns"), F.array_join(F.flatten("w.learned"), "").alias("learned"))
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )
