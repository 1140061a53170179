"""Format branching chats as training conversations.

A chat is a tree of replies.  Self-joins that double their reach find every
message's ancestors in a number of steps that grows with the logarithm of the
depth.  A branch (a path from the root to a leaf) is scored by the mean score
of its messages; the best branches of each tree are formatted.

A formatted conversation is kept as one row per turn, to be written in order:
so a chat of any length is handled in bounded memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.storage import stored

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|nl|>"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more where there are some, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def branches(messages: DataFrame, best: int = 1) -> DataFrame:
    """``tree``, ``branch`` (its leaf), ``position`` (from 0) and ``message`` of the ``best`` branches of each tree.

    ``messages``: ``tree``, ``message``, ``parent``, ``score``.  A message whose
    parent is null or missing starts a conversation.  Null scores count as 0,
    ties go to the smaller leaf.  Rows with a null tree or message are left
    out, and repeated messages count once (the smallest parent and score).
    """
    rows = stored(messages.where("tree is not null and message is not null").groupBy("tree", "message")
                  .agg(F.min(F.struct("parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))).alias("m"))
                  .select("tree", "message", "m.parent", "m.score"), "messages")
    there = rows.select("tree", F.col("message").alias("parent"))
    # jumps[k]: from a message to its ancestor 2 ** k steps up, with the scores of the messages left behind.
    jumps = [stored(rows.join(there, ["tree", "parent"]).select("tree", "message", F.col("parent").alias("up"), "score"), "jumps")]
    total = None
    while not jumps[-1].isEmpty():
        total = total or rows.count()
        if 2 ** (len(jumps) - 1) > total:
            raise ValueError("some messages reply to each other in a circle")
        far = jumps[-1].select("tree", F.col("message").alias("up"), F.col("up").alias("far"), F.col("score").alias("more"))
        jumps.append(stored(jumps[-1].join(far, ["tree", "up"])
                            .select("tree", "message", F.col("far").alias("up"), (F.col("score") + F.col("more")).alias("score")), "jumps"))
    jumps.pop()

    parents = jumps[0].select("tree", F.col("up").alias("message")) if jumps else there.select("tree", F.col("parent").alias("message")).limit(0)
    leaves = rows.join(parents, ["tree", "message"], "left_anti").select(
        "tree", F.col("message").alias("branch"), F.col("message").alias("at"), F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("steps"))
    for k, jump in reversed(list(enumerate(jumps))):
        step = jump.select("tree", F.col("message").alias("at"), "up", F.col("score").alias("more"))
        leaves = leaves.join(step, ["tree", "at"], "left").select(
            "tree", "branch", F.coalesce("up", "at").alias("at"), (F.col("sum") + F.coalesce("more", F.lit(0.0))).alias("sum"),
            (F.col("steps") + F.when(F.col("up").isNotNull(), 2 ** k).otherwise(0)).alias("steps"))
    root = rows.select("tree", F.col("message").alias("at"), "score")
    scored = leaves.join(root, ["tree", "at"]).withColumn("mean", (F.col("sum") + F.col("score")) / (F.col("steps") + 1))
    order = Window.partitionBy("tree").orderBy(F.desc("mean"), "branch")
    chosen = (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
              .select("tree", "branch", "steps", F.col("branch").alias("message"), F.lit(0).cast("long").alias("below")))
    # Each step adds, to the messages found, those 2 ** k above: every ancestor is reached exactly once.
    path = stored(chosen, "branches")
    for k, jump in reversed(list(enumerate(jumps))):
        above = path.join(jump.select("tree", "message", "up"), ["tree", "message"]).select(
            "tree", "branch", "steps", F.col("up").alias("message"), (F.col("below") + 2 ** k).alias("below"))
        path = stored(path.unionByName(above), "branches")
    return path.select("tree", "branch", (F.col("steps") - F.col("below")).alias("position"), "message")


def format_turns(turns: DataFrame) -> DataFrame:
    """Add ``formatted``, the turn in the chat template, and ``loss_start`` and ``loss_end``.

    Formatted turns joined in order are the conversation.  The model is to
    learn the characters of ``formatted`` from ``loss_start`` up to
    ``loss_end``: the texts of assistants.  Null roles and texts are empty.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE))
    text = escape(F.coalesce("text", F.lit("")))
    begin = F.length(role) + len(START) + 1
    learned = F.col("role").eqNullSafe("assistant")
    return turns.withColumns({
        "formatted": F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(f"{END}\n")),
        "loss_start": F.when(learned, begin),
        "loss_end": F.when(learned, begin + F.length(text)),
    })


def read_turns(formatted: DataFrame) -> DataFrame:
    """``role``, ``text`` and the learned text, ``loss``, of formatted turns, from ``formatted`` and the loss span alone."""
    body = F.substring("formatted", F.lit(len(START) + 1), F.length("formatted") - len(START) - len(END) - 1)
    first = F.locate("\n", body)
    return formatted.withColumns({
        "role": unescape(F.replace(F.substring(body, F.lit(1), first - 1), F.lit(LINE), F.lit("\n"))),
        "text": unescape(F.substring(body, first + 1, F.length(body))),
        "loss": unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))),
    })
