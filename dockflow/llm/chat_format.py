"""Format reply trees as training conversations: one chosen path from root to leaf each.

Messages name the message that they answer. Self-joins that double their reach add up each path's
score from leaf to root; the best leaves of every tree are chosen, and the same jumps then list
the messages above them. A path becomes one text with marked turns, and a loss mask that covers
what the assistant says.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.storage import stored

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|line|>"
SPAN = "array<struct<start: int, length: int>>"


def escape(text: Column) -> Column:
    """``text`` without control strings: one more backslash stands between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def reply_chains(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Plain conversations as reply trees: ``(tree, message, parent, role, text, score)``, each turn answering the one before.

    Turns without a number come first; equal numbers are ordered by role, then text.
    """
    order = F.row_number().over(Window.partitionBy(conversation).orderBy(turn, role, text)).cast("long")
    rows = turns.select(F.col(conversation).alias("tree"), order.alias("message"), F.col(role).alias("role"), F.col(text).alias("text"))
    return rows.select("tree", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"),
                       "role", "text", F.lit(0.0).alias("score"))


def _jumps(nodes: DataFrame) -> list[DataFrame]:
    """``(tree, message, up, score, steps)`` for reaches of 1, 2, 4 ...: the message that far above, and the sum of scores on the way.

    Messages whose way ends sooner have a null ``up``; they are in no later table. A ring of
    replies never ends: once a round ends no more ways, only rings and what hangs on them are left.
    """
    tables, now = [], nodes
    while True:
        now = stored(now, "jumps")
        tables.append(now)
        ended, going = now.agg(F.count_if(F.col("up").isNull()), F.count("up")).first()
        if not going or not ended:
            return tables
        known = reduce(DataFrame.union, [now, *[t.where("up IS NULL") for t in tables[:-1]]])
        above = known.select(F.col("tree").alias("t"), F.col("message").alias("m"), F.col("up").alias("next"),
                           F.col("score").alias("more"), F.col("steps").alias("further"))
        now = (now.where("up IS NOT NULL").join(above, F.col("tree").eqNullSafe(F.col("t")) & (F.col("up") == F.col("m")))
               .select("tree", "message", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"),
                       (F.col("steps") + F.col("further")).alias("steps")))


def chosen_paths(messages: DataFrame, best: int = 1) -> DataFrame:
    """``(tree, branch, leaf, score, message, steps)``: the messages on the ``best`` paths of every tree.

    A path's score is the mean of its messages' scores; equal ones are ordered by leaf. ``branch``
    counts the chosen paths of a tree from 1, ``steps`` how far a message lies above the leaf.
    """
    given = messages.select("tree", "message", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    known = given.select(F.col("tree").alias("t"), F.col("message").alias("up"))
    is_parent = F.col("tree").eqNullSafe(F.col("t")) & (F.col("parent") == F.col("up"))
    tables = _jumps(given.join(known, is_parent, "left").select("tree", "message", "up", "score", F.lit(1).alias("steps")))
    answered = tables[0].select(F.col("tree").alias("t"), F.col("up").alias("m")).where("m IS NOT NULL")
    whole = reduce(DataFrame.union, [t.where("up IS NULL") for t in tables])
    leaves = whole.join(answered, F.col("tree").eqNullSafe(F.col("t")) & (F.col("message") == F.col("m")), "left_anti")
    score = F.col("score") / F.col("steps")
    branch = F.row_number().over(Window.partitionBy("tree").orderBy(score.desc(), "message"))
    found = (leaves.withColumn("branch", branch).where(F.col("branch") <= best)
             .select("tree", "branch", F.col("message").alias("leaf"), score.alias("score"), "message", F.lit(0).alias("steps")))
    # Every number of steps is one sum of different powers of two, so each message is met once.
    for k in reversed(range(len(tables) - 1)):
        up = tables[k].where("up IS NOT NULL").select(F.col("tree").alias("t"), F.col("message").alias("m"), "up")
        higher = (found.join(up, F.col("tree").eqNullSafe(F.col("t")) & (F.col("message") == F.col("m")))
                  .select("tree", "branch", "leaf", "score", F.col("up").alias("message"), F.col("steps") + (1 << k)))
        found = stored(found.union(higher), "paths")
    return found


def format_paths(messages: DataFrame, best: int = 1, learn_from: str = "assistant") -> DataFrame:
    """``(tree, branch, leaf, score, n_turns, text, loss)``: a conversation for each of the ``best`` paths of every tree.

    ``messages`` has ``tree``, ``message`` (unique in its tree), ``parent``, ``role``, ``text`` and
    ``score``; other columns are not read. ``text`` marks where turns start and end; control
    strings inside roles and texts are escaped, see :func:`read_turns`. ``loss`` lists where in
    ``text``, in characters, the texts of the role ``learn_from`` stand. Null roles and texts are
    empty, null scores 0. A message whose parent is missing is a root. Of messages that repeat
    an id one stays, the first by parent, role and text; those without an id, and rings of
    replies, are in no path. An empty table gives an empty result.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    first = F.row_number().over(Window.partitionBy("tree", "message").orderBy("parent", "role", "text", "score"))
    rows = stored(messages.where("message IS NOT NULL").withColumn("copy", first).where("copy = 1")
                  .select("tree", "message", "parent", role.alias("role"), text.alias("text"), "score"), "messages")
    head = F.concat(F.lit(START), F.regexp_replace(escape(F.col("role")), "\n", BREAK.replace("|", r"\|")), F.lit("\n"))
    written = rows.select(F.col("tree").alias("t"), F.col("message").alias("m"), head.alias("head"), escape(F.col("text")).alias("said"),
                          (F.col("role") == learn_from).alias("learnt"))
    turns = (chosen_paths(rows, best).join(written, F.col("tree").eqNullSafe(F.col("t")) & (F.col("message") == F.col("m")))
             .withColumn("turn", F.concat("head", "said", F.lit(f"{END}\n"))))
    path = ["tree", "branch", "leaf", "score"]
    upto = F.sum(F.length("turn")).over(Window.partitionBy(*path).orderBy(F.desc("steps")))
    start = (upto - F.length("turn") + F.length("head")).cast("int")
    span = F.when(F.col("learnt"), F.struct(start.alias("start"), F.length("said").alias("length")))
    parts = turns.select(*path, (-F.col("steps")).alias("place"), "turn", span.alias("span"))
    whole = parts.groupBy(*path).agg(F.sort_array(F.collect_list(F.struct("place", "turn"))).alias("turns"),
                                     F.sort_array(F.collect_list("span")).cast(SPAN).alias("loss"))
    return whole.select(*path, F.size("turns").alias("n_turns"), F.array_join("turns.turn", "").alias("text"), "loss")


def read_turns(text: str | Column) -> Column:
    """The roles and texts in a formatted conversation, as they were: an array of ``(role, text)``."""
    parts = F.split(text, r"<\|im_start\|>")
    turns = F.slice(parts, F.lit(2), F.size(parts))

    def read(turn: Column) -> Column:
        role, said = F.substring_index(turn, "\n", 1), turn.substr(F.instr(turn, "\n") + 1, F.length(turn))
        return F.struct(unescape(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"),
                        unescape(F.substring_index(said, END, 1)).alias("text"))

    return F.transform(turns, read)


def read_loss(text: str, loss: str) -> Column:
    """What the loss mask covers, as it was said: an array of texts."""
    return F.transform(loss, lambda s: unescape(F.substring(F.col(text), s["start"] + 1, s["length"])))
