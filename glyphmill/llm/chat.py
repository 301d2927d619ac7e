"""Chat formatting: reply trees become conversations in one template, with a loss mask.

A message names the message it replies to. Each leaf of a tree ends one path from the root;
the paths of a tree are ranked by the mean score of their messages, and the best ones are
formatted. Ancestors are found by doubling: after k self-joins each message knows those up
to 2**k replies above it, so a path of n messages takes about log2(n) joins.

Template, per turn: ``<|turn|>role<|says|>text<|end|>``. In roles and texts a backslash is
doubled, and one is put after the first character of each control string, of this template
and of other common ones; dropping each backslash that stands before a character undoes it.

Defined results: a null role or text is empty; of rows that repeat a message id the
smallest counts; a message whose parent is missing or has no smaller id starts a path; ties between paths go to the leaf
with the smaller id; rows without a tree or message id are left out.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glyphmill.llm.common import stored

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Strings that a tokenizer or a template may read as control marks.
CONTROL = (TURN, SAYS, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def escaped(text: Column) -> Column:
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return reduce(lambda t, mark: F.replace(t, F.lit(mark), F.lit(f"{mark[0]}\\{mark[1:]}")), CONTROL, text)


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def paths(messages: DataFrame) -> DataFrame:
    """All root-to-leaf paths of ``messages`` (tree_id, message_id, parent_id, score).

    Returns tree_id, leaf_id, message_id, above (replies between the message and the leaf)
    and score, with one row per message of each path.
    """
    own = stored(messages.select("tree_id", "message_id", "parent_id", "score"), "messages")
    parents = own.select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    found = own.join(parents, ["tree_id", "message_id"], "left_anti").select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("above"), "score")
    known = own.select("tree_id", "message_id")
    jumps = own.join(known.withColumnRenamed("message_id", "parent_id"), ["tree_id", "parent_id"]).select("tree_id", "message_id", F.col("parent_id").alias("to_id"))
    step = 1
    while True:
        jumps = stored(jumps, "jumps")
        if jumps.isEmpty():
            return found.join(own.select("tree_id", "message_id", F.col("score").alias("own_score")), ["tree_id", "message_id"]).select("tree_id", "leaf_id", "message_id", "above", F.col("own_score").alias("score"))
        higher = found.join(jumps, ["tree_id", "message_id"]).select("tree_id", "leaf_id", F.col("to_id").alias("message_id"), (F.col("above") + step).alias("above"), "score")
        found = stored(found.unionByName(higher), "paths")
        onward = jumps.select("tree_id", F.col("message_id").alias("to_id"), F.col("to_id").alias("next_id"))
        jumps = jumps.join(onward, ["tree_id", "to_id"]).select("tree_id", "message_id", F.col("next_id").alias("to_id"))
        step *= 2


def without_cycles(messages: DataFrame) -> DataFrame:
    """``messages`` in which each chain of parents ends: in a cycle, the smallest id loses its parent.

    Where every parent has a smaller id than its reply there is no cycle, and nothing is joined. Else
    each chain is followed in doubling steps. What is still on its way after as many steps as its
    tree has messages goes round in a cycle, and has passed the cycle's smallest id.
    """
    if messages.where("parent_id >= message_id").isEmpty():
        return messages
    known = messages.select("tree_id", F.col("message_id").alias("to_id"))
    steps = messages.where("parent_id IS NOT NULL").select("tree_id", "message_id", F.col("parent_id").alias("to_id"), F.col("message_id").alias("low")).join(known, ["tree_id", "to_id"])
    longest, step = messages.groupBy("tree_id").count().agg(F.max("count")).first()[0], 1
    while step <= longest:
        steps = stored(steps, "parent-steps")
        onward = steps.select("tree_id", F.col("message_id").alias("to_id"), F.col("to_id").alias("next_id"), F.col("low").alias("next_low"))
        steps = steps.join(onward, ["tree_id", "to_id"]).select("tree_id", "message_id", F.col("next_id").alias("to_id"), F.least("low", "next_low").alias("low"))
        step *= 2
    steps = stored(steps, "parent-steps")
    in_cycle = steps.select("tree_id", F.col("to_id").alias("message_id")).distinct()
    cut = steps.where("message_id = low").join(in_cycle, ["tree_id", "message_id"]).select("tree_id", "message_id", F.lit(True).alias("cut"))
    parent = F.when(F.col("cut").isNull(), F.col("parent_id"))
    return messages.join(cut, ["tree_id", "message_id"], "left").withColumn("parent_id", parent).drop("cut")


def format_trees(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` paths of each tree, each as one formatted conversation.

    ``messages``: tree_id, message_id, parent_id (long; null at a root), role, text, score.
    Returns tree_id, leaf_id, n_turns, formatted, and loss_spans: (start, length) in code
    points of each assistant text inside ``formatted``.
    """
    messages = messages.where("tree_id is not null and message_id is not null").groupBy("tree_id", "message_id").agg(F.min(F.struct("parent_id", "role", "text", "score")).alias("row"))
    messages = without_cycles(stored(messages.select("tree_id", "message_id", "row.*"), "turns"))
    on_path = paths(messages)
    ranked = on_path.groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("path_score"))
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc_nulls_last("path_score"), "leaf_id")))
    chosen = on_path.join(ranked.where(F.col("rank") <= best).select("tree_id", "leaf_id"), ["tree_id", "leaf_id"])
    head, body = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(SAYS)), escaped(F.col("text"))
    turns = chosen.join(messages.select("tree_id", "message_id", "role", head.alias("head"), body.alias("body")), ["tree_id", "message_id"])
    before = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, -1)
    size = F.char_length("head") + F.char_length("body") + len(END)
    turns = turns.withColumn("start", F.coalesce(F.sum(size.cast("long")).over(before), F.lit(0)) + F.char_length("head"))
    row = F.struct((-F.col("above")).alias("place"), F.concat("head", "body", F.lit(END)).alias("turn"), "start", F.char_length("body").cast("long").alias("length"), F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("loss"))
    lines = turns.groupBy("tree_id", "leaf_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    return lines.select(
        "tree_id", "leaf_id", F.size("turns").cast("long").alias("n_turns"), F.concat_ws("", F.col("turns.turn")).alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"),
    )


def read_back(conversations: DataFrame) -> DataFrame:
    """What formatted conversations say, taken from the template and the loss mask alone.

    Returns tree_id, turns (role, text) and loss_text: the unescaped text under the mask.
    """
    marks = re.escape(END)
    turns = F.transform(
        F.slice(F.split("formatted", marks), 1, F.col("n_turns").cast("int")),
        lambda t: F.struct(
            unescaped(F.substring_index(F.substr(t, F.lit(len(TURN) + 1)), SAYS, 1)).alias("role"),
            unescaped(F.substr(t, F.instr(t, SAYS) + len(SAYS))).alias("text"),
        ),
    )
    under = F.transform("loss_spans", lambda s: unescaped(F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return conversations.select("tree_id", "leaf_id", "n_turns", "formatted", turns.alias("turns"), F.concat_ws("", under).alias("loss_text"))


def as_trees(conversations: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as trees: each turn replies to the one before.

    Rows that repeat a turn number follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message_id"))
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return numbered.select(F.col("conv_id").alias("tree_id"), "message_id", parent.alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations (conv_id, turn, role, text) and describe what reads back."""
    back = read_back(format_trees(as_trees(conversations)))
    told = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return back.select(
        F.col("tree_id").alias("conv_id"), "n_turns", F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
