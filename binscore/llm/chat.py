"""Conversations for training, from trees of replies; DataFrame and SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from binscore.session import job_dir

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """The text with a backslash put into each "<|", so that it holds no control string.

    Backslashes already between "<" and "|" stay, which makes it reversible.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escaped_role(role: Column) -> Column:
    # A role ends at its line's end, so it can't hold one itself.
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescaped_role(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


#: Pointers followed in a row before a round is stored; each round reaches HOPS + 1 times as far.
HOPS = 3
#: From paths this long on, their length is held against the number of replies.
COUNTED_REACH = 64


def reply_paths(replies: DataFrame) -> DataFrame:
    """``(tree, leaf, node, up)`` for each reply on each path from a leaf to its root.

    ``replies`` has tree, node and parent (null for a root); ``up`` counts the steps
    from the leaf. Each round joins paths and pointers to the pointers several times,
    so a path of n replies takes log4(n) rounds. Rounds are stored in the session's
    shared folder. A reply whose parent is missing counts as a root. Replies that answer
    each other in a circle have no root: that raises a :class:`ValueError`.
    """
    spark = replies.sparkSession
    folder = job_dir(spark, "reply-paths")
    longest = None

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    # Rows lead from one reply up to another: whole paths begin at leaves, pointers anywhere.
    known = replies.select("tree", F.col("node").alias("parent"))
    pointers = replies.join(known, ["tree", "parent"]).select("tree", F.col("node").alias("start"), F.col("parent").alias("tip"), F.lit(1).alias("up"), F.lit(False).alias("path"))
    answered = replies.select("tree", F.col("parent").alias("node"))
    leaves = replies.select("tree", "node").join(answered, ["tree", "node"], "left_anti")
    steps = stored(leaves.select("tree", F.col("node").alias("start"), F.col("node").alias("tip"), F.lit(0).alias("up"), F.lit(True).alias("path")).unionByName(pointers), "reach-1")
    paths, reach = steps.filter("path"), 1
    while not (pointers := steps.filter("NOT path")).isEmpty():
        if reach >= COUNTED_REACH:
            longest = longest or replies.count()
            if reach >= longest:
                raise ValueError("replies answer each other in a circle")
        ahead = paths.unionByName(pointers).withColumnRenamed("tip", "tip0")
        for hop in range(1, HOPS + 1):
            onward = pointers.select("tree", F.col("start").alias(f"tip{hop - 1}"), F.col("tip").alias(f"tip{hop}"))
            ahead = ahead.join(onward, ["tree", f"tip{hop - 1}"], "left" if hop > 1 else "inner")
        tips = ahead.select("tree", "start", "up", "path", F.posexplode(F.array(*[f"tip{hop}" for hop in range(1, HOPS + 1)])).alias("hop", "tip"))
        reached = tips.filter(F.col("tip").isNotNull() & (F.col("path") | (F.col("hop") == HOPS - 1)))
        steps = stored(reached.select("tree", "start", "tip", (F.col("up") + (F.col("hop") + 1) * reach).alias("up"), "path"), f"reach-{reach * (HOPS + 1)}")
        paths = paths.unionByName(steps.filter("path"))
        reach *= HOPS + 1
    return paths.select("tree", F.col("start").alias("leaf"), F.col("tip").alias("node"), "up")


def format_conversations(replies: DataFrame, branches: int = 1) -> DataFrame:
    """``(tree, leaf, formatted, loss_spans)``: the best branches of each tree of replies.

    ``replies`` has tree, node, parent, role, text and score. Branches rank by the mean
    score of their replies, the smallest leaf first among equals; ``branches`` of them
    are formatted, each as one conversation. ``loss_spans`` holds the start and end, in
    code points, of each assistant text in ``formatted``. Null roles and texts are
    empty, null scores 0. Other columns are ignored. (tree, node) must be unique and not null. The
    replies of one branch become one value, so a branch has to fit into a task.
    Replies are stored once in the session's shared folder, since several steps read them.
    """
    spark = replies.sparkSession
    folder = job_dir(spark, "replies")
    replies = replies.select("tree", "node", "parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"))
    replies.write.parquet(folder)
    replies = spark.read.schema(replies.schema).parquet(folder)
    paths = reply_paths(replies)
    steps = paths.join(replies.drop("parent"), ["tree", "node"])
    ranked = F.row_number().over(W.partitionBy("tree").orderBy(F.desc("mean"), "leaf"))
    chosen = steps.groupBy("tree", "leaf").agg(F.avg("score").alias("mean")).withColumn("rank", ranked).filter(F.col("rank") <= branches)

    head = F.concat(F.lit(TURN_START), _escaped_role(F.col("role")), F.lit("\n"))
    turns = steps.join(chosen.select("tree", "leaf"), ["tree", "leaf"]).select("tree", "leaf", "up", "role", head.alias("head"), escaped(F.col("text")).alias("body"))
    length = F.length("head") + F.length("body") + len(TURN_END)
    before = F.coalesce(F.sum(length.cast("long")).over(W.partitionBy("tree", "leaf").orderBy(F.desc("up")).rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    start = before + F.length("head")
    span = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), (start + F.length("body")).alias("end")))
    placed = turns.select("tree", "leaf", (-F.col("up")).alias("at"), F.concat("head", "body", F.lit(TURN_END)).alias("turn"), span.alias("span"))
    ordered = placed.groupBy("tree", "leaf").agg(F.array_sort(F.collect_list(F.struct("at", "turn", "span"))).alias("turns"))
    return ordered.select("tree", "leaf", F.array_join("turns.turn", "").alias("formatted"), F.array_compact("turns.span").alias("loss_spans"))


def read_conversations(conversations: DataFrame) -> DataFrame:
    """``(tree, leaf, at, role, text, loss)`` for each turn, read from the formatted text.

    ``loss`` is what the loss mask covers of a turn, unescaped; null where it covers
    nothing. Only the columns of :func:`format_conversations` are used.
    """
    parts = F.split("formatted", r"<\|im_end\|>\n", -1)
    turns = conversations.select("tree", "leaf", F.posexplode(F.slice(parts, 1, F.size(parts) - 1)).alias("at", "turn"))
    order = W.partitionBy("tree", "leaf").orderBy("at").rowsBetween(W.unboundedPreceding, -1)
    begin = F.coalesce(F.sum(F.length("turn").cast("long") + len(TURN_END)).over(order), F.lit(0))
    head = F.instr("turn", "\n")
    turns = turns.select("tree", "leaf", "at", "turn", head.alias("head"), (begin + head).alias("start"))
    spans = conversations.select("tree", "leaf", F.explode("loss_spans").alias("s")).select("tree", "leaf", "s.start", "s.end")
    role = F.expr(f"substring(turn, {len(TURN_START) + 1}, head - {len(TURN_START) + 1})")
    return turns.join(spans, ["tree", "leaf", "start"], "left").select(
        "tree",
        "leaf",
        "at",
        _unescaped_role(role).alias("role"),
        unescaped(F.expr("substring(turn, head + 1)")).alias("text"),
        unescaped(F.expr("substring(turn, head + 1, CAST(end - start AS INT))")).alias("loss"),
    )


def linear_replies(conversations: DataFrame) -> DataFrame:
    """Conversations in order of ``turn`` as trees in which each turn answers the last.

    ``conversations`` has conv_id, turn, role and text. Turns of equal number follow by
    role and text.
    """
    node = F.row_number().over(W.partitionBy("conv_id").orderBy("turn", "role", "text"))
    rows = conversations.select(F.col("conv_id").alias("tree"), node.alias("node"), "role", "text", F.lit(0.0).alias("score"))
    return rows.withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back and digest what was read.

    Per conversation: conv_id, n_turns, turns_sha256 (over role, newline, text and
    newline of each turn), loss_chars and loss_sha256 (all text under the loss mask)
    and formatted_chars. Turns whose conv_id is null make up one conversation.
    """
    spark = conversations.sparkSession
    folder = job_dir(spark, "conversations")
    # Joins drop null keys, but not a struct that holds a null.
    replies = linear_replies(conversations.withColumn("conv_id", F.struct("conv_id")))
    format_conversations(replies).write.parquet(folder)
    formatted = spark.read.parquet(folder)
    turn = F.struct("at", F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("turn"), F.coalesce("loss", F.lit("")).alias("loss"))
    read = read_conversations(formatted).groupBy("tree").agg(F.count("*").alias("n_turns"), F.array_sort(F.collect_list(turn)).alias("turns"))
    loss = F.array_join("turns.loss", "")
    return read.join(formatted.select("tree", F.length("formatted").cast("long").alias("formatted_chars")), "tree").select(
        "tree.conv_id",
        "n_turns",
        F.sha2(F.array_join("turns.turn", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
