"""Reply trees to training conversations: one text for each chosen branch, with its loss mask.

A turn is written as ``<|role|>``, a line break, the text, ``<|end|>`` and a line break. A backslash is
put into every ``<|`` inside texts, so texts cannot open or close turns and are read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged

END = "<|end|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def branches(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path of the reply trees, one row per message on it.

    ``messages`` has tree, node, parent and score. A message whose parent is missing is a root, and
    messages that hang on a cycle are on no path. Returned are tree, leaf, node, ``above_leaf`` (0 at
    the leaf) and score. Each self-join doubles the length of the paths, walking up from the leaves.
    """
    nodes = messages.select("tree", "node", "parent", "score")
    parents = nodes.select("tree", F.col("node").alias("parent"))
    ups = staged(nodes.join(parents, ["tree", "parent"]).select("tree", "node", F.col("parent").alias("up")), "replies")
    answered = ups.select("tree", F.col("up").alias("node")).distinct()
    paths = staged(nodes.join(answered, ["tree", "node"], "left_anti").select(
        "tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("above_leaf")), "branches")
    largest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    jump = ups
    for k in range(largest.bit_length()):
        if jump.isEmpty():
            break
        higher = paths.join(jump, ["tree", "node"]).select(
            "tree", "leaf", F.col("up").alias("node"), (F.col("above_leaf") + (1 << k)).alias("above_leaf"))
        paths = staged(paths.union(higher), "branches")
        onward = jump.select("tree", F.col("node").alias("up"), F.col("up").alias("next"))
        jump = staged(jump.join(onward, ["tree", "up"]).select("tree", "node", F.col("next").alias("up")), "replies")
    roots = nodes.join(ups, ["tree", "node"], "left_anti").select("tree", "node")
    rooted = paths.join(roots, ["tree", "node"]).select("tree", "leaf")
    return paths.join(rooted, ["tree", "leaf"]).join(nodes.drop("parent"), ["tree", "node"])


def format_conversations(messages: DataFrame, branches_per_tree: int = 1, learned_role: str = "assistant") -> DataFrame:
    """The best branches of each reply tree as one text each, written to a table.

    ``messages`` has tree (string), node, parent, role, text and score, with (tree, node) unique. Branches
    rank by their mean score, equal ones by their leaf. Null scores count as 0, and null roles and texts
    as empty. Returned are tree, ``branch`` (its rank), n_turns, ``conversation`` and ``loss``: start (from
    0) and length in characters of each text to learn, those of ``learned_role``, in order.
    """
    paths = branches(messages.withColumn("score", F.coalesce("score", F.lit(0.0))))
    best = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    chosen = (paths.groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
              .withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches_per_tree).drop("score"))
    turns = (paths.drop("score").join(chosen, ["tree", "leaf"])
             .join(messages.select("tree", "node", "role", "text"), ["tree", "node"]))
    turns = turns.withColumns({
        "opening": F.concat(F.lit("<|"), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("|>\n")),
        "body": escaped(F.coalesce("text", F.lit("")))})
    turns = turns.withColumn("turn", F.concat("opening", "body", F.lit(END)))
    so_far = Window.partitionBy("tree", "branch").orderBy(F.desc("above_leaf"))
    turns = turns.withColumns({
        "place": -F.col("above_leaf"),
        "start": F.sum(F.length("turn").cast("long")).over(so_far) - F.length("body") - len(END)})
    mask = F.when(F.col("role") == learned_role, F.struct("start", F.length("body").cast("long").alias("length")))
    texts = turns.groupBy("tree", "branch").agg(
        F.count("*").alias("n_turns"), F.array_sort(F.collect_list(F.struct("place", "turn"))).alias("turns"),
        F.array_sort(F.collect_list(mask)).alias("loss"))
    return staged(texts.select("tree", "branch", "n_turns", F.array_join("turns.turn", "").alias("conversation"), "loss"),
                  "conversations")


def turns_of(conversation: str = "conversation") -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    parts = F.split(conversation, r"<\|end\|>\n")

    def turn(part: Column) -> Column:
        opening = F.substring_index(part, "|>\n", 1)
        return F.struct(F.url_decode(F.substring(opening, 3, 2**31 - 1)).alias("role"),
                        unescaped(F.substring(part, F.length(opening) + 4, F.lit(2**31 - 1))).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def learned_text(conversation: str = "conversation", loss: str = "loss") -> Column:
    """All text under the loss mask, as it was before escaping, with nothing between."""
    return F.array_join(F.transform(loss, lambda span: unescaped(
        F.substring(F.col(conversation), (span["start"] + 1).cast("int"), span["length"].cast("int")))), "")


def linear_trees(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as reply trees in which each turn answers the one before.

    Rows of equal turn follow each other by role and text, and repeated rows are turns of their own. The
    tree is named by the conv_id in JSON, so rows without one make a conversation as well.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    named = conversations.withColumn("tree", F.to_json(F.struct("conv_id")))
    return named.withColumn("node", F.row_number().over(order).cast("long")).select(
        "tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read the result back and return what it holds, by size and digest."""
    formatted = format_conversations(linear_trees(conversations))
    said = F.array_join(F.transform(turns_of(), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        F.from_json("tree", "conv_id long")["conv_id"].alias("conv_id"), F.size(turns_of()).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), F.length(learned_text()).cast("long").alias("loss_chars"),
        F.sha2(learned_text(), 256).alias("loss_sha256"), F.length("conversation").cast("long").alias("formatted_chars"))
