"""Reply trees laid out as chat conversations with loss masks.

Messages that answer each other form trees.  Self-joins that double their
reach on each pass list every path from a root to a leaf, branches are ranked
by the scores along them, and each chosen path becomes one conversation:

    <turn>assistant
    text of the turn
    </turn>

A marker written inside a text gets one more backslash in front, which reading
takes away again, so every text comes back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.tables import stored

MARKER = r"(\\*)(</?turn>)"
END = "\n</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, MARKER, r"\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + MARKER, "$1$2")


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """Rows ``tree``, ``leaf``, ``node``, ``back`` (steps from the leaf up) for every path.

    ``messages`` has ``tree``, ``node`` and ``parent``; nodes are unique in
    their tree and none of the first two is null.  A message whose parent is
    null or missing is a root.  Each pass joins the paths and the links with
    the links so far, so a path of n messages takes log2(n) passes.  Raises
    ValueError where replies run in a circle above a leaf.
    """
    nodes = messages.select("tree", "node")
    parents = messages.select("tree", F.col("parent").alias("node")).distinct()
    links = stored(messages.select("tree", "node", F.col("parent").alias("up")).join(
        nodes.withColumnRenamed("node", "up"), ["tree", "up"], "left_semi").select("tree", "node", "up"), "reply-links")
    paths = stored(nodes.join(parents, ["tree", "node"], "left_anti").select(
        "tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("back")), "reply-paths")
    n_links, reach = links.count(), 1
    while True:
        further = stored(paths.join(links, ["tree", "node"]).select(
            "tree", "leaf", F.col("up").alias("node"), (F.col("back") + reach).alias("back")), "reply-paths")
        if further.isEmpty():
            return paths
        if reach > n_links:
            raise ValueError("replies run in a circle")
        paths = paths.unionByName(further)
        next_links = links.select("tree", F.col("node").alias("low"), F.col("up").alias("node"))
        links = stored(next_links.join(links, ["tree", "node"]).select("tree", F.col("low").alias("node"), "up"), "reply-links")
        reach *= 2


def conversations(messages: DataFrame, branches: int | None = 1, loss_role: str = "assistant") -> DataFrame:
    """One formatted conversation for each of the best ``branches`` paths of a tree (None: all).

    ``messages`` has ``tree``, ``node``, ``parent``, ``role``, ``text`` and
    ``score``; null roles and texts count as empty, null scores as 0.  Paths
    rank by the sum of their scores, then by the smaller leaf.  Returns
    ``tree``, ``branch`` (from 1), ``formatted`` and ``loss_spans``, the character
    ranges [start, stop) of the turns of ``loss_role``.  Other columns are not read.
    """
    paths = root_to_leaf_paths(messages)
    scores = messages.select("tree", "node", F.coalesce(F.col("score"), F.lit(0)).cast("double").alias("score"))
    ranked = paths.join(scores, ["tree", "node"]).groupBy("tree", "leaf").agg(F.sum("score").alias("score")).withColumn(
        "branch", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")))
    chosen = (ranked if branches is None else ranked.where(F.col("branch") <= branches)).select("tree", "leaf", "branch")
    texts = messages.select("tree", "node", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
    turns = paths.join(chosen, ["tree", "leaf"]).join(texts, ["tree", "node"]).select(
        "tree", "branch", "back", (F.col("role") == loss_role).alias("loss"),
        F.concat(F.lit("<turn>"), F.url_encode("role"), F.lit("\n")).alias("head"), escape(F.col("text")).alias("body"))
    before = Window.partitionBy("tree", "branch").orderBy(F.desc("back"))
    length = F.length("head") + F.length("body") + len(END)
    start = F.sum(length).over(before) - F.length("body") - len(END)
    parts = turns.withColumn("start", start).groupBy("tree", "branch").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("back")).alias("at"), F.concat("head", "body", F.lit(END)).alias("turn"),
        F.struct(F.col("start"), (F.col("start") + F.length("body")).alias("stop")).alias("span"), "loss"))).alias("parts"))
    return parts.select("tree", "branch", F.array_join("parts.turn", "").alias("formatted"),
                        F.transform(F.filter("parts", lambda p: p.loss), lambda p: p.span).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    return F.transform(F.filter(F.split(formatted, END, -1), lambda t: t != ""), lambda turn: F.struct(
        F.url_decode(F.substring_index(F.substring(turn, 7, 1 << 30), "\n", 1)).alias("role"),
        unescape(turn.substr(F.locate("\n", turn) + 1, F.lit(1 << 30))).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, each span unescaped."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s.start + 1, s.stop - s.start))), "")
