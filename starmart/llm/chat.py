"""Chat training text from reply trees.

Messages that point to the message they answer form trees.  Self-joins enumerate
every path from a root to a leaf, paths are ranked by score within their tree, and
each chosen path becomes one formatted conversation with a loss mask over the
assistant texts.

Format of a turn: `<|turn|>role<|text|>text<|end|>`.  Inside roles and texts every
`<|` is written `<||`, so no text can open, close or forge a turn, and reading back
gives the texts unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.operators.joins import materialize

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Steps double the length of known paths: enough for threads of 2**40 messages.
MAX_STEPS = 40


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def reply_paths(messages: DataFrame) -> DataFrame:
    """All root-to-leaf paths: (tree, leaf, path), `path` holding message ids root first.

    `messages` has tree, message and parent.  Each step joins the paths known so far
    with each other, so a thread of n messages takes log2(n) steps.  A message whose
    parent is missing starts a path of its own; messages that answer each other in a
    circle have no root and no path.
    """
    ids = messages.select("tree", "message", "parent")
    parents = ids.select("tree", F.col("parent").alias("message")).distinct()
    known = ids.select("tree", F.col("message").alias("parent"), F.lit(True).alias("known"))
    links = materialize(
        ids.join(known, ["tree", "parent"], "left")
        .join(parents.withColumn("answered", F.lit(True)), ["tree", "message"], "left")
        .select("tree", "message", F.when(F.col("known"), F.col("parent")).alias("above"),
                F.array("message").alias("path"), F.col("answered").isNull().alias("leaf")))
    for _ in range(MAX_STEPS):
        if links.where("leaf AND above IS NOT NULL").isEmpty():
            break
        upper = links.select("tree", F.col("message").alias("above"),
                             F.col("above").alias("next"), F.col("path").alias("upper"))
        links = materialize(
            links.join(upper, ["tree", "above"], "left")
            .select("tree", "message", F.col("next").alias("above"),
                    F.when(F.col("upper").isNull(), F.col("path"))
                    .otherwise(F.concat("upper", "path")).alias("path"), "leaf"))
    return links.where("leaf AND above IS NULL").select(
        "tree", F.col("message").alias("leaf"), "path")


def format_turns(turns: Column) -> tuple[Column, Column]:
    """Formatted text of an array of (role, text), and the loss mask.

    The mask is an array of (start, length) in characters of the formatted text,
    start from 0; it covers each assistant text and nothing else.
    """
    parts = F.transform(turns, lambda t: F.struct(
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"),
        escape(t["text"]).alias("body"), (t["role"] == "assistant").alias("learn")))
    text = F.array_join(F.transform(
        parts, lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    zero = F.struct(F.lit(0).alias("at"),
                    F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["head"])
        size = F.length(part["body"])
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct(
            (start + size + len(END)).alias("at"),
            F.when(part["learn"], F.concat(state["spans"], span))
            .otherwise(state["spans"]).alias("spans"))

    return text, F.aggregate(parts, zero, add, lambda s: s["spans"])


def format_reply_trees(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """One row per chosen path: tree, leaf, score, branch, formatted, loss_spans.

    `messages` has tree, message, parent (NULL for a root), role, text and score.
    Other columns are ignored.  `message` must be unique within its tree.

    A path's score is the mean of its messages' scores, NULL counting as 0.  The
    best `branches` paths of each tree are formatted (None: all); ties go to the
    smaller leaf id.  NULL roles and texts are empty.  Messages with a NULL tree
    belong to no conversation and are left out.
    """
    messages = messages.where("tree IS NOT NULL AND message IS NOT NULL")
    steps = reply_paths(messages).select("tree", "leaf", F.posexplode("path").alias("at", "message"))
    turn = F.struct("at", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    scores = messages.select("tree", "message", F.coalesce("score", F.lit(0)).alias("score"))
    best = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    chosen = (steps.join(scores, ["tree", "message"]).groupBy("tree", "leaf")
              .agg(F.avg("score").alias("score"))
              .withColumn("branch", F.row_number().over(best)))
    if branches is not None:
        chosen = chosen.where(F.col("branch") <= branches)
    texts = messages.select("tree", "message", "role", "text")
    paths = (steps.join(chosen, ["tree", "leaf"]).join(texts, ["tree", "message"])
             .groupBy("tree", "leaf", "score", "branch")
             .agg(F.array_sort(F.collect_list(turn)).alias("turns")))
    text, spans = format_turns(F.col("turns"))
    return paths.select("tree", "leaf", "score", "branch", text.alias("formatted"),
                        spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) array that a formatted conversation holds."""
    closed = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")
    return F.transform(closed, lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len(TURN) + 1, 2**31 - 1), TEXT, 1)).alias("role"),
        unescape(F.substring_index(t, TEXT, -1)).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, unescaped."""
    return F.array_join(F.transform(
        spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def threads_to_messages(turns: DataFrame) -> DataFrame:
    """Messages of linear threads: each row answers the one before it in its thread.

    `turns` has conv_id, turn, role and text.  Rows are ordered by turn, NULL first;
    rows of one turn by role and text, so repeated rows stay and keep a fixed order.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("message"))
    return numbered.select(
        F.col("conv_id").alias("tree"), "message",
        F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"),
        "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every thread and report what reading the formatted text back gives."""
    formatted = format_reply_trees(threads_to_messages(turns))
    back = formatted.select(
        F.col("tree").alias("conv_id"), read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), "formatted")
    said = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
