"""Rebuilding who answered whom from the quotes in messages.

Replies repeat what they answer behind ``>`` signs, one more for each level.
Quoted passages are normalised, hashed and looked up among what earlier
messages of the conversation hold.  With the links known, the quotes that were
found are cut and the messages put in the order of their threads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweather.llm.arrays import bound
from tripweather.session import checkpoint_dir

_QUOTE = r"^(?:[\x20\t]?>)+[\x20\t]?"


def passages(text: Column) -> Column:
    """Runs of lines with the same quote level: ``level``, ``body`` and the numbers of the ``first`` and ``last`` line."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(x, _QUOTE, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(x, _QUOTE, "").alias("body")))

    def runs(m: Column) -> Column:
        changes = F.filter(F.sequence(F.lit(0), F.size(m) - 1), lambda i: (i == 0) | (
            F.get(m, i)["level"] != F.get(m, F.greatest(i - 1, F.lit(0)))["level"]))
        return bound(changes, lambda at: F.zip_with(at, F.concat(F.slice(at, 2, F.size(at)), F.array(F.size(m))), lambda i, j: F.struct(
            F.get(m, i)["level"].alias("level"), F.array_join(F.slice(m, i + 1, j - i)["body"], "\n").alias("body"),
            i.alias("first"), (j - 1).alias("last"))))

    return bound(lines, runs)


def fingerprint(body: Column) -> Column:
    """Hash of a passage in lower case with its white space evened out."""
    return F.md5(F.trim(F.regexp_replace(F.lower(body), r"\s+", " ")).cast("binary"))


def hashed_passages(messages: DataFrame) -> DataFrame:
    """Every passage of every message and its single lines (``part`` 1) as hashed keys, with the lines that they cover."""
    found = messages.select("conv_id", "turn", F.explode(passages(F.col("text"))).alias("p"))
    part = lambda body, number, first, last: F.struct(body.alias("body"), F.lit(number).alias("part"), first.alias("first"), last.alias("last"))
    whole = part(F.col("p.body"), 0, F.col("p.first"), F.col("p.last"))
    lines = F.when(F.col("p.first") < F.col("p.last"), F.transform(F.split("p.body", "\n"), lambda x, i: part(
        x, 1, F.col("p.first") + i, F.col("p.first") + i))).otherwise(F.array())
    return found.select("conv_id", "turn", "p.level", F.explode(F.concat(F.array(whole), lines)).alias("k")).where(
        F.length(F.trim("k.body")) > 0).select(
        "conv_id", "turn", "level", "k.part", "k.first", "k.last", fingerprint(F.col("k.body")).alias("key"))


def reply_links(messages: DataFrame) -> DataFrame:
    """For each message that quotes an earlier one: its ``parent_turn`` and the numbers of the quoted lines in ``cut``.

    A passage belongs to the first message of the conversation that holds it.
    The parent is the origin of the least nested quote; whole passages count
    before single lines, and later messages before earlier ones.
    """
    keys = hashed_passages(messages).checkpoint()
    origins = keys.groupBy("conv_id", "key").agg(F.min("turn").alias("origin"))
    quotes = keys.where("level > 0").join(origins, ["conv_id", "key"]).where("origin < turn")
    rank = F.struct(F.col("level") * 2 + F.col("part"), -F.col("origin"))
    return quotes.groupBy("conv_id", "turn").agg(
        F.min_by("origin", rank).alias("parent_turn"),
        F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last")))).alias("cut"))


def thread_roots(links: DataFrame) -> DataFrame:
    """Add to each linked message the first message of its thread, as ``root_turn``.

    Every round doubles the steps towards it.  Messages that have arrived are
    only looked up by later rounds, so short threads cost the same however
    long the longest one is.
    """
    answers = links.select("conv_id", F.col("turn").alias("root_turn"), F.lit(True).alias("on"))
    step = links.withColumn("root_turn", F.col("parent_turn")).join(answers, ["conv_id", "root_turn"], "left").select(
        "conv_id", "turn", "parent_turn", "root_turn", F.col("on").isNotNull().alias("open")).checkpoint()
    arrived = step.where("NOT open")
    while not (rest := step.where("open")).isEmpty():
        up = arrived.unionByName(rest).select(
            "conv_id", F.col("turn").alias("root_turn"), F.col("root_turn").alias("above"), F.col("open").alias("further"))
        step = rest.join(up, ["conv_id", "root_turn"]).select(
            "conv_id", "turn", "parent_turn", F.col("above").alias("root_turn"), F.col("further").alias("open")).checkpoint()
        arrived = arrived.unionByName(step.where("NOT open"))
    return arrived.drop("open")


def threads(messages: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
            text: str = "text") -> DataFrame:
    """Conversations in reply order without quotes, one row for each message.

    ``thread_turn`` is the message that began the thread and ``parent_turn`` the
    one answered; ``conv_id``, ``thread_turn`` and ``turn`` in this order sort
    every reply behind what it answers.  Only quotes of earlier messages are cut.
    Other lines behind ``>`` signs, such as those of a shell or of a text from
    elsewhere, stay as they were written.  Messages without a known quote begin
    a thread of their own; exactly repeated rows count once; a null text is an
    empty message, and an empty table has no threads.  Other columns are ignored.
    """
    own = messages.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                          F.coalesce(F.col(text), F.lit("")).alias("text"))
    checkpoint_dir(messages.sparkSession)
    links = reply_links(own).checkpoint()
    linked = thread_roots(links.drop("cut")).join(links.select("conv_id", "turn", "cut"), ["conv_id", "turn"])
    kept = bound(F.split("text", "\n"), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "cut"), lambda i: F.get(lines, i)))
    said = F.regexp_replace(F.array_join(kept, "\n"), r"^\s*\n|\s+$", "")
    found = own.join(linked, ["conv_id", "turn"], "left").dropDuplicates(["conv_id", "turn", "role", "text"])
    return found.select(
        "conv_id", F.coalesce("root_turn", "turn").alias("thread_turn"), "turn", "role", "parent_turn",
        F.when(F.col("cut").isNull(), F.col("text")).otherwise(said).alias("text"))
