"""Chat formatting: keep each conversation's longest snapshot, then render it.

Chat logs often store a conversation again after every turn. A snapshot that
equals the first turns of another one adds nothing, so only conversations
that no other one continues are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prefix_hashes(turns: DataFrame, conv: str = "conv_id") -> DataFrame:
    """One row per turn with ``place`` (from 1), the hash of all turns up to it, and ``final``.

    Turn hashes include the place, so combining them by exclusive or keeps
    their order; two independent 64-bit hashes make chance collisions
    negligible.
    """
    order = Window.partitionBy(conv).orderBy(F.col("turn").asc_nulls_last(), F.col("role"), F.col("text"))
    placed = turns.withColumn("place", F.row_number().over(order))
    role, text = F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.withColumns(
        {
            "hash_a": F.bit_xor(F.xxhash64(F.lit(1), "place", role, text)).over(running),
            "hash_b": F.bit_xor(F.xxhash64(F.lit(2), "place", text, role)).over(running),
            "final": F.lead("place").over(order).isNull(),
        }
    )


def maximal_conversations(turns: DataFrame, conv: str = "conv_id") -> DataFrame:
    """The ids of conversations that are no prefix of another one, with ``n_turns`` and ``n_copies``.

    Of equal conversations the smallest id stays, and ``n_copies`` counts
    them. Copies collapse before the join, and so do equal prefixes, so a
    conversation or first turn shared by a third of the log is one row there.
    """
    prefixes = prefix_hashes(turns, conv)
    key = ["place", "hash_a", "hash_b"]
    whole = prefixes.where("final").groupBy(*key).agg(F.min(conv).alias(conv), F.count("*").alias("n_copies"))
    continued = prefixes.where("NOT final").select(*key).distinct()
    return whole.join(continued, key, "left_anti").select(conv, F.col("place").alias("n_turns"), "n_copies")


def render_chats(turns: DataFrame, conv: str = "conv_id", start: str = "<|im_start|>", end: str = "<|im_end|>",
                 default_role: str = "user") -> DataFrame:
    """Render every maximal conversation: ``conv``, ``n_turns``, ``n_copies``, ``text``.

    Turns come in order of ``turn`` (nulls last, ties by role and text, copies
    of a row kept); a null role is ``default_role``, a null text is empty, and
    turns without a conversation id belong to none and are left out. Marker
    strings inside a turn's text are broken up by a zero-width space, so that
    text can't pose as another turn. Columns beyond the four are ignored.
    """
    turns = turns.select(conv, "turn", "role", "text").where(F.col(conv).isNotNull())
    kept = maximal_conversations(turns, conv)
    text = F.coalesce("text", F.lit(""))
    for marker in (start, end):
        text = F.replace(text, F.lit(marker), F.lit(marker[0] + "​" + marker[1:]))
    line = F.concat(F.lit(start), F.coalesce("role", F.lit(default_role)), F.lit("\n"), text, F.lit(end + "\n"))
    whole = turns.join(kept, conv).groupBy(conv, "n_turns", "n_copies").agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("turn").isNull().alias("late"), "turn", "role", "text", line.alias("line")))
        ).alias("turns")
    )
    return whole.select(conv, "n_turns", "n_copies", F.array_join("turns.line", "").alias("text"))
