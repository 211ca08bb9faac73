"""Chat training text from dialogues of several parties, once from each party's view.

For every participant the whole dialogue is rendered with that participant as
the assistant. The others speak as named users, and only the participant's own
words are to be learned. System messages instruct all views and belong to no
participant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.sources.tables import read_table

SYSTEM = "system"
UNKNOWN = "unknown"


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """The rendered messages of every dialogue from every participant's view.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``;
    other columns are ignored. Returns, for each view and message, ``conv_id``,
    ``perspective``, ``turn``, ``role`` (system, user or assistant), ``text``
    (the message with its markers), ``learned``, and ``mask_start`` and
    ``mask_length``, the characters of ``text`` to learn (the participant's
    words and the end marker; length 0 for other speakers). The texts of a view
    joined in the order of ``turn`` and ``text`` are its training example. A
    row stands for one message, so a dialogue may be of any length.

    A null speaker is rendered as a user named "unknown" and has no view. A
    null text is an empty message. Rows with a null ``conv_id`` form one
    dialogue. Repeated rows are repeated messages. A dialogue of system
    messages alone has no view.
    """
    speaker = F.coalesce("role", F.lit(UNKNOWN))
    messages = turns.select("conv_id", "turn", speaker.alias("speaker"), F.coalesce("text", F.lit("")).alias("said"))
    views = turns.where(F.col("role") != SYSTEM).select(F.col("conv_id").alias("view_id"), F.col("role").alias("perspective")).distinct()
    seen = messages.join(views, F.col("conv_id").eqNullSafe(F.col("view_id")))

    learned = F.col("speaker") == F.col("perspective")
    role = F.when(learned, "assistant").when(F.col("speaker") == SYSTEM, SYSTEM).otherwise("user")
    name = F.when(role == "user", F.concat(F.lit(" name="), "speaker")).otherwise("")
    head = F.concat(F.lit("<|im_start|>"), role, name, F.lit("\n"))
    body = F.concat("said", F.lit("<|im_end|>"))
    return seen.select(
        "conv_id", "perspective", "turn", role.alias("role"), F.concat(head, body, F.lit("\n")).alias("text"),
        learned.alias("learned"), F.length(head).alias("mask_start"),
        F.when(learned, F.length(body)).otherwise(0).alias("mask_length"),
    )


def chat_perspectives_job(spark: SparkSession, root: str) -> DataFrame:
    """All conversations rendered from the view of each participant."""
    return rotate_perspectives(read_table(spark, root, "conversations"))
