"""Dialogues told from each participant's side.

For every participant, the whole dialogue is rendered with that speaker as the
assistant and all others as named users; training should learn the assistant's
words only.  System turns belong to nobody and stay as they are.

The result has one row per turn and participant, in order, with the place of
its text in the rendered dialogue and the part to learn from.  A dialogue is
never gathered into one row, so its length doesn't matter.

Markers between turns begin with ``<|``.  Where a text or a role holds that itself, it
is rendered as ``<\\|``, so that nobody can forge a turn.

A null role speaks as ``unknown`` and a null text is empty.  A dialogue of system
turns alone has no participants and no rendering.  Turns without a
conversation id belong to no dialogue and are left out.  Repeated turns stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblens.sources.tables import read_table

SYSTEM = "system"
_END = "<|end|>\n"


def perspectives(turns: DataFrame) -> DataFrame:
    """``conv_id, speaker, place, segment, start, learn_from, learn_to`` for ``turns`` (``conv_id, turn, role, text``).

    The segments of one ``conv_id`` and ``speaker`` by ``place`` make up the
    rendered dialogue.  ``start`` and the part to learn from count its code
    points, the end exclusive; the latter is null for other speakers' turns.
    """
    plain = lambda column, default: F.replace(F.coalesce(column, F.lit(default)), F.lit("<|"), F.lit(r"<\|")).alias(column)
    said = turns.where("conv_id is not null").select("conv_id", "turn", plain("role", "unknown"), plain("text", ""))
    speakers = said.where(F.col("role") != SYSTEM).select("conv_id", F.col("role").alias("speaker")).distinct()
    own = F.col("role") == F.col("speaker")
    header = (
        F.when(own, "<|assistant|>\n").when(F.col("role") == SYSTEM, "<|system|>\n").otherwise(F.concat(F.lit("<|user|>\n"), "role", F.lit(": ")))
    )
    rendered = said.join(speakers, "conv_id").select(
        "conv_id", "speaker", "turn", "role", "text", own.alias("own"), F.length(header).alias("header"), F.concat(header, "text", F.lit(_END)).alias("segment")
    )
    order = Window.partitionBy("conv_id", "speaker").orderBy("turn", "role", "text")
    end = F.sum(F.length("segment")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = rendered.withColumns({"place": F.row_number().over(order), "start": end - F.length("segment")})
    return placed.select(
        "conv_id", "speaker", "place", "segment", "start",
        F.when(F.col("own"), F.col("start") + F.col("header")).alias("learn_from"),
        F.when(F.col("own"), F.col("start") + F.length("segment")).alias("learn_to"),
    )


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from the side of each of its participants."""
    return perspectives(read_table(spark, tables_dir, "conversations"))
