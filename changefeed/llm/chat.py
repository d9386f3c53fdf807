"""Multi-party dialogues rendered from the point of view of every participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Very long dialogues are rendered in parts of so many turn numbers.
PART_TURNS = 256
START, END = "<|im_start|>", "<|im_end|>\n"


def _unmarked(text: Column) -> Column:
    """The text with a backslash inside every opening of a marker, so that it can't start or end a turn.

    Backslashes that already stand there stay, so taking one out gives the text back.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _header(speaker: Column, participant: Column) -> Column:
    """The participant speaks as the assistant; others are users who bear their names."""
    name = _unmarked(F.regexp_replace(F.coalesce(speaker, F.lit("unknown")), r"[\r\n]+", " "))
    role = F.when(speaker == participant, "assistant").when(speaker == "system", "system").otherwise(F.concat(F.lit("user name="), name))
    return F.concat(F.lit(START), role, F.lit("\n"))


def rotate_perspectives(conversations: DataFrame) -> DataFrame:
    """Render each dialogue once for each of its speakers.

    ``conversations`` has a row (conv_id, turn, role, text) for each turn. Returns
    (conv_id, participant, part, text, trained): ``text`` is the dialogue with
    ``participant`` as the assistant and all others as named users, and ``trained`` lists the
    (start, end) character spans, from 0, that the participant says, which are the ones to
    learn from. System turns keep their role and are no participant. Part 0 holds turns 0 to
    255 and so on; the parts of a dialogue in order are the whole of it.

    Turns are ordered by number, then speaker and text; repeated rows stay repeated. A null
    text is empty, markers inside texts and names are broken by a backslash (``<\\|``), line breaks
    in names are spaces, a null speaker is the user "unknown" and no participant, and a null turn
    number comes first, in part 0. Rows without a conversation id are left out. Other columns
    are ignored.
    """
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", F.floor(F.coalesce("turn", F.lit(0)) / PART_TURNS).alias("part"),
        F.struct("turn", "role", F.coalesce(_unmarked(F.col("text")), F.lit("")).alias("text")).alias("said"),
    )
    participants = turns.select("conv_id", F.col("said.role").alias("participant")).where("participant IS NOT NULL AND participant != 'system'").distinct()
    parts = turns.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("said")).alias("turns"))

    participant = F.col("participant")
    pieces = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(_header(t["role"], participant), t["text"], F.lit(END)).alias("piece"),
            F.length(_header(t["role"], participant)).alias("lead"), F.length(t["text"]).alias("size"), F.coalesce(t["role"] == participant, F.lit(False)).alias("own"),
        ),
    )
    start = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,end:int>>").alias("trained"))
    spans = F.aggregate(
        "pieces", start,
        lambda done, p: F.struct(
            (done["length"] + F.length(p["piece"])).alias("length"),
            F.when(
                p["own"], F.concat(done["trained"], F.array(F.struct((done["length"] + p["lead"]).alias("start"), (done["length"] + p["lead"] + p["size"]).alias("end"))))
            ).otherwise(done["trained"]).alias("trained"),
        ),
    )
    return (
        parts.join(participants, "conv_id")
        .withColumn("pieces", pieces)
        .select("conv_id", "participant", "part", F.array_join("pieces.piece", "").alias("text"), spans["trained"].alias("trained"))
    )
