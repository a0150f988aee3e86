"""Conversations rendered from the perspective of each of their participants.

For every participant the whole dialogue is written with that speaker as the assistant and the others as
named users, together with the places of the assistant's words, on which a model is to be trained.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|", "|>"
END = f"{OPEN}end{CLOSE}"
#: Speakers that set the scene and take no part.
NARRATORS = ("system",)
UNKNOWN = "unknown"


#: Turns rendered at once; the pieces are then joined.
PIECE_TURNS = 256


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Render each conversation of `turns` (conv_id, turn, role, text) once for every participant.

    Returns conv_id, speaker, n_turns, text and masks: start and end (excluded), in code points, of what the
    speaker says, each with its closing mark. Long conversations are rendered in pieces of PIECE_TURNS turn numbers,
    so that only finished texts meet in one place.

    Turns are ordered by turn, role and text; rows that are repeated in all of these count once. A turn
    without role is an unknown user's, who is no participant; a null text is empty. Rows without conv_id or
    turn are left out, and so are conversations without participants. Marks within texts and names are broken up
    by a space. Other columns are ignored; an empty table gives no rows.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN)).alias("role"),
        F.replace(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(OPEN), F.lit("< |")).alias("text"),
    ).where("conv_id is not null and turn is not null")
    speakers = rows.where(~F.col("role").isin(*NARRATORS, UNKNOWN)).select("conv_id", F.col("role").alias("speaker")).distinct()
    parts = rows.groupBy("conv_id", F.floor(F.col("turn") / PIECE_TURNS).alias("part"))
    parts = parts.agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))

    def header(turn: Column) -> Column:
        name = F.when(turn.role == F.col("speaker"), "assistant").when(turn.role.isin(*NARRATORS), turn.role)
        user = F.replace(F.replace(turn.role, F.lit(OPEN), F.lit("< |")), F.lit(CLOSE), F.lit("| >"))
        return F.concat(F.lit(OPEN), name.otherwise(F.concat(F.lit("user "), user)), F.lit(f"{CLOSE}\n"))

    def mask(done: Column, turn: Column) -> Column:
        start = done.at + F.length(header(turn))
        end = start + F.length(turn.text) + len(END)
        own = F.when(turn.role == F.col("speaker"), F.array(F.struct(start.alias("start"), end.alias("end"))))
        return F.struct((end + 1).alias("at"), F.concat(done.masks, F.coalesce(own, none)).alias("masks"))

    none = F.from_json(F.lit("[]"), "array<struct<start: int, end: int>>")
    text = F.array_join(F.transform("turns", lambda t: F.concat(header(t), t.text, F.lit(f"{END}\n"))), "")
    masks = F.aggregate("turns", F.struct(F.lit(0).alias("at"), none.alias("masks")), mask, lambda done: done.masks)
    pieces = parts.join(speakers, "conv_id").select("conv_id", "speaker", F.struct("part", F.size("turns").alias("n_turns"), text.alias("text"), masks.alias("masks")).alias("piece"))
    whole = pieces.groupBy("conv_id", "speaker").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))

    def place(done: Column, piece: Column) -> Column:
        moved = F.transform(piece.masks, lambda m: F.struct((m.start + done.at).alias("start"), (m.end + done.at).alias("end")))
        return F.struct((done.at + F.length(piece.text)).alias("at"), F.concat(done.masks, moved).alias("masks"))

    placed = F.aggregate("pieces", F.struct(F.lit(0).alias("at"), none.alias("masks")), place, lambda done: done.masks)
    n_turns = F.aggregate("pieces.n_turns", F.lit(0), lambda total, n: total + n)
    return whole.select("conv_id", "speaker", n_turns.alias("n_turns"), F.array_join("pieces.text", "").alias("text"), placed.alias("masks"))
