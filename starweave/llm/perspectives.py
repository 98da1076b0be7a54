"""Chat training data from every participant's point of view.

A dialogue is rendered once for each of its participants: that speaker's turns
become the assistant's, everyone else's are those of users with a name, and
only the assistant's turns are trained on.  System turns are instructions, not
a participant's, and stay as they are.

The result has one row per perspective and turn, so a conversation of any
length is never gathered in one place.  Concatenating a perspective's ``text``
in order of ``turn`` gives the training example, ``trained`` its loss mask.

Turns without a role belong to a participant called unknown; a NULL text is an
empty one.  Repeated rows are turns of their own.  A dialogue of system turns
alone has no perspective.  Markers of the format inside a text are broken up,
so that no text can end its turn or begin another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """(conv_id, speaker, turn, role, name, text, trained) from (conv_id, turn, role, text)."""
    turns = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("by"),
        F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >").alias("said"),
    )
    speakers = turns.where(F.col("by") != SYSTEM).select(F.col("conv_id").alias("own_conv"), F.col("by").alias("speaker"))
    rotated = turns.join(speakers.distinct(), F.col("conv_id").eqNullSafe(F.col("own_conv")))
    own = F.col("by") == F.col("speaker")
    role = F.when(own, "assistant").when(F.col("by") == SYSTEM, SYSTEM).otherwise("user")
    # Spaces, line breaks or markers in a name could end it or the header; their codes keep all names distinct.
    plain = F.transform(
        F.split("by", ""), lambda c: F.when(c.rlike(r"[\p{L}\p{N}_.-]"), c).otherwise(F.concat(F.lit("%"), F.hex(c)))
    )
    name = F.when(role == "user", F.array_join(plain, ""))
    header = F.concat(role, F.coalesce(F.concat(F.lit(" name="), name), F.lit("")))
    text = F.concat(F.lit(BEGIN), header, F.lit("\n"), "said", F.lit(f"{END}\n"))
    return rotated.select(
        "conv_id", "speaker", "turn", role.alias("role"), name.alias("name"), text.alias("text"), own.alias("trained")
    )
