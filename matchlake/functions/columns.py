"""Scalar column expressions: number parsing, labels, tokens and predicates.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dismissal kinds that are not credited to the bowler.
NOT_BOWLER_KINDS = [
    "run out",
    "retired hurt",
    "retired out",
    "retired not out",
    "obstructing the field",
]

# Dismissal kinds that do not cost the batting side a wicket.
NOT_OUT_KINDS = ["retired hurt", "retired not out"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_number(c, max_digits: int | None = None, dtype: str = "bigint") -> Column:
    """The number a text of ASCII digits spells; NULL for any other text.

    ``max_digits`` bounds the accepted length (nine digits always fit an INT).
    """
    quant = "+" if max_digits is None else "{1,%d}" % max_digits
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]" + quant + r"\z"), c.try_cast(dtype))


def number_or_zero(c, dtype: str = "bigint") -> Column:
    """As :func:`ascii_number`, with 0 for anything that is not a number."""
    return F.coalesce(ascii_number(c, dtype=dtype), F.lit(0).cast(dtype))


def join_names(arr) -> Column:
    """Join an array of names with ',' and no space; '' for a missing array."""
    return F.concat_ws(",", _col(arr))


def over_label(over_no) -> Column:
    """Label of a six-ball over counter: '1'..'20', then '1.0'..'8.0',
    then '9.', '10.', ... (the counter minus 20 followed by a dot)."""
    o = _col(over_no)
    rest = (o - 20).cast("string")
    return (F.when(o <= 20, o.cast("string"))
            .when(o <= 28, F.concat(rest, F.lit(".0")))
            .otherwise(F.concat(rest, F.lit("."))))


def over_number_from_label(label) -> Column:
    """Inverse of :func:`over_label`: '7' is 7, 'k.0' and 'k.' are 20 + k."""
    c = _col(label)
    plain = ascii_number(c, dtype="int")
    dotted = F.regexp_extract(c, r"^([0-9]+)\.0?\z", 1)
    return F.when(plain.isNotNull(), plain).when(
        dotted != "", dotted.try_cast("int") + 20)


def ball_token(over, ballno, runs) -> Column:
    """Trace token '<over>.<ballno>:<runs>'."""
    return F.concat(_col(over).cast("string"), F.lit("."), _col(ballno).cast("string"),
                    F.lit(":"), _col(runs).cast("string"))


def season_year(season) -> Column:
    """The text before the first '/', as an INT when it is all digits."""
    return ascii_number(F.substring_index(_col(season), "/", 1), dtype="int")


def is_dismissal(player_out) -> Column:
    """A stored row records a dismissal when player_out is neither '' nor '-'."""
    p = _col(player_out)
    return p.isNotNull() & ~p.isin("", "-")


def credited_to_bowler(kind) -> Column:
    """True unless the kind is one the bowler is not credited with."""
    return F.when(_col(kind).isin(*NOT_BOWLER_KINDS), F.lit(False)).otherwise(F.lit(True))
