"""Cricket scoring rules as reusable column expressions.

Functions without arguments read the columns of :mod:`scorebox.scoring.balls` or of the match table.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BALLS_PER_OVER = 6
WICKETS_PER_INNINGS = 10

# Types of extras, in the column order of the extras table.
EXTRA_KINDS = ("byes", "legbyes", "noballs", "penalty", "wides")

# The only dismissal type not credited to the bowler.
RUN_OUT = "run out"
# Dismissal types that do not count as a lost wicket, because the batter may return.
NOT_OUT = ("retired hurt", "retired not out")

# Values of the match table's winner column when no team won.
TIE = "tie"
NO_RESULT = "no result"


def is_wide() -> Column:
    """Return whether the ball was a wide."""
    return F.col("wides") > 0


def is_noball() -> Column:
    """Return whether the ball was a no-ball."""
    return F.col("noballs") > 0


def is_legal() -> Column:
    """Return whether the ball counts towards its over."""
    return ~(is_wide() | is_noball())


def is_boundary() -> Column:
    """Return whether exactly four or six runs were scored off the bat, including all-run fours."""
    return F.col("runs").isin(4, 6)


def counted_balls() -> Column:
    """Return the increment to balls faced or bowled: 1, minus 1 if wide, minus 1 if a no-ball."""
    return 1 - is_wide().cast("int") - is_noball().cast("int")


def charged_runs() -> Column:
    """Return the runs conceded by the bowler, excluding byes, leg-byes and penalties."""
    return F.col("runs").cast("long") + F.col("wides") + F.col("noballs")


def is_credited(kind: Column) -> Column:
    """Return whether the bowler is credited for a dismissal. Retirements and unknown types count."""
    return ~kind.eqNullSafe(RUN_OUT)


def credited_wickets() -> Column:
    """Count the ball's dismissals that are credited to the bowler."""
    return F.array_size(F.array_remove("dismissals.type", RUN_OUT))


def lost_wickets() -> Column:
    """Count the ball's dismissals that cost the batting team a wicket."""
    return F.array_size(F.filter("dismissals.type", lambda kind: ~kind.isin(*NOT_OUT)))


def ball_sequence(over_column: str = "over") -> Column:
    """Pack (over, number) into a single numeric sort key so that ``min`` can be hash-aggregated."""
    return F.shiftleft(F.col(over_column).cast("long"), 32) + F.col("number")


def match_id() -> Column:
    """Format the match key as a label, such as '2020 Final', or '2020 None' for a null number."""
    return F.concat("season", F.lit(" "), F.coalesce("match_number", F.lit("None")))


def match_winner() -> Column:
    """Return the match winner, using the super over winner if there is one."""
    return F.coalesce("eliminator", "winner")


def overs_to_balls(overs: Column) -> Column:
    """Convert overs notation to a ball count: 12.3 is twelve overs and three balls, or 75."""
    completed_overs = F.floor(overs)
    return BALLS_PER_OVER * completed_overs + F.round(
        10 * (overs - completed_overs)
    ).try_cast("long")


def balls_to_overs(balls: Column) -> Column:
    """Format a ball count in overs notation, such as '19.4'."""
    return F.concat_ws(".", F.floor(balls / BALLS_PER_OVER), balls % BALLS_PER_OVER)
