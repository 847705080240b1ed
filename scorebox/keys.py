"""Key columns that identify a match, an innings and a ball.

``match_number`` is nullable and null is a valid key value, so joins on these keys use
:func:`scorebox.operators.relational.null_safe_join`.
"""

MATCH_KEY = ("season", "match_number")
INNINGS_KEY = (*MATCH_KEY, "team_batting")
BALL_ORDER = ("over", "number")
BALL_KEY = (*INNINGS_KEY, *BALL_ORDER)

# The live feed keys innings by number because it also includes super overs.
FEED_INNINGS_KEY = (*MATCH_KEY, "innings")
FEED_BALL_KEY = (*FEED_INNINGS_KEY, *BALL_ORDER)

# The optional first column of a table, which numbers its rows in load order.
INDEX = "index"
