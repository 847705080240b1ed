"""Flatten match documents into relational rows without shuffling.

Each function takes valid documents, one per match. Functions that build a table also keep the
source file columns and ``place``, which sorts the rows in document order;
:func:`select_table_columns` drops both.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scorebox.functions import cricket
from scorebox.functions.cricket import EXTRA_KINDS
from scorebox.ingest.documents import REGULATION_INNINGS
from scorebox.keys import BALL_KEY, MATCH_KEY
from scorebox.scoring.balls import BALL_PLAYERS, BALL_VALUES
from scorebox.scoring.scorecards import FIGURES, ROSTER_COLUMNS

SOURCE_COLUMNS = ("file_name", "file_id")

# The tables that are built from match documents, with their columns in order.
COLUMNS = {
    "match": (
        *MATCH_KEY,
        "city",
        "start_date",
        "winner",
        "batting_first",
        "chasing",
        "eliminator",
        "target_overs",
        "target_runs",
    ),
    "player_match": (*ROSTER_COLUMNS, *FIGURES),
    "delivery": (*BALL_KEY, *BALL_VALUES, "match_id"),
    "wickets": (*BALL_KEY, "player_out", "type"),
    "extras": (*BALL_KEY, *EXTRA_KINDS),
    "fielder_wickets": (*BALL_KEY, "id"),
}
MATCH_TABLES = tuple(COLUMNS)


def select_table_columns(df: DataFrame, table: str) -> DataFrame:
    """Select the columns of the named table, in schema order."""
    return df.selectExpr(*COLUMNS[table])


def summaries(matches: DataFrame) -> DataFrame:
    """Return one summary row per match.

    ``winner`` may be a result such as 'tie'; ``start_date`` is the first date listed.
    """
    return matches.selectExpr(
        *SOURCE_COLUMNS,
        "0 AS place",
        *MATCH_KEY,
        "city",
        "get(dates, 0) AS start_date",
        "coalesce(outcome.winner, outcome.result) AS winner",
        "get(teams, 0) AS batting_first",
        "get(teams, 1) AS chasing",
        "outcome.eliminator",
        "target.overs AS target_overs",
        "target.runs AS target_runs",
    )


def extract_registered_people(matches: DataFrame) -> DataFrame:
    """Return one row per registry entry, with the last team whose sheet lists the name, if any."""
    teams_expr = (
        "map_keys(map_filter(sheets, (team, names) -> array_contains(names, name)))"
    )
    return (
        matches.selectExpr("*", "posexplode(registry) AS (place, name, player_id)")
        .selectExpr("*", f"try_element_at({teams_expr}, -1) AS team")
        .selectExpr(*SOURCE_COLUMNS, "place", *ROSTER_COLUMNS)
    )


def extract_roster(matches: DataFrame) -> DataFrame:
    """Return each team's players, excluding officials and substitutes, who are on no team sheet."""
    return extract_registered_people(matches).where("team IS NOT NULL")


def extract_regulation_innings(matches: DataFrame) -> DataFrame:
    """Return one row per innings, excluding super overs, with ``overs`` still nested."""
    explode_expr = f"posexplode(slice(innings, 1, {REGULATION_INNINGS})) AS (innings_place, played)"
    innings_df = matches.selectExpr("*", explode_expr)
    return innings_df.selectExpr("*", "played.team AS team_batting", "played.overs")


def balls(matches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per ball in the :mod:`scorebox.scoring.balls` schema, resolving names to ids.

    ``keep`` lists additional document columns to copy to each ball row.
    """
    balls_df = _explode_balls(matches).withColumns(
        {
            "sequence": cricket.ball_sequence("over_place"),
            "match_id": cricket.match_id(),
        }
    )
    wickets_expr = "coalesce(ball.wickets, array())"
    return balls_df.selectExpr(
        *SOURCE_COLUMNS,
        *keep,
        _position_sql(),
        *BALL_KEY,
        "sequence",
        *[f"{_player_id_sql(f'ball.{role}')} AS {role}" for role in BALL_PLAYERS],
        "ball.runs.extras",
        "ball.runs.batter AS runs",
        "ball.runs.total AS total_runs",
        f"array_size({wickets_expr}) AS wickets",
        "match_id",
        "ball.extras IS NOT NULL AS has_extras",
        *[f"coalesce(ball.extras.{kind}, 0) AS {kind}" for kind in EXTRA_KINDS],
        f"transform({wickets_expr}, wicket -> struct({', '.join(_dismissal_sql())})) AS dismissals",
    )


def extras(matches: DataFrame) -> DataFrame:
    """Return the balls that have an extras object, even an empty one."""
    return balls(matches).where("has_extras")


def dismissals(matches: DataFrame) -> DataFrame:
    """Return one row per dismissal, including run-outs and retirements."""
    return _explode_wickets(matches).selectExpr(
        *SOURCE_COLUMNS, _position_sql("wicket_place"), *BALL_KEY, *_dismissal_sql()
    )


def fielders(matches: DataFrame) -> DataFrame:
    """Return one row per fielder named in a dismissal, including substitutes."""
    position = _position_sql("wicket_place", "fielder_place")
    return (
        _explode_wickets(matches)
        .selectExpr("*", "posexplode(wicket.fielders) AS (fielder_place, fielder)")
        .selectExpr(
            *SOURCE_COLUMNS,
            position,
            *BALL_KEY,
            f"{_player_id_sql('fielder.name')} AS id",
        )
    )


def extract_super_overs(matches: DataFrame) -> DataFrame:
    """Return the score of each innings after the second.

    All fields are optional in a super over; missing values count as 0.
    """
    innings_expr = f"slice(innings, {REGULATION_INNINGS + 1}, size(innings))"
    balls_expr = "array_compact(coalesce(flatten(array_compact(played.overs.deliveries)), array()))"
    return (
        matches.selectExpr(
            *MATCH_KEY,
            "outcome.eliminator",
            f"posexplode({innings_expr}) AS (place, played)",
        )
        .selectExpr("*", f"{balls_expr} AS balls")
        .selectExpr(
            *MATCH_KEY,
            "place + 1 AS turn",
            "played.team AS team_batting",
            "size(balls) AS deliveries",
            "reduce(balls, 0L, (sum, ball) -> sum + coalesce(ball.runs.total, 0)) AS total_runs",
            "size(flatten(array_compact(balls.wickets))) AS wickets",
            "played.team = eliminator AS won",
        )
    )


def extract_player_mentions(matches: DataFrame) -> DataFrame:
    """Return one row per player mention in a ball, with ``role``, ``name`` and ``player_id``."""
    names_by_role = """map(
        'batter', array(ball.batter),
        'bowler', array(ball.bowler),
        'non_striker', array(ball.non_striker),
        'player_out', ball.wickets.player_out,
        'fielder', flatten(array_compact(ball.wickets.fielders)).name
    )"""
    return (
        _explode_balls(matches)
        .selectExpr(*BALL_KEY, "registry", f"explode({names_by_role}) AS (role, names)")
        .selectExpr("*", "explode(names) AS name")
        .selectExpr(*BALL_KEY, "role", "name", f"{_player_id_sql('name')} AS player_id")
    )


def _explode_balls(matches: DataFrame) -> DataFrame:
    """Return one row per ball, with its key and the raw ``ball`` struct (names unresolved).

    ``over`` comes from the document; ``number`` is the index in the over, counting illegal balls.
    """
    return (
        extract_regulation_innings(matches)
        .selectExpr("*", "posexplode(overs) AS (over_place, bowled)")
        .selectExpr(
            "*", "bowled.over", "posexplode(bowled.deliveries) AS (number, ball)"
        )
    )


def _explode_wickets(matches: DataFrame) -> DataFrame:
    explode_expr = "posexplode(ball.wickets) AS (wicket_place, wicket)"
    return _explode_balls(matches).selectExpr("*", explode_expr)


def _position_sql(*nested_cols: str) -> str:
    return f"array({', '.join(('innings_place', 'over_place', 'number', *nested_cols))}) AS place"


def _dismissal_sql() -> tuple[str, str]:
    return f"{_player_id_sql('wicket.player_out')} AS player_out", "wicket.kind AS type"


def _player_id_sql(name_expr: str) -> str:
    """Build SQL to look up a player id in the same file's registry, since names are not unique."""
    return f"try_element_at(registry, {name_expr})"
