"""Win probability added: attribute each ball's win probability delta to the players involved.

The batting team's delta goes to whoever was dismissed on the ball, or else to the striker. The
fielding team's goes to the bowler, minus the fielders' share of a dismissal. The two cancel, so a
season's credits sum to zero. The change between the two innings is not attributed to any player.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebox.analytics.innings import select_innings_keys
from scorebox.functions import cricket
from scorebox.functions.cricket import EXTRA_KINDS
from scorebox.functions.numbers import sum_if
from scorebox.keys import BALL_KEY, BALL_ORDER, INNINGS_KEY, MATCH_KEY
from scorebox.models import win_chance
from scorebox.models.win_chance import WinModel
from scorebox.operators.key_sets import deduplicate_rows
from scorebox.operators.ordered_groups import OrderedGroups
from scorebox.operators.parallel import estimate_num_partitions
from scorebox.operators.relational import null_safe_join, union_all
from scorebox.scoring.balls import build_ball_rows
from scorebox.sources.scratch import materialize

FULL_INNINGS_BALLS = 120
# The fielders' share of a wicket credited to the bowler. They get full credit for a run-out.
FIELDERS_SHARE = 0.25
_DISCIPLINES = ("batting", "bowling", "fielding")
_PLAY_COLUMNS = (*BALL_KEY, "batter", "bowler", "dismissals")


def compute_win_probability_deltas(
    delivery: DataFrame, extras: DataFrame, wickets: DataFrame, match: DataFrame
) -> DataFrame:
    """Return every ball with its ``swing``, the change in the batting team's win probability.

    The models are descriptive rather than predictive, so they are fitted on all matches with a
    winner and then also applied to tied and abandoned matches. A chase with no recorded target
    defaults to the first-innings total plus one, over a full innings. ``swing`` is null only when
    the match state is unknown: the match table does not identify the ball's innings, or there is
    neither a target nor a first innings.
    """
    value_columns = ("batter", "bowler", "total_runs", "wickets")
    num_partitions = estimate_num_partitions(delivery)

    def repartition_by_innings(df: DataFrame) -> DataFrame:
        # The struct key is never null, so the window and the join can share one shuffle.
        keyed = df.withColumn("innings", F.struct(*INNINGS_KEY)).drop(*INNINGS_KEY)
        return keyed.repartition(num_partitions, "innings")

    innings_context = materialize(
        _get_innings_context(
            match, deduplicate_rows(delivery.select(*BALL_KEY, *value_columns))
        )
    )
    balls = build_ball_rows(delivery, value_columns, extras, wickets)
    balls = balls.withColumn("legal", cricket.is_legal().cast("int"))
    innings_window = Window.partitionBy("innings").orderBy(*BALL_ORDER)
    cumulative_window = innings_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        "score": "total_runs",
        "bowled": "legal",
        "wickets_down": "wickets",
    }
    states = materialize(
        repartition_by_innings(balls.drop("sequence", *EXTRA_KINDS))
        .withColumns(
            {
                name: F.sum(column).over(cumulative_window)
                for name, column in running_totals.items()
            }
        )
        .join(repartition_by_innings(innings_context).hint("merge"), "innings", "left")
        .select("innings.*", "*")
        .drop("innings")
    )
    states = states.withColumn("balls_left", F.col("quota") - F.col("bowled"))
    unscored_balls = states.where(F.isnull("is_chase")).select(*_PLAY_COLUMNS)
    return union_all(
        [
            _compute_innings_deltas(states, chasing=False),
            _compute_innings_deltas(states, chasing=True),
            unscored_balls,
        ]
    )


def _get_innings_context(match: DataFrame, balls: DataFrame) -> DataFrame:
    """Return ``is_chase``, ball quota, target and ``won`` (null if no winner) for each innings."""
    winner = cricket.match_winner()
    is_decided = winner.isin(F.col("batting_first"), F.col("chasing"))

    def select_team_innings(
        df: DataFrame, team_column: str, quota: Column, *extra_columns: Column
    ) -> DataFrame:
        won = F.when(is_decided, (winner == F.col(team_column)).cast("int")).alias(
            "won"
        )
        is_chase = F.lit(team_column == "chasing").alias("is_chase")
        return select_innings_keys(
            df, team_column, is_chase, won, quota.alias("quota"), *extra_columns
        )

    totals = balls.groupBy(*INNINGS_KEY).agg(F.sum("total_runs").alias("first_total"))
    totals = totals.withColumnRenamed("team_batting", "batting_first")
    target = F.coalesce("target_runs", F.col("first_total") + 1)
    chases = null_safe_join(match, totals, (*MATCH_KEY, "batting_first"), "left").where(
        target.isNotNull() & ~F.col("chasing").eqNullSafe(F.col("batting_first"))
    )
    full_quota = F.lit(FULL_INNINGS_BALLS)
    quota = F.coalesce(cricket.overs_to_balls(F.col("target_overs")), full_quota)
    second_innings = select_team_innings(
        chases, "chasing", quota, target.alias("target_runs")
    )
    return union_all(
        [select_team_innings(match, "batting_first", full_quota), second_innings]
    )


def _compute_innings_deltas(states: DataFrame, chasing: bool) -> DataFrame:
    def build_features(score: str, balls_left: str, wickets_down: str) -> list[Column]:
        runs, *resources = map(F.expr, (score, balls_left, wickets_down))
        if chasing:
            return win_chance.chase_features(F.col("target_runs") - runs, *resources)
        return win_chance.first_innings_features(runs, *resources, FULL_INNINGS_BALLS)

    features_after = build_features("score", "balls_left", "wickets_down")
    features_before = build_features(
        "score - total_runs", "balls_left + legal", "wickets_down - wickets"
    )
    balls = states.where(F.col("is_chase") == chasing)
    model = WinModel.fit(balls.where(F.isnotnull("won")), features_after)
    delta = model.chance(features_after) - model.chance(features_before)
    return balls.select(*_PLAY_COLUMNS, delta.alias("swing"))


def aggregate_season_credits(deltas: DataFrame, fielders: DataFrame) -> DataFrame:
    """Return match count, wins added (per discipline and total) and rank by season and player.

    ``unscored_balls`` counts the player's balls with a null ``swing``, which contribute no credit.
    """
    fielders_by_ball = fielders.groupBy(*BALL_KEY).agg(
        F.collect_set("id").alias("fielders")
    )
    delta = F.col("swing")
    has_dismissal = F.array_size("dismissals") > 0
    fielding_share = F.when(~has_dismissal | F.isnull("fielders"), 0.0).otherwise(
        F.when(cricket.credited_wickets() > 0, FIELDERS_SHARE).otherwise(1.0)
    )
    batters = F.when(has_dismissal, F.col("dismissals.player_out")).otherwise(
        F.array("batter")
    )
    credit_structs = F.array(
        _credit_struct("batting", batters, delta),
        _credit_struct("bowling", F.array("bowler"), -delta * (1 - fielding_share)),
        _credit_struct(
            "fielding",
            F.when(has_dismissal, F.col("fielders")),
            -delta * fielding_share,
        ),
    )
    credit_per_player = F.col("credit") / F.array_size("players")
    match_aggs = [
        sum_if(F.col("discipline") == name, credit_per_player).alias(name)
        for name in _DISCIPLINES
    ]
    season_aggs = [
        F.sum(name).alias(name) for name in (*_DISCIPLINES, "unscored_balls")
    ]
    no_dismissal = has_dismissal.eqNullSafe(False)
    dismissal_balls = null_safe_join(
        deltas.where(~no_dismissal), fielders_by_ball.hint("merge"), BALL_KEY, "left"
    )
    season_totals = (
        union_all([dismissal_balls, deltas.where(no_dismissal)])
        .select(*MATCH_KEY, F.inline(credit_structs))
        .withColumn("player_id", F.explode("players"))
        .groupBy(*MATCH_KEY, "player_id")
        .agg(*match_aggs, F.count_if(F.isnull("credit")).alias("unscored_balls"))
        .groupBy("season", "player_id")
        .agg(F.count("*").alias("match_count"), *season_aggs)
        .withColumn("wins_added", sum(map(F.col, _DISCIPLINES)))
        .withColumn("shortfall", -F.col("wins_added"))
    )
    ordered = OrderedGroups.of(season_totals, ["season"], ("shortfall", "player_id"))
    ranked = ordered.with_running_totals(place=F.lit(1)).rows
    return ranked.drop("shortfall").withColumn("place", F.col("place").cast("int"))


def _credit_struct(discipline: str, players: Column, credit: Column) -> Column:
    return F.struct(
        F.lit(discipline).alias("discipline"),
        players.alias("players"),
        credit.alias("credit"),
    )
