"""Expected total reward in an absorbing Markov chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebox.sources.scratch import saved_and_measured

# Convergence threshold: adding a smaller probability has no effect at double precision.
_NEGLIGIBLE = 1e-18


def solve_expected_rewards(transitions_df: DataFrame) -> DataFrame:
    """Solve ``value(state) = mean of (reward + value(next_state))`` over the observed transitions.

    ``transitions_df`` has (state, next_state, count, reward), giving each transition's frequency
    and total reward. A null ``next_state`` is the absorbing state. The input is read several times,
    so pass a materialized table. Returns (state, value).

    Each equation is stored as (state, next_state, factor) terms, where a null ``next_state`` marks
    the constant term. Substituting the equations into themselves doubles their horizon, so chains
    of n transitions need about log2(n) iterations before only constants remain.
    """
    is_self_loop = F.col("state").eqNullSafe(F.col("next_state"))
    # Self-loops are solved in closed form: they add reward but do not count as exits.
    totals_df = transitions_df.groupBy("state").agg(
        F.sum("reward").alias("reward"),
        F.sum(F.when(~is_self_loop, F.col("count"))).alias("exits"),
    )
    outgoing_df = transitions_df.where(F.isnotnull("next_state") & ~is_self_loop).join(
        totals_df, "state"
    )
    terms_df = outgoing_df.selectExpr(
        "state", "next_state", "count / exits AS factor"
    ).unionByName(
        totals_df.selectExpr("state", "reward / exits AS factor"),
        allowMissingColumns=True,
    )
    while True:
        is_unresolved = F.isnotnull("next_state") & (F.col("factor") > _NEGLIGIBLE)
        terms_df, metrics = saved_and_measured(terms_df, open=F.count_if(is_unresolved))
        constants_df = terms_df.where(F.isnull("next_state"))
        if not metrics["open"]:
            return constants_df.select("state", F.col("factor").alias("value"))
        substituted_df = terms_df.join(
            terms_df.toDF("next_state", "further", "then"), "next_state"
        )
        terms_df = (
            constants_df.union(
                substituted_df.selectExpr("state", "further", "factor * `then`")
            )
            .groupBy("state", "next_state")
            .agg(F.sum("factor").alias("factor"))
        )
