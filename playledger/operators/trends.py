"""Value trends for all tracked accounts across runs, days, months and countries.

Per-profile windows are bounded by the number of runs. Unpartitioned windows operate on data
already aggregated to one row per run or day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.formats import country_label
from playledger.functions.measures import (
    MEASURE_TYPE,
    MONEY_SUM_TYPE,
    is_placeholder,
    money_sum,
    zero_if_null,
    total_value,
)
from playledger.functions.times import utc_date, utc_month
from playledger.operators import runs
from playledger.operators.histories import history_window
from playledger.operators.ordering import (
    bucket_by_number,
    get_top_n_per_group,
    with_preceding_aggregates,
)
from playledger.schemas import MEASURES
from playledger.scratch import materialize

TOP_MOVERS = 20


def compare_sessions(
    snapshots: DataFrame, before_id: int | None, after_id: int | None
) -> DataFrame:
    """Diff two runs, marking each profile as added, removed or kept, with its measure deltas."""

    def select_measures(session_id: int | None, alias: str) -> DataFrame:
        measures = F.struct(*MEASURES, total_value().alias("total_value"))
        run_snapshots = snapshots.filter(F.col("session_id") == session_id)
        return run_snapshots.select("profile_id", measures.alias(alias))

    before, after = F.col("before"), F.col("after")

    def delta(name: str, data_type: str) -> Column:
        return (after[name].cast(data_type) - before[name].cast(data_type)).cast(
            data_type
        )

    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("kept")
    )
    joined = select_measures(before_id, "before").join(
        select_measures(after_id, "after"), "profile_id", "full"
    )
    return joined.select(
        "profile_id",
        F.lit(before_id).cast("bigint").alias("before_session_id"),
        F.lit(after_id).cast("bigint").alias("after_session_id"),
        change_type.alias("change"),
        before["total_value"].cast(MEASURE_TYPE).alias("value_before"),
        after["total_value"].cast(MEASURE_TYPE).alias("value_after"),
        delta("account_level", "bigint").alias("level_delta"),
        delta("games_count", "bigint").alias("games_delta"),
        delta("library_value", MEASURE_TYPE).alias("library_delta"),
        delta("inventory_value", MEASURE_TYPE).alias("inventory_delta"),
        delta("total_value", MEASURE_TYPE).alias("value_delta"),
    )


def compute_session_turnover(sessions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute added, removed and retained profiles and value between consecutive successful runs.

    Only retained profiles are matched across runs. The added and removed figures are derived by
    subtracting the retained figures from each run's totals.
    """
    timeline = runs.build_successful_timeline(sessions)
    is_retained = F.lag("run_no").over(history_window()) == F.col("run_no") - 1
    snapshot_values = (
        snapshots.join(timeline, "session_id")
        .withColumn("value", zero_if_null(total_value()))
        .withColumn(
            "value_before", F.when(is_retained, F.lag("value").over(history_window()))
        )
    )
    aggregates = {
        "members": F.count("*"),
        "value": F.sum("value"),
        "kept": F.count("value_before"),
        "kept_before": F.sum("value_before"),
        "kept_now": F.sum(F.when(F.col("value_before").isNotNull(), F.col("value"))),
    }
    run_totals = snapshot_values.groupBy("run_no").agg(
        *(v.alias(name) for name, v in aggregates.items())
    )
    all_runs = timeline.join(run_totals, "run_no", "left").withColumns(
        {name: zero_if_null(name) for name in aggregates}
    )

    def previous(name: str) -> Column:
        return F.lag(name).over(Window.orderBy("run_no"))

    turnover = all_runs.select(
        "session_id",
        previous("session_id").alias("previous_session_id"),
        (F.col("members") - F.col("kept")).alias("added"),
        (previous("members") - F.col("kept")).alias("removed"),
        "kept",
        (F.col("value") - F.col("kept_now")).cast(MONEY_SUM_TYPE).alias("value_added"),
        (previous("value") - F.col("kept_before"))
        .cast(MONEY_SUM_TYPE)
        .alias("value_removed"),
        (F.col("kept_now") - F.col("kept_before"))
        .cast(MONEY_SUM_TYPE)
        .alias("value_changed"),
    )
    return turnover.filter(F.col("previous_session_id").isNotNull())


def compute_daily_portfolio(snapshots: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute daily totals from each profile's latest snapshot as of that calendar day.

    Totals are cumulative sums of the deltas between each profile's consecutive snapshots, which
    avoids generating a row per profile and day.
    """

    def previous(column: Column) -> Column:
        return F.lag(column).over(history_window())

    day = F.col("day")
    games = zero_if_null("games_count").cast("bigint")
    value = F.col("total_value")
    deltas = (
        runs.get_snapshots_with_value(snapshots, sessions)
        .withColumn("day", utc_date("parse_time"))
        .select(
            "day",
            previous(day).isNull().alias("joined"),
            (~previous(day).eqNullSafe(day)).alias("first_of_day"),
            (games - zero_if_null(previous(games))).alias("games"),
            (value - zero_if_null(previous(value))).alias("value"),
        )
    )
    day_window = Window.orderBy("day")
    run_day_totals = deltas.groupBy("day").agg(
        F.sum(F.count_if("joined")).over(day_window).alias("profiles"),
        F.count_if("first_of_day").alias("refreshed"),
        F.sum(F.sum("games")).over(day_window).alias("total_games"),
        F.sum(F.sum("value"))
        .over(day_window)
        .cast(MONEY_SUM_TYPE)
        .alias("total_value"),
        F.coalesce(F.date_sub(F.lead("day").over(day_window), 1), day).alias(
            "holds_until"
        ),
    )
    forward_filled = run_day_totals.withColumn(
        "as_of_date", F.explode(F.sequence("day", "holds_until"))
    )
    return forward_filled.select(
        "as_of_date",
        "profiles",
        F.when(F.col("as_of_date") == day, F.col("refreshed"))
        .otherwise(0)
        .alias("refreshed"),
        "total_games",
        "total_value",
    )


def find_monthly_top_movers(
    snapshots: DataFrame,
    sessions: DataFrame,
    profiles: DataFrame,
    limit: int = TOP_MOVERS,
) -> DataFrame:
    """Return the profiles with the largest value gains and losses in each month.

    Placeholder snapshots from outages are excluded.
    """
    value_change = F.col("value_change")
    monthly_changes = (
        runs.get_snapshots_with_value(snapshots.filter(~is_placeholder()), sessions)
        .groupBy(utc_month("parse_time").alias("month_start"), "profile_id")
        .agg(
            F.min_by("total_value", "run_no").alias("start_value"),
            F.max_by("total_value", "run_no").alias("end_value"),
        )
        .withColumn("value_change", F.col("end_value") - F.col("start_value"))
        .filter(value_change != 0)
        .withColumn("direction", F.when(value_change > 0, "up").otherwise("down"))
    )
    group_keys = ["month_start", "direction"]
    top_movers = get_top_n_per_group(
        monthly_changes, group_keys, [F.abs(value_change).desc(), "profile_id"], limit
    )
    nicknames = profiles.select(F.col("id").alias("profile_id"), "nickname")
    return top_movers.join(nicknames, "profile_id", "left").select(
        *group_keys,
        "position",
        "profile_id",
        "nickname",
        "start_value",
        "end_value",
        "value_change",
    )


def build_country_month_rollup(
    snapshots: DataFrame, sessions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Aggregate snapshot counts, profile counts, levels and values over a month/country cube.

    Each profile belongs to one country, so flagging its first month makes the distinct counts
    additive. The cube then expands one row per month and country instead of every snapshot.
    """
    session_months = sessions.filter(F.col("parse_time").isNotNull()).select(
        F.col("id").alias("session_id"), utc_month("parse_time").alias("month")
    )
    countries = profiles.select(
        F.col("id").alias("profile_id"), country_label().alias("country")
    )
    additive_aggs = {
        "snapshots": F.count("*"),
        "level_sum": F.sum("account_level"),
        "levels": F.count("account_level"),
        "value_sum": F.sum("value"),
        "values": F.count("value"),
    }
    rollup_aggs = [
        *(F.sum(name).alias(name) for name in additive_aggs),
        F.max("top").alias("top"),
    ]
    is_first_month = F.col("month") == F.min("month").over(
        Window.partitionBy("profile_id")
    )
    month_country_totals = (
        snapshots.join(session_months, "session_id")
        .select("profile_id", "month", "account_level", total_value().alias("value"))
        .groupBy("profile_id", "month")
        .agg(
            *(v.alias(name) for name, v in additive_aggs.items()),
            F.max("value").alias("top"),
        )
        .withColumn("first_month", is_first_month)
        .join(countries, "profile_id")
        .groupBy("month", "country")
        .agg(
            *rollup_aggs,
            F.count("*").alias("seen"),
            F.count_if("first_month").alias("new"),
        )
    )
    cube = month_country_totals.cube("month", "country").agg(
        *rollup_aggs, F.sum("seen").alias("seen"), F.sum("new").alias("new")
    )
    has_month = F.col("month").isNotNull()
    has_country = F.col("country").isNotNull()
    grain = (
        F.when(has_month & has_country, "month_country")
        .when(has_month, "month")
        .when(has_country, "country")
        .otherwise("total")
    )
    return cube.select(
        grain.alias("grain"),
        F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("all")).alias(
            "month_label"
        ),
        F.coalesce("country", F.lit("all")).alias("country"),
        "snapshots",
        F.when(has_month, F.col("seen")).otherwise(F.col("new")).alias("profiles"),
        F.try_divide("level_sum", "levels").alias("avg_level"),
        F.try_divide(F.col("value_sum").cast("double"), "values").alias("avg_value"),
        F.col("top").alias("max_value"),
    )


def compute_cohort_values(
    profiles: DataFrame, snapshots: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute monthly retention and total value for profile cohorts by first-seen month."""
    cohorts = profiles.filter(F.col("first_seen").isNotNull()).select(
        F.col("id").alias("profile_id"), utc_month("first_seen").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    months_since = F.months_between("month", "cohort_month").cast("int")
    monthly_totals = (
        runs.get_snapshots_with_value(snapshots, sessions)
        .groupBy("profile_id", utc_month("parse_time").alias("month"))
        .agg(F.max_by("total_value", "run_no").alias("value"))
        .join(cohorts, "profile_id")
        .filter(F.col("month") >= F.col("cohort_month"))
        .groupBy("cohort_month", "month")
        .agg(
            F.count("*").alias("profiles_seen"), money_sum("value").alias("total_value")
        )
    )
    return monthly_totals.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        months_since.alias("months_since"),
        "cohort_size",
        "profiles_seen",
        (F.col("profiles_seen") / F.col("cohort_size")).alias("seen_share"),
        "total_value",
    )


def build_leaderboard(
    profiles: DataFrame, snapshots: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Rank profiles by their latest value, overall and within each country. Ties share a rank.

    Ranks are computed on a histogram of the values and joined back, which avoids sorting the
    whole table or a large country in a single task.
    """
    profile_attributes = profiles.select(
        F.col("id").alias("profile_id"), "nickname", country_label().alias("country")
    )
    latest_aggs = [
        F.max_by(name, "run_no").alias(name) for name in ("session_id", "total_value")
    ]
    latest_values = materialize(
        runs.get_snapshots_with_value(snapshots, sessions)
        .groupBy("profile_id")
        .agg(*latest_aggs)
        .join(profile_attributes, "profile_id")
    )
    value = F.col("total_value")
    profile_count = F.col("count")
    value_desc_ordering = {
        "order": [value.desc()],
        "slices": bucket_by_number((value * -100).cast("bigint")),
    }
    overall_histogram = with_preceding_aggregates(
        latest_values.groupBy("total_value").count(),
        keys=[],
        **value_desc_ordering,
        sums={"richer": profile_count, "richer_value": value * profile_count},
    )
    country_histogram = with_preceding_aggregates(
        latest_values.groupBy("country", "total_value").count(),
        keys=["country"],
        **value_desc_ordering,
        sums={"richer_at_home": profile_count},
    )
    cumulative_value = (F.col("richer_value") + value * profile_count).cast("double")
    grand_total = latest_values.agg(F.sum(value).cast("double")).scalar()
    ranks = (
        country_histogram.drop("count")
        .join(overall_histogram, "total_value")
        .select(
            "country",
            "total_value",
            (F.col("richer") + 1).alias("overall_rank"),
            (F.col("richer_at_home") + 1).alias("country_rank"),
            F.try_divide(cumulative_value, grand_total).alias("value_share_above"),
        )
    )
    return latest_values.join(ranks, ["country", "total_value"]).select(
        *profile_attributes.columns, "session_id", *ranks.drop("country").columns
    )
