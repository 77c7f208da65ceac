"""User and driver profiles (static profile joined to the counter snapshot) and
population statistics over them.

Ages are a bounded domain, so exact per-group medians and quartiles (Spark's
``percentile``, which keeps one counter per distinct value) hold at most a few
hundred values per group however many people there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _strict_date(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd"))))


USER_PROFILE_COLUMNS = ["user_id", "first_name", "last_name", "age", "gender", "email", "phone_number",
                        "signup_date", "city", "rides_taken", "money_spent", "avg_rating_given",
                        "cancellation_rate", "last_ride_date", "last_updated", "platform", "archetype",
                        "rides_per_month"]
DRIVER_PROFILE_COLUMNS = ["driver_id", "first_name", "last_name", "age", "gender", "phone_number", "email",
                          "license_number", "vehicle", "account_creation_date", "vehicle_type",
                          "vehicle_powertrain", "rating", "no_of_rides", "cancellation_rate", "money_earned",
                          "time_driven", "last_updated"]


def user_profiles(users_static: DataFrame, users_dynamic: DataFrame) -> DataFrame:
    """Users present in both tables, with signup and last ride dates typed."""
    j = users_static.join(users_dynamic, "user_id", "inner")
    return j.withColumns({"signup_date": _strict_date("signup_date"),
                          "last_ride_date": _strict_date("last_ride_date")}).select(*USER_PROFILE_COLUMNS)


_DATE_TEMPLATE = ("CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') "
             "THEN try_strptime({c}, '%Y-%m-%d')::DATE END")

USER_PROFILES_SQL = (
    "SELECT s.user_id, first_name, last_name, age, gender, email, phone_number, "
    + _DATE_TEMPLATE.format(c="signup_date") + " AS signup_date, city, rides_taken, money_spent, avg_rating_given, "
    "cancellation_rate, " + _DATE_TEMPLATE.format(c="last_ride_date") + " AS last_ride_date, last_updated, platform, "
    "archetype, rides_per_month FROM users_static s JOIN users_dynamic d ON s.user_id = d.user_id")


def driver_profiles(drivers_static: DataFrame, drivers_dynamic: DataFrame) -> DataFrame:
    """Drivers present in both tables, with the account creation date typed."""
    j = drivers_static.join(drivers_dynamic, "driver_id", "inner")
    return j.withColumn("account_creation_date", _strict_date("account_creation_date")).select(
        *DRIVER_PROFILE_COLUMNS)


DRIVER_PROFILES_SQL = (
    "SELECT s.driver_id, first_name, last_name, age, gender, phone_number, email, license_number, vehicle, "
    + _DATE_TEMPLATE.format(c="account_creation_date") + " AS account_creation_date, vehicle_type, vehicle_powertrain, "
    "rating, no_of_rides, cancellation_rate, money_earned, time_driven, last_updated "
    "FROM drivers_static s JOIN drivers_dynamic d ON s.driver_id = d.driver_id")

_POP_PREFIX = ("WITH up AS (" + USER_PROFILES_SQL + "), dp AS (" + DRIVER_PROFILES_SQL + "),\n"
            "pop AS (SELECT 'user' AS entity, age, gender FROM up UNION ALL "
            "SELECT 'driver', age, gender FROM dp)\n")


def _population(users: DataFrame, drivers: DataFrame, cols: list[str]) -> DataFrame:
    return (users.select(F.lit("user").alias("entity"), *cols)
            .unionByName(drivers.select(F.lit("driver").alias("entity"), *cols)))


def age_stats(users: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per entity: people with an age, mean, median, sample std, min and max age."""
    pop = _population(users, drivers, ["age"]).where(F.col("age").isNotNull())
    return pop.groupBy("entity").agg(
        F.count(F.lit(1)).alias("people"), F.avg("age").alias("mean_age"),
        F.percentile(F.col("age").cast("double"), F.lit(0.5)).alias("median_age"),
        F.stddev_samp(F.col("age").cast("double")).alias("std_age"),
        F.min("age").alias("min_age"), F.max("age").alias("max_age"))


AGE_STATS_SQL = _POP_PREFIX + """
SELECT entity, count(*) AS people, avg(age) AS mean_age, quantile_cont(age::DOUBLE, 0.5) AS median_age,
       stddev_samp(age::DOUBLE) AS std_age, min(age) AS min_age, max(age) AS max_age
FROM pop WHERE age IS NOT NULL GROUP BY entity
"""


def age_by_gender(users: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per entity and stored gender: people, mean, median, sample std and quartiles of age."""
    pop = _population(users, drivers, ["age", "gender"]).where(
        F.col("age").isNotNull() & F.col("gender").isNotNull())
    a = F.col("age").cast("double")
    return pop.groupBy("entity", "gender").agg(
        F.count(F.lit(1)).alias("people"), F.avg(a).alias("mean_age"),
        F.percentile(a, F.lit(0.5)).alias("median_age"), F.stddev_samp(a).alias("std_age"),
        F.percentile(a, F.lit(0.25)).alias("q1_age"), F.percentile(a, F.lit(0.75)).alias("q3_age"))


AGE_BY_GENDER_SQL = _POP_PREFIX + """
SELECT entity, gender, count(*) AS people, avg(age::DOUBLE) AS mean_age,
       quantile_cont(age::DOUBLE, 0.5) AS median_age, stddev_samp(age::DOUBLE) AS std_age,
       quantile_cont(age::DOUBLE, 0.25) AS q1_age, quantile_cont(age::DOUBLE, 0.75) AS q3_age
FROM pop WHERE age IS NOT NULL AND gender IS NOT NULL GROUP BY entity, gender
"""

USER_CORR_COLUMNS = ["rides_taken", "money_spent", "avg_rating_given", "cancellation_rate", "rides_per_month"]
DRIVER_CORR_COLUMNS = ["rating", "no_of_rides", "cancellation_rate", "money_earned", "time_driven"]


def _corr_rows(df: DataFrame, entity: str, cols: list[str]) -> DataFrame:
    a = F.col("age").cast("double")
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        both = a.isNotNull() & x.isNotNull()
        n = F.count_if(both)
        aa, xx = F.when(both, a), F.when(both, x)
        corr = F.when((n >= 2) & (F.stddev_pop(aa) > 0) & (F.stddev_pop(xx) > 0), F.corr(aa, xx))
        aggs.append(F.struct(F.lit(c).alias("column_name"), n.alias("pairs"), corr.alias("correlation")))
    wide = df.agg(F.array(*aggs).alias("_r"))
    return wide.select(F.lit(entity).alias("entity"), F.inline("_r"))


def age_correlations(users: DataFrame, drivers: DataFrame) -> DataFrame:
    """Pearson correlation of age with each numeric counter, on pairwise non-null rows."""
    return _corr_rows(users, "user", USER_CORR_COLUMNS).unionByName(
        _corr_rows(drivers, "driver", DRIVER_CORR_COLUMNS))


def _corr_sql(entity, table, c):
    both = f"age IS NOT NULL AND {c} IS NOT NULL"
    return (f"SELECT '{entity}' AS entity, '{c}' AS column_name, count(*) FILTER (WHERE {both}) AS pairs, "
            f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
            f"AND stddev_pop(age::DOUBLE) FILTER (WHERE {both}) > 0 "
            f"AND stddev_pop({c}::DOUBLE) FILTER (WHERE {both}) > 0 "
            f"THEN corr(age::DOUBLE, {c}::DOUBLE) FILTER (WHERE {both}) END AS correlation FROM {table}")


AGE_CORRELATIONS_SQL = ("WITH up AS (" + USER_PROFILES_SQL + "), dp AS (" + DRIVER_PROFILES_SQL + ")\n"
                        + "\nUNION ALL\n".join([_corr_sql("user", "up", c) for c in USER_CORR_COLUMNS]
                                               + [_corr_sql("driver", "dp", c) for c in DRIVER_CORR_COLUMNS]))


def category_shares(users: DataFrame, drivers: DataFrame) -> DataFrame:
    """Count and % (2 decimals, half away from zero) of each stored category value."""
    def melt(df, entity, attrs):
        arr = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attrs])
        return df.select(F.lit(entity).alias("entity"), F.inline(arr))

    long = melt(users, "user", ["gender"]).unionByName(
        melt(drivers, "driver", ["gender", "vehicle_type", "vehicle_powertrain"])).where(F.col("value").isNotNull())
    counts = long.groupBy("entity", "attribute", "value").agg(F.count(F.lit(1)).alias("people"))
    totals = counts.groupBy("entity", "attribute").agg(F.sum("people").alias("_total"))
    return counts.join(totals, ["entity", "attribute"]).select(
        "entity", "attribute", "value", "people",
        F.round(100.0 * F.col("people") / F.col("_total"), 2).alias("pct"))


CATEGORY_SHARES_SQL = ("WITH up AS (" + USER_PROFILES_SQL + "), dp AS (" + DRIVER_PROFILES_SQL + "),\n"
                       "l AS (SELECT 'user' AS entity, 'gender' AS attribute, gender AS value FROM up "
                       "UNION ALL SELECT 'driver', 'gender', gender FROM dp "
                       "UNION ALL SELECT 'driver', 'vehicle_type', vehicle_type FROM dp "
                       "UNION ALL SELECT 'driver', 'vehicle_powertrain', vehicle_powertrain FROM dp),\n"
                       "c AS (SELECT entity, attribute, value, count(*) AS people FROM l WHERE value IS NOT NULL "
                       "GROUP BY ALL)\n"
                       "SELECT entity, attribute, value, people, "
                       "round(100.0 * people / sum(people) OVER (PARTITION BY entity, attribute), 2) AS pct FROM c")


def powertrain_crosstab(drivers: DataFrame) -> DataFrame:
    """Vehicle type x powertrain driver counts, zero-filled, with row percentages."""
    rows = drivers.where(F.col("vehicle_type").isNotNull() & F.col("vehicle_powertrain").isNotNull())
    counts = rows.groupBy("vehicle_type", "vehicle_powertrain").agg(F.count(F.lit(1)).alias("n"))
    # The distinct powertrains form a small array attached to every vehicle type.
    pts = counts.agg(F.array_distinct(F.collect_list("vehicle_powertrain")).alias("_pts"))
    types = counts.groupBy("vehicle_type").agg(F.sum("n").alias("_row_total"))
    grid = (types.join(F.broadcast(pts), how="left", on=F.lit(True))
            .select("vehicle_type", "_row_total", F.explode("_pts").alias("vehicle_powertrain")))
    j = grid.join(counts, ["vehicle_type", "vehicle_powertrain"], "left")
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    return j.select("vehicle_type", "vehicle_powertrain", n.alias("drivers"),
                    (100.0 * n / F.col("_row_total")).alias("row_pct"))


POWERTRAIN_CROSSTAB_SQL = ("WITH dp AS (" + DRIVER_PROFILES_SQL + "),\n"
                           "r AS (SELECT * FROM dp WHERE vehicle_type IS NOT NULL AND vehicle_powertrain IS NOT NULL),\n"
                           "g AS (SELECT t.vehicle_type, p.vehicle_powertrain FROM (SELECT DISTINCT vehicle_type FROM r) t, "
                           "(SELECT DISTINCT vehicle_powertrain FROM r) p),\n"
                           "c AS (SELECT vehicle_type, vehicle_powertrain, count(*) AS n FROM r GROUP BY ALL)\n"
                           "SELECT g.vehicle_type, g.vehicle_powertrain, coalesce(c.n, 0) AS drivers, "
                           "100.0 * coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY g.vehicle_type) AS row_pct "
                           "FROM g LEFT JOIN c USING (vehicle_type, vehicle_powertrain)")


def powertrain_performance(drivers: DataFrame) -> DataFrame:
    """Mean and sample std of rating and earnings per powertrain, rounded to 2 decimals."""
    rows = drivers.where(F.col("vehicle_powertrain").isNotNull())
    r = F.col("rating").cast("double")
    m = F.col("money_earned").cast("double")
    return rows.groupBy("vehicle_powertrain").agg(
        F.count(F.lit(1)).alias("drivers"),
        F.round(F.avg(r), 2).alias("rating_mean"), F.round(F.stddev_samp(r), 2).alias("rating_std"),
        F.round(F.avg(m), 2).alias("earnings_mean"), F.round(F.stddev_samp(m), 2).alias("earnings_std"))


POWERTRAIN_PERFORMANCE_SQL = ("WITH dp AS (" + DRIVER_PROFILES_SQL + ")\n"
                              "SELECT vehicle_powertrain, count(*) AS drivers, round(avg(rating::DOUBLE), 2) AS rating_mean, "
                              "round(stddev_samp(rating::DOUBLE), 2) AS rating_std, "
                              "round(avg(money_earned::DOUBLE), 2) AS earnings_mean, "
                              "round(stddev_samp(money_earned::DOUBLE), 2) AS earnings_std "
                              "FROM dp WHERE vehicle_powertrain IS NOT NULL GROUP BY 1")


def dataset_summary(users_static: DataFrame, users_dynamic: DataFrame, drivers_static: DataFrame,
                    drivers_dynamic: DataFrame, events: DataFrame, specials: DataFrame) -> DataFrame:
    """One row: entity totals, mean counters, events, events per day, special event rows."""
    def d(c):
        return F.avg(F.col(c).cast("double"))

    parts = [
        users_static.agg(F.count(F.lit(1)).alias("users")),
        drivers_static.agg(F.count(F.lit(1)).alias("drivers")),
        users_dynamic.agg(d("rides_taken").alias("avg_user_rides"), d("money_spent").alias("avg_user_spent"),
                          d("avg_rating_given").alias("avg_user_rating_given"),
                          d("cancellation_rate").alias("avg_user_cancellation_rate")),
        drivers_dynamic.agg(d("rating").alias("avg_driver_rating"), d("no_of_rides").alias("avg_driver_rides"),
                            d("money_earned").alias("avg_driver_earned"), d("time_driven").alias("avg_driver_hours")),
        events.agg(F.count(F.lit(1)).alias("total_events"),
                   F.try_divide(F.count(F.lit(1)).cast("double"),
                                F.count_distinct(F.to_date("timestamp")).cast("double")).alias("events_per_day")),
        specials.agg(F.count(F.lit(1)).alias("special_events")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, how="left", on=F.lit(True))
    return out


DATASET_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM users_static) AS users, (SELECT count(*) FROM drivers_static) AS drivers,
       u.*, d.*, e.*, (SELECT count(*) FROM special_events) AS special_events
FROM (SELECT avg(rides_taken::DOUBLE) AS avg_user_rides, avg(money_spent::DOUBLE) AS avg_user_spent,
             avg(avg_rating_given::DOUBLE) AS avg_user_rating_given,
             avg(cancellation_rate::DOUBLE) AS avg_user_cancellation_rate FROM users_dynamic) u,
     (SELECT avg(rating::DOUBLE) AS avg_driver_rating, avg(no_of_rides::DOUBLE) AS avg_driver_rides,
             avg(money_earned::DOUBLE) AS avg_driver_earned, avg(time_driven::DOUBLE) AS avg_driver_hours
      FROM drivers_dynamic) d,
     (SELECT count(*) AS total_events, count(*)::DOUBLE / nullif(count(DISTINCT "timestamp"::DATE), 0)
             AS events_per_day FROM ride_events) e
"""
