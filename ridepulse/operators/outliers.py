"""Ride outliers: interquartile and z-score flags, and an isolation forest with explanations.

The forest is fitted without moving the data through one task: a seeded hash
picks a bounded pre-sample (a few times trees x 256 rows, whatever the table
size), each tree ranks that pre-sample by its own hash and keeps 256 rows, and
``applyInPandas`` grows the trees in parallel, one 256-row group each.  Only the
trees (at most 511 nodes each) come back to the driver; they are broadcast to
``mapInPandas`` tasks that score or explain Arrow batches.  The 1% threshold is
an approximate percentile of the scores (rank error 1e-5 of the row count).
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.functions import iforest
from ridepulse.functions.columns import COMPLETED, is_type
from ridepulse.functions.stats import attach_scalars, broadcast_if_small, exact_quantiles
from ridepulse.session import ship_package

OUTLIER_FEATURES = ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude", "traffic_code",
                    "distance_km", "estimated_duration_minutes", "actual_duration_minutes",
                    "estimated_delay_minutes", "driver_speed_kmh", "month", "day", "hour", "weekday"]
MISSING = -100.0
METRIC_COLUMNS = {"distance_km": "ride_details.distance_km",
                  "actual_duration_minutes": "ride_details.actual_duration_minutes",
                  "total_fare": "ride_details.total_fare"}


# ---------------------------------------------------------------- features

def fit_traffic_codes(events: DataFrame) -> DataFrame:
    """Traffic level codes in order of each level's earliest completed ride (ties by value)."""
    lv = F.col("traffic_conditions.traffic_level")
    first = (events.where(is_type(COMPLETED) & lv.isNotNull()).groupBy(lv.alias("value"))
             .agg(F.min("timestamp").alias("_first")))
    w = Window.orderBy("_first", "value")  # one row per traffic level: a small dictionary
    return first.select("value", (F.row_number().over(w) - 1).alias("code"))


def outlier_features(events: DataFrame, traffic_codes: DataFrame) -> DataFrame:
    """Fourteen numeric features per distinct completed event; missing values are -100."""
    c = events.where(is_type(COMPLETED)).dropDuplicates(["event_id"])
    codes = broadcast_if_small(traffic_codes.select(F.col("value").alias("_lvl"), F.col("code").alias("_code")))
    size = traffic_codes.agg(F.count(F.lit(1)).alias("_size"))
    j = c.withColumn("_lvl", F.col("traffic_conditions.traffic_level")).join(codes, "_lvl", "left")
    j = attach_scalars(j, size)
    code = F.when(F.col("_lvl").isNull(), F.lit(None)).otherwise(F.coalesce("_code", "_size"))
    ts = F.col("timestamp")
    raw = [F.col("pickup_location.latitude"), F.col("pickup_location.longitude"),
           F.col("dropoff_location.latitude"), F.col("dropoff_location.longitude"), code,
           F.col("ride_details.distance_km"), F.col("ride_details.estimated_duration_minutes"),
           F.col("ride_details.actual_duration_minutes"), F.col("traffic_conditions.estimated_delay_minutes"),
           F.col("driver_location.speed_kmh"), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.weekday(ts)]
    feats = F.array(*[F.coalesce(r.cast("double"), F.lit(MISSING)) for r in raw])
    return j.select("event_id", feats.alias("features"))


# ---------------------------------------------------------------- simple flags

def _metric(name: str):
    if name not in METRIC_COLUMNS:
        raise ValueError(f"column must be one of {sorted(METRIC_COLUMNS)}")
    return F.col(METRIC_COLUMNS[name]).cast("double")


def outliers_iqr(events: DataFrame, column: str = "total_fare", t: float = 1.5) -> DataFrame:
    """Values strictly outside q1 - t*IQR .. q3 + t*IQR (interpolated quartiles); null is false."""
    rows = events.select("event_id", _metric(column).alias("value"))
    q = exact_quantiles(rows, "value", [0.25, 0.75], ["_q1", "_q3"])
    j = attach_scalars(rows, q)
    iqr = F.col("_q3") - F.col("_q1")
    flag = (F.col("value") < F.col("_q1") - t * iqr) | (F.col("value") > F.col("_q3") + t * iqr)
    return j.select("event_id", "value", F.coalesce(flag, F.lit(False)).alias("is_outlier"))


def _iqr_sql(col: str, t: float = 1.5) -> str:
    return f"""
WITH r AS (SELECT event_id, {col}::DOUBLE AS value FROM ride_events),
q AS (SELECT quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM r)
SELECT event_id, value, coalesce(value < q1 - {t} * (q3 - q1) OR value > q3 + {t} * (q3 - q1), false) AS is_outlier
FROM r, q
"""


OUTLIERS_IQR_SQL = _iqr_sql("ride_details.total_fare")


def outliers_zscore(events: DataFrame, column: str = "total_fare", t: float = 1.5) -> DataFrame:
    """|x - mean| / sample std > t; false for null values or zero / undefined spread."""
    rows = events.select("event_id", _metric(column).alias("value"))
    m = rows.agg(F.avg("value").alias("_m"), F.stddev_samp("value").alias("_s"))
    j = attach_scalars(rows, m)
    z = F.abs(F.col("value") - F.col("_m")) / F.col("_s")
    flag = F.when(F.col("value").isNull() | F.col("_s").isNull() | (F.col("_s") == 0), F.lit(False)).otherwise(z > t)
    return j.select("event_id", "value", flag.alias("is_outlier"))


OUTLIERS_ZSCORE_SQL = """
WITH r AS (SELECT event_id, ride_details.total_fare::DOUBLE AS value FROM ride_events),
m AS (SELECT avg(value) AS mu, stddev_samp(value) AS s FROM r)
SELECT event_id, value, CASE WHEN value IS NULL OR s IS NULL OR s = 0 THEN false ELSE abs(value - mu) / s > 1.5 END
  AS is_outlier
FROM r, m
"""


def outliers_multi_metric(events: DataFrame, t: float = 1.5) -> DataFrame:
    """Interquartile flags for distance, duration and fare, and their OR."""
    rows = events.select("event_id", "user_id", *[_metric(c).alias(c) for c in METRIC_COLUMNS])
    qs = None
    for c in METRIC_COLUMNS:
        q = exact_quantiles(rows, c, [0.25, 0.75], [f"_{c}_q1", f"_{c}_q3"])
        qs = q if qs is None else qs.join(q, how="left", on=F.lit(True))
    j = attach_scalars(rows, qs)

    def flag(c):
        q1, q3 = F.col(f"_{c}_q1"), F.col(f"_{c}_q3")
        return F.coalesce((F.col(c) < q1 - t * (q3 - q1)) | (F.col(c) > q3 + t * (q3 - q1)), F.lit(False))

    out = j.select("event_id", "user_id", flag("distance_km").alias("distance_outlier"),
                   flag("actual_duration_minutes").alias("duration_outlier"), flag("total_fare").alias("fare_outlier"))
    return out.withColumn("any_outlier", F.col("distance_outlier") | F.col("duration_outlier") | F.col("fare_outlier"))


OUTLIERS_MULTI_METRIC_SQL = """
WITH r AS (SELECT event_id, user_id, ride_details.distance_km::DOUBLE AS d,
                  ride_details.actual_duration_minutes::DOUBLE AS t, ride_details.total_fare::DOUBLE AS f FROM ride_events),
q AS (SELECT quantile_cont(d, 0.25) AS d1, quantile_cont(d, 0.75) AS d3, quantile_cont(t, 0.25) AS t1,
             quantile_cont(t, 0.75) AS t3, quantile_cont(f, 0.25) AS f1, quantile_cont(f, 0.75) AS f3 FROM r),
g AS (SELECT event_id, user_id,
             coalesce(d < d1 - 1.5 * (d3 - d1) OR d > d3 + 1.5 * (d3 - d1), false) AS distance_outlier,
             coalesce(t < t1 - 1.5 * (t3 - t1) OR t > t3 + 1.5 * (t3 - t1), false) AS duration_outlier,
             coalesce(f < f1 - 1.5 * (f3 - f1) OR f > f3 + 1.5 * (f3 - f1), false) AS fare_outlier FROM r, q)
SELECT *, distance_outlier OR duration_outlier OR fare_outlier AS any_outlier FROM g
"""


def user_outlier_rates(features: DataFrame, flags: DataFrame) -> DataFrame:
    """Per user of the feature table: flagged rows and their % of the user's rows."""
    per = flags.groupBy("user_id").agg(F.count_if("any_outlier").alias("_n"), F.count(F.lit(1)).alias("_rows"))
    j = features.select("user_id", "ride_count").join(per, "user_id", "left")
    return j.select("user_id", "ride_count", F.coalesce("_n", F.lit(0)).cast("bigint").alias("outlier_rows"),
                    F.coalesce(100.0 * F.col("_n") / F.col("_rows"), F.lit(0.0)).alias("outlier_pct"))


def outlier_rate_summary(flags: DataFrame) -> DataFrame:
    """% of rows flagged per metric and overall, and the mean of the non-zero metric shares."""
    n = F.count(F.lit(1)).cast("double")

    def pct(c):
        return F.coalesce(100.0 * F.count_if(c) / F.when(n > 0, n), F.lit(0.0))

    a = flags.agg(pct("distance_outlier").alias("distance_pct"), pct("duration_outlier").alias("duration_pct"),
                  pct("fare_outlier").alias("fare_pct"), pct("any_outlier").alias("any_pct"))
    parts = [F.col(c) for c in ("distance_pct", "duration_pct", "fare_pct")]
    nz = sum((F.when(p > 0, 1).otherwise(0) for p in parts[1:]), F.when(parts[0] > 0, 1).otherwise(0))
    total = sum((F.when(p > 0, p).otherwise(0.0) for p in parts[1:]), F.when(parts[0] > 0, parts[0]).otherwise(0.0))
    return a.withColumn("mean_nonzero_pct", F.when(nz > 0, total / nz).otherwise(F.lit(0.0)))


OUTLIER_RATE_SUMMARY_SQL = ("WITH m AS (" + OUTLIERS_MULTI_METRIC_SQL + "),\n" + """
a AS (SELECT coalesce(100.0 * count(*) FILTER (WHERE distance_outlier) / nullif(count(*), 0), 0.0) AS distance_pct,
             coalesce(100.0 * count(*) FILTER (WHERE duration_outlier) / nullif(count(*), 0), 0.0) AS duration_pct,
             coalesce(100.0 * count(*) FILTER (WHERE fare_outlier) / nullif(count(*), 0), 0.0) AS fare_pct,
             coalesce(100.0 * count(*) FILTER (WHERE any_outlier) / nullif(count(*), 0), 0.0) AS any_pct FROM m)
SELECT *, coalesce((CASE WHEN distance_pct > 0 THEN distance_pct ELSE 0 END + CASE WHEN duration_pct > 0 THEN duration_pct ELSE 0 END
                    + CASE WHEN fare_pct > 0 THEN fare_pct ELSE 0 END)
                   / nullif((distance_pct > 0)::INT + (duration_pct > 0)::INT + (fare_pct > 0)::INT, 0), 0.0)
         AS mean_nonzero_pct
FROM a
""")


# ---------------------------------------------------------------- isolation forest

TREE_SCHEMA = T.StructType([T.StructField("tree", T.IntegerType())] + [
    T.StructField(n, T.DoubleType() if n in iforest.FLOAT_FIELDS else T.IntegerType()) for n in iforest.NODE_FIELDS])


def _grow_group(seed: int, max_depth: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values("event_id")
        X = np.array(pdf["features"].tolist(), dtype=float)
        t = iforest.grow_tree(X, np.random.default_rng([seed, tree_id]), max_depth)
        out = pd.DataFrame({k: t[k] for k in iforest.NODE_FIELDS})
        out.insert(0, "tree", tree_id)
        return out.astype({"tree": "int32", **{k: ("float64" if k in iforest.FLOAT_FIELDS else "int32")
                                               for k in iforest.NODE_FIELDS}})
    return grow


class IsolationForestModel:
    """A fitted forest: node arrays per tree, the sample size, the 1% offset and the feature list."""

    def __init__(self, trees: list[dict], sample_size: int, offset: float | None, features: list[str],
                 contamination: float = 0.01):
        self.trees, self.sample_size, self.offset = trees, sample_size, offset
        self.features, self.contamination = features, contamination

    @classmethod
    def from_rows(cls, rows: list, **kw) -> "IsolationForestModel":
        by_tree: dict[int, list] = {}
        for r in rows:
            by_tree.setdefault(int(r["tree"]), []).append(r)
        trees = []
        for tid in sorted(by_tree):
            nodes = sorted(by_tree[tid], key=lambda r: r["node"])
            trees.append({k: np.array([n[k] for n in nodes], dtype=float if k in iforest.FLOAT_FIELDS else np.int64)
                          for k in iforest.NODE_FIELDS})
        return cls(trees, **kw)

    def node_rows(self) -> list[tuple]:
        out = []
        for tid, t in enumerate(self.trees):
            for i in range(len(t["node"])):
                out.append((tid, *[float(t[k][i]) if k in iforest.FLOAT_FIELDS else int(t[k][i])
                                   for k in iforest.NODE_FIELDS]))
        return out

    def metadata(self) -> dict:
        return {"sample_size": self.sample_size, "offset": self.offset, "features": self.features,
                "contamination": self.contamination, "n_trees": len(self.trees)}


def fit_isolation_forest(features: DataFrame, n_trees: int = 100, sample_size: int = 256, seed: int = 42,
                         contamination: float = 0.01, oversample: int = 3) -> IsolationForestModel:
    """Fit the forest on a distributed, seeded subsample and set the contamination offset."""
    spark = features.sparkSession
    ship_package(spark)
    n = features.count()
    psi = max(1, min(sample_size, n))
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    # Each tree draws from the whole table: rows whose hash for the tree is low enough, of which the lowest are kept.
    draw = lambda tree: F.xxhash64(F.lit(seed), tree, F.col("event_id"))
    share = min(1.0, oversample * psi / max(n, 1))
    trees = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)),
                     lambda t: F.pmod(draw(t), F.lit(1_000_000_007)) < F.lit(share * 1_000_000_007))
    drawn = features.select("event_id", "features", F.explode(trees).alias("tree"))
    w = Window.partitionBy("tree").orderBy(F.pmod(draw(F.col("tree")), F.lit(1_000_000_007)), "event_id")
    samples = drawn.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= psi).drop("_r")
    nodes = samples.groupBy("tree").applyInPandas(_grow_group(seed, max_depth), TREE_SCHEMA)
    model = IsolationForestModel.from_rows(nodes.collect(), sample_size=psi, offset=None,
                                           features=OUTLIER_FEATURES, contamination=contamination)
    scored = score_samples(features, model)
    q = scored.agg(F.percentile_approx("score_samples", contamination, 100_000).alias("q")).first()["q"]
    model.offset = float(q) if q is not None else 0.0
    return model


SCORE_SCHEMA = T.StructType([T.StructField("event_id", T.StringType()),
                             T.StructField("mean_path", T.DoubleType()),
                             T.StructField("score_samples", T.DoubleType())])


def score_samples(features: DataFrame, model: IsolationForestModel) -> DataFrame:
    """Mean path length and -s (sklearn's score_samples) of every row, scored in Arrow batches."""
    ship_package(features.sparkSession)
    bc = features.sparkSession.sparkContext.broadcast((model.trees, model.sample_size))

    def score(batches):
        trees, psi = bc.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            X = np.array(pdf["features"].tolist(), dtype=float)
            mp = iforest.mean_path_length(trees, X)
            yield pd.DataFrame({"event_id": pdf["event_id"], "mean_path": mp,
                                "score_samples": -iforest.anomaly_score(mp, psi)})

    return features.select("event_id", "features").mapInPandas(score, SCORE_SCHEMA)


def isolation_forest_scores(features: DataFrame, model: IsolationForestModel) -> DataFrame:
    """outlier_score (negative means outlier), is_outlier and the three per-metric flags."""
    s = score_samples(features, model).withColumn("outlier_score", F.col("score_samples") - F.lit(model.offset))
    flag = F.col("outlier_score") < 0
    return s.select("event_id", "outlier_score", flag.alias("is_outlier"), flag.alias("distance_outlier"),
                    flag.alias("duration_outlier"), flag.alias("fare_outlier"))


def save_forest(spark: SparkSession, model: IsolationForestModel, traffic_codes: DataFrame, path: str) -> None:
    """Save trees (a node table), traffic codes and metadata under ``path``."""
    spark.createDataFrame(model.node_rows(), TREE_SCHEMA).write.mode("errorifexists").parquet(f"{path}/trees")
    traffic_codes.write.mode("errorifexists").parquet(f"{path}/traffic_codes")
    spark.createDataFrame([(json.dumps(model.metadata()),)], "doc string").write.mode("errorifexists").text(
        f"{path}/metadata")


def load_forest(spark: SparkSession, path: str) -> tuple[IsolationForestModel, DataFrame]:
    """The saved forest and its traffic codes."""
    meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
    rows = spark.read.schema(TREE_SCHEMA).parquet(f"{path}/trees").collect()
    codes = spark.read.parquet(f"{path}/traffic_codes")
    model = IsolationForestModel.from_rows(rows, sample_size=meta["sample_size"], offset=meta["offset"],
                                           features=meta["features"], contamination=meta["contamination"])
    return model, codes


def outlier_explanations(features: DataFrame, scores: DataFrame, model: IsolationForestModel,
                         top: int | None = None) -> DataFrame:
    """Per-feature Shapley contributions to the mean path length of every flagged ride.

    Negative values push a ride towards isolation (shorter paths).  Values plus
    base_value sum to the ride's mean path length.  ``rank`` orders features by
    absolute contribution within a ride; ``top`` keeps that many per ride.
    """
    ship_package(features.sparkSession)
    flagged = features.join(scores.where("is_outlier").select("event_id"), "event_id")
    bc = features.sparkSession.sparkContext.broadcast(model.trees)
    names = list(model.features)
    schema = T.StructType([T.StructField("event_id", T.StringType()), T.StructField("feature_index", T.IntegerType()),
                           T.StructField("feature_name", T.StringType()),
                           T.StructField("feature_value", T.DoubleType()),
                           T.StructField("shap_value", T.DoubleType()), T.StructField("base_value", T.DoubleType())])

    def explain(batches):
        trees = bc.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            X = np.array(pdf["features"].tolist(), dtype=float)
            phi, base = iforest.forest_shap(trees, X, len(names))
            ids = np.repeat(pdf["event_id"].to_numpy(), len(names))
            idx = np.tile(np.arange(len(names)), len(pdf))
            yield pd.DataFrame({"event_id": ids, "feature_index": idx.astype("int32"),
                                "feature_name": np.array(names)[idx], "feature_value": X.reshape(-1),
                                "shap_value": phi.reshape(-1), "base_value": base})

    out = flagged.select("event_id", "features").mapInPandas(explain, schema)
    w = Window.partitionBy("event_id").orderBy(F.abs("shap_value").desc(), "feature_index")
    out = out.withColumn("rank", F.row_number().over(w))
    return out.where(F.col("rank") <= top) if top else out


def outlier_ride_table(scores: DataFrame, events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most anomalous flagged rides (score ascending, then event_id) with their facts."""
    facts = events.where(is_type(COMPLETED)).dropDuplicates(["event_id"]).select(
        "event_id", "ride_id", "user_id", F.col("ride_details.distance_km").cast("double").alias("distance_km"),
        F.col("ride_details.actual_duration_minutes").alias("actual_duration_minutes"),
        F.col("ride_details.total_fare").cast("double").alias("total_fare"))
    j = scores.where("is_outlier").select("event_id", "outlier_score").join(facts, "event_id")
    return (j.orderBy(F.col("outlier_score").asc(), F.col("event_id").asc()).limit(n)
            .select("event_id", "ride_id", "user_id", "distance_km", "actual_duration_minutes", "total_fare",
                    "outlier_score"))
