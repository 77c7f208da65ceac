"""Runnable jobs: each takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns the lazy result DataFrame of one analytics operator.

The caller chooses the sink (``show``, ``write.parquet``, a dashboard).  Jobs
whose purpose includes writing (profiles, exports, streams) write under the
session's checkpoint folder and return the rows read back.  Jobs set the
session's time zone to UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.operators import (
    emissions, fraud, lifecycle, operations, outliers, profiles, rules, segments, specials, trips, venues,
)
from ridepulse.session import registry_path, use_utc, work_path
from ridepulse.sources import avro, sinks
from ridepulse.sources.kafka import parquet_stream, topic_file_source
from ridepulse.sources.schemas import RIDE_EVENT
from ridepulse.sources.tables import RideTables, table_path
from ridepulse.streaming import consumer, vectors, windows


def _t(spark: SparkSession, data_dir: str) -> RideTables:
    use_utc(spark)
    return RideTables(spark, data_dir)


# ---- lifecycle -------------------------------------------------------------

def ride_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.ride_status_counts(_t(spark, data_dir).ride_events)


def acceptance_rate(spark, data_dir):
    return lifecycle.acceptance_rate(_t(spark, data_dir).ride_events)


def cancellation_rate(spark, data_dir):
    return lifecycle.cancellation_rate(_t(spark, data_dir).ride_events)


def driver_response_time(spark, data_dir):
    return lifecycle.driver_response_time(_t(spark, data_dir).ride_events)


def ride_duration(spark, data_dir):
    return lifecycle.ride_duration(_t(spark, data_dir).ride_events)


def payment_delay(spark, data_dir):
    return lifecycle.payment_delay(_t(spark, data_dir).ride_events)


def pickup_wait_time(spark, data_dir):
    return lifecycle.pickup_wait_time(_t(spark, data_dir).ride_events)


def efficiency_summary(spark, data_dir):
    return lifecycle.efficiency_summary(_t(spark, data_dir).ride_events)


def satisfaction_score(spark, data_dir):
    return lifecycle.satisfaction_score(_t(spark, data_dir).ride_events)


def ride_kpis(spark, data_dir):
    return lifecycle.ride_kpis(_t(spark, data_dir).ride_events)


def ride_metrics(spark, data_dir):
    return lifecycle.ride_metrics(_t(spark, data_dir).ride_events)


def lifecycle_audit(spark, data_dir):
    return lifecycle.lifecycle_audit(_t(spark, data_dir).ride_events)


# ---- operations ------------------------------------------------------------

def hourly_requests_dense(spark, data_dir):
    return operations.hourly_requests_dense(_t(spark, data_dir).ride_events)


def hourly_request_stats(spark, data_dir):
    return operations.hourly_request_stats(_t(spark, data_dir).ride_events)


def counts_by_hour_of_day(spark, data_dir):
    return operations.counts_by_hour_of_day(_t(spark, data_dir).ride_events)


def requests_by_weekday(spark, data_dir):
    return operations.requests_by_weekday(_t(spark, data_dir).ride_events)


def peak_hours(spark, data_dir):
    return operations.peak_hours(_t(spark, data_dir).ride_events)


def busiest_days(spark, data_dir):
    return operations.busiest_days(_t(spark, data_dir).ride_events)


def rolling_efficiency(spark, data_dir):
    return operations.rolling_efficiency(_t(spark, data_dir).ride_events)


def driver_rating_tier(spark, data_dir):
    return operations.driver_rating_tier(_t(spark, data_dir).ride_events)


def driver_scorecard(spark, data_dir):
    return operations.driver_scorecard(_t(spark, data_dir).ride_events)


def driver_tier_summary(spark, data_dir):
    return operations.driver_tier_summary(_t(spark, data_dir).ride_events)


def driver_performance_tier(spark, data_dir):
    return operations.driver_performance_tier(_t(spark, data_dir).drivers_dynamic)


def driver_rollup(spark, data_dir):
    return operations.driver_rollup(_t(spark, data_dir).ride_events)


def weekly_tier_counts(spark, data_dir):
    return operations.weekly_tier_counts(_t(spark, data_dir).ride_events)


def weekly_tier_change(spark, data_dir):
    return operations.weekly_tier_change(_t(spark, data_dir).ride_events)


# ---- emissions -------------------------------------------------------------

def _em(spark, data_dir):
    t = _t(spark, data_dir)
    return emissions.ride_emissions(t.ride_events, t.drivers_static)


def ride_emissions(spark, data_dir):
    return _em(spark, data_dir)


def ride_emissions_by_class(spark, data_dir):
    t = _t(spark, data_dir)
    return emissions.ride_emissions_by_class(t.ride_events, t.drivers_static)


def emission_totals(spark, data_dir):
    return emissions.emission_totals(_em(spark, data_dir))


def peak_offpeak_emissions(spark, data_dir):
    return emissions.peak_offpeak_emissions(_em(spark, data_dir))


def hourly_emissions_per_ride(spark, data_dir):
    return emissions.hourly_emissions_per_ride(_em(spark, data_dir))


def emissions_by_hour_of_day(spark, data_dir):
    return emissions.emissions_by_hour_of_day(_em(spark, data_dir))


def emissions_by_weekday(spark, data_dir):
    return emissions.emissions_by_weekday(_em(spark, data_dir))


def avg_daily_emissions(spark, data_dir):
    return emissions.avg_daily_emissions(_em(spark, data_dir))


def traffic_delay_pivot(spark, data_dir):
    return emissions.traffic_delay_pivot(_em(spark, data_dir))


def emissions_by_traffic_level(spark, data_dir):
    return emissions.emissions_by_traffic_level(_em(spark, data_dir))


def emissions_by_vehicle_type(spark, data_dir):
    return emissions.emissions_by_vehicle_type(_em(spark, data_dir))


def delay_emissions_fit(spark, data_dir):
    return emissions.delay_emissions_fit(_em(spark, data_dir))


def emission_hotspots(spark, data_dir):
    return emissions.emission_hotspots(_em(spark, data_dir))


def emission_spike_rides(spark, data_dir):
    return emissions.emission_spike_rides(_em(spark, data_dir))


def emission_sessions(spark, data_dir):
    return emissions.emission_sessions(_em(spark, data_dir))


def emission_spike_sessions(spark, data_dir):
    return emissions.emission_spike_sessions(emissions.emission_sessions(_em(spark, data_dir)))


def emission_filter_domains(spark, data_dir):
    return emissions.emission_filter_domains(_em(spark, data_dir))


def export_emissions_csv(spark, data_dir, date_range=("All", "All"), powertrain="All",
                         traffic_level="All", area="All"):
    path = work_path(spark, "exports", "emissions_csv")
    return emissions.export_emissions_csv(_em(spark, data_dir), path, date_range=date_range,
                                          powertrain=powertrain, traffic_level=traffic_level, area=area)


# ---- whole rides -----------------------------------------------------------

def ride_facts(spark, data_dir):
    """Write the table of one row per ride and read it back."""
    return _write_and_read(trips.ride_facts(_t(spark, data_dir).ride_events), spark, "tables", "ride_facts")


def zone_flows(spark, data_dir):
    t = _t(spark, data_dir)
    return trips.zone_flows(t.ride_events, t.zones)


def special_event_impact(spark, data_dir):
    t = _t(spark, data_dir)
    return trips.special_event_impact(t.ride_events, t.special_events)


# ---- special events --------------------------------------------------------

def _flat_specials(spark, data_dir):
    return specials.flatten_specials(_t(spark, data_dir).special_events)


def _write_and_read(df: DataFrame, spark: SparkSession, *name: str) -> DataFrame:
    """Write a snapshot table as Parquet under the work folder and return it read back."""
    path = work_path(spark, *name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ingest_special_events(spark, data_dir):
    return _write_and_read(_flat_specials(spark, data_dir), spark, "tables", "special_events_flat")


def specials_active(spark, data_dir, as_of=None):
    return specials.specials_active(_flat_specials(spark, data_dir), as_of)


def specials_starting_soon(spark, data_dir, as_of=None):
    return specials.specials_starting_soon(_flat_specials(spark, data_dir), as_of)


def specials_ending_soon(spark, data_dir, as_of=None):
    return specials.specials_ending_soon(_flat_specials(spark, data_dir), as_of)


def specials_ride_volumes(spark, data_dir):
    return specials.specials_ride_volumes(_flat_specials(spark, data_dir))


def specials_attendees_by_zone(spark, data_dir):
    return specials.specials_attendees_by_zone(_flat_specials(spark, data_dir))


def specials_conversion(spark, data_dir):
    return specials.specials_conversion(_flat_specials(spark, data_dir))


def specials_by_type(spark, data_dir):
    return specials.specials_by_type(_flat_specials(spark, data_dir))


def specials_duration(spark, data_dir):
    return specials.specials_duration(_flat_specials(spark, data_dir))


def specials_timeline(spark, data_dir):
    return specials.specials_timeline(_flat_specials(spark, data_dir))


# ---- profiles and population statistics -------------------------------------

def _user_profiles(spark, data_dir):
    t = _t(spark, data_dir)
    return profiles.user_profiles(t.users_static, t.users_dynamic)


def _driver_profiles(spark, data_dir):
    t = _t(spark, data_dir)
    return profiles.driver_profiles(t.drivers_static, t.drivers_dynamic)


def user_profiles(spark, data_dir):
    return _write_and_read(_user_profiles(spark, data_dir), spark, "tables", "user_profiles")


def driver_profiles(spark, data_dir):
    return _write_and_read(_driver_profiles(spark, data_dir), spark, "tables", "driver_profiles")


def age_stats(spark, data_dir):
    return profiles.age_stats(_user_profiles(spark, data_dir), _driver_profiles(spark, data_dir))


def age_by_gender(spark, data_dir):
    return profiles.age_by_gender(_user_profiles(spark, data_dir), _driver_profiles(spark, data_dir))


def age_correlations(spark, data_dir):
    return profiles.age_correlations(_user_profiles(spark, data_dir), _driver_profiles(spark, data_dir))


def category_shares(spark, data_dir):
    return profiles.category_shares(_user_profiles(spark, data_dir), _driver_profiles(spark, data_dir))


def powertrain_crosstab(spark, data_dir):
    return profiles.powertrain_crosstab(_driver_profiles(spark, data_dir))


def powertrain_performance(spark, data_dir):
    return profiles.powertrain_performance(_driver_profiles(spark, data_dir))


def dataset_summary(spark, data_dir):
    t = _t(spark, data_dir)
    return profiles.dataset_summary(t.users_static, t.users_dynamic, t.drivers_static, t.drivers_dynamic,
                                    t.ride_events, t.special_events)


# ---- event-time windows and sessions ----------------------------------------

def window_requests(spark, data_dir):
    return windows.window_requests(_t(spark, data_dir).ride_events)


def window_completions(spark, data_dir):
    return windows.window_completions(_t(spark, data_dir).ride_events)


def window_cancellations(spark, data_dir):
    return windows.window_cancellations(_t(spark, data_dir).ride_events)


def window_avg_duration(spark, data_dir):
    return windows.window_avg_duration(_t(spark, data_dir).ride_events)


def window_avg_surge(spark, data_dir):
    return windows.window_avg_surge(_t(spark, data_dir).ride_events)


def window_revenue(spark, data_dir):
    return windows.window_revenue(_t(spark, data_dir).ride_events)


def window_ratings(spark, data_dir):
    return windows.window_ratings(_t(spark, data_dir).ride_events)


def hopping_avg_fare(spark, data_dir):
    return windows.hopping_avg_fare(_t(spark, data_dir).ride_events)


def ride_sessions(spark, data_dir):
    return windows.ride_sessions(_t(spark, data_dir).ride_events)


def user_sessions(spark, data_dir):
    return windows.user_sessions(_t(spark, data_dir).ride_events)


# ---- venues ----------------------------------------------------------------

def enrich_ride_events(spark, data_dir):
    """Enrich the ride events as a stream with a watermark, write the enriched table and read it."""
    paths = consumer.ConsumerPaths(work_path(spark, "streams", "enrich_ride_events"))
    events = parquet_stream(spark, table_path(data_dir, "ride_events"), RIDE_EVENT)
    consumer.start_enrichment(events, _t(spark, data_dir).special_events, paths).awaitTermination()
    return consumer.read_enriched(spark, paths)


def venue_direction(spark, data_dir):
    t = _t(spark, data_dir)
    return venues.venue_direction(t.ride_events, t.special_events)


def venue_proximity(spark, data_dir):
    t = _t(spark, data_dir)
    return venues.venue_proximity(t.ride_events, t.special_events)


# ---- business rules --------------------------------------------------------

def trip_geometry(spark, data_dir):
    return rules.trip_geometry(_t(spark, data_dir).ride_events)


def assign_zones(spark, data_dir):
    t = _t(spark, data_dir)
    return rules.assign_zones(t.ride_events, t.zones)


def fare_audit(spark, data_dir):
    return rules.fare_audit(_t(spark, data_dir).ride_events)


def expected_rating(spark, data_dir):
    t = _t(spark, data_dir)
    return rules.expected_rating(t.ride_events, t.drivers_dynamic)


def day_type(spark, data_dir):
    return rules.day_type(_t(spark, data_dir).ride_events)


def demand_index(spark, data_dir):
    t = _t(spark, data_dir)
    return rules.demand_index(t.ride_events, t.special_events, t.calendar_factors)


def demand_forecast(spark, data_dir):
    t = _t(spark, data_dir)
    return rules.demand_forecast(t.ride_events, t.special_events, t.calendar_factors)


def traffic_index(spark, data_dir):
    t = _t(spark, data_dir)
    return rules.traffic_index(t.ride_events, t.special_events, t.calendar_factors)


def surge_pricing(spark, data_dir):
    t = _t(spark, data_dir)
    return rules.surge_pricing(t.ride_events, t.special_events, t.drivers_static, t.calendar_factors)


def vehicle_class(spark, data_dir):
    return rules.vehicle_class(_t(spark, data_dir).drivers_static)


# ---- fraud -----------------------------------------------------------------

def fraud_circular_rides(spark, data_dir):
    return fraud.fraud_circular_rides(_t(spark, data_dir).ride_events)


def fraud_impossible_trips(spark, data_dir):
    return fraud.fraud_impossible_trips(_t(spark, data_dir).ride_events)


def fraud_fake_surge(spark, data_dir):
    return fraud.fraud_fake_surge(_t(spark, data_dir).ride_events)


def fraud_collusion(spark, data_dir):
    return fraud.fraud_collusion(_t(spark, data_dir).ride_events)


def fraud_rating_manipulation(spark, data_dir):
    return fraud.fraud_rating_manipulation(_t(spark, data_dir).ride_events)


def fraud_watchlist_report(spark, data_dir):
    return fraud.fraud_watchlist_report(_t(spark, data_dir).ride_events)


def fraud_detector_evaluation(spark, data_dir):
    t = _t(spark, data_dir)
    return fraud.fraud_detector_evaluation(t.ride_events, t.special_events)


# ---- topic ingestion, user vectors and the stream consumer ------------------

def ingest_ride_messages(spark, data_dir):
    """Backfill the ride topic into the flat rides table (restartable), then read it."""
    paths = consumer.ConsumerPaths(work_path(spark, "streams", "ingest_ride_messages"))
    messages = topic_file_source(spark, table_path(data_dir, "ride_messages"))
    consumer.start_rides_ingest(messages, paths).awaitTermination()
    return consumer.read_flat_rides(spark, paths)


def ingest_special_messages(spark, data_dir):
    """Backfill the special event topic into the flat venue event table (restartable), then read it."""
    paths = consumer.ConsumerPaths(work_path(spark, "streams", "ingest_special_messages"))
    messages = topic_file_source(spark, table_path(data_dir, "special_messages"))
    consumer.start_special_messages_ingest(messages, paths).awaitTermination()
    return consumer.read_flat_specials(spark, paths)


def late_event_audit(spark, data_dir):
    decoded = avro.decode_ride_messages(_t(spark, data_dir).ride_messages)
    return consumer.late_event_audit(decoded)


def user_vectors(spark, data_dir):
    """Append the user windows of all ride events to the user vectors table, as a stream, and read it."""
    paths = consumer.ConsumerPaths(work_path(spark, "streams", "user_vectors"))
    events = parquet_stream(spark, table_path(data_dir, "ride_events"), RIDE_EVENT)
    consumer.backfill_windows(consumer.start_user_vectors, events, _t(spark, data_dir).users_static, paths)
    return consumer.read_user_vectors(spark, paths)


def user_vectors_health(spark, data_dir):
    t = _t(spark, data_dir)
    return vectors.user_vectors_health(vectors.user_vectors(t.ride_events, t.users_static))


def latest_user_vectors(spark, data_dir):
    """Bring the lasting snapshot of each user's latest window up to date and read it.

    The snapshot and the stream's checkpoint stay with the dataset, so the next run only merges what is new.
    """
    paths = consumer.ConsumerPaths(_model_root(spark, data_dir, "latest_user_vectors", "ride_events", "users_static"))
    events = parquet_stream(spark, table_path(data_dir, "ride_events"), RIDE_EVENT)
    consumer.backfill_windows(consumer.start_latest_vectors, events, _t(spark, data_dir).users_static, paths)
    return sinks.read_snapshot(spark, paths.latest)


def ride_stream_consumer(spark, data_dir):
    """Run the whole consumer as a backfill and return the user vectors table that it wrote."""
    messages = topic_file_source(spark, table_path(data_dir, "ride_messages"))
    run = consumer.run_consumer(spark, messages, table_path(data_dir, "special_events"), _t(spark, data_dir).users_static,
                                work_path(spark, "streams", "ride_stream_consumer"))
    return consumer.read_user_vectors(spark, run["paths"])


def publish_ride_events(spark, data_dir):
    """Encode every schema-valid ride event as a (key, value) topic record."""
    enc = avro.encode_ride_events(_t(spark, data_dir).ride_events)
    return enc.where(F.col("encode_error").isNull()).select(F.encode("ride_id", "UTF-8").alias("key"), "value")


def export_rides_avro(spark, data_dir):
    """Write ride events as Avro container files and read them back."""
    path = work_path(spark, "exports", "rides_avro")
    sinks.write_ride_events_avro(_t(spark, data_dir).ride_events, path)
    back = sinks.read_ride_events_avro(spark, path)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RIDE_EVENT.fields])


# ---- customer segmentation -------------------------------------------------

def user_features(spark, data_dir):
    t = _t(spark, data_dir)
    return segments.user_features(t.ride_events, t.special_events)


def _matrix(spark, data_dir):
    t = _t(spark, data_dir)
    return segments.user_feature_matrix(t.ride_events, t.special_events, t.users_static)


def user_feature_matrix(spark, data_dir):
    return _matrix(spark, data_dir)


def user_ride_metrics(spark, data_dir):
    t = _t(spark, data_dir)
    return segments.user_ride_metrics(t.users_static, t.ride_events)


def rule_segments(spark, data_dir):
    t = _t(spark, data_dir)
    return segments.rule_segments(segments.user_ride_metrics(t.users_static, t.ride_events), t.users_static)


def _model_root(spark, data_dir, name, *tables):
    """The folder of what was fitted on the present state of these tables; changed tables give another one."""
    states = [sinks.path_state(spark, table_path(data_dir, t)) for t in tables]
    return registry_path(spark, name, "\n".join(states))


USER_TABLES = ("ride_events", "special_events", "users_static")


def _saved_matrix(spark, data_dir):
    """The per-user matrix, written once for each state of the dataset.

    Fitting reads it many times (moments, seeding, every Lloyd step, assignment), and all segmentation jobs share
    it, so the features are computed from the ride events once.
    """
    root = _model_root(spark, data_dir, "user_matrix", *USER_TABLES)
    if sinks.latest_version_folder(spark, root) is None:
        sinks.write_snapshot(_matrix(spark, data_dir), root)
    return sinks.read_snapshot(spark, root)


def _segmentation(spark, data_dir, k=4):
    """The user matrix with the scaler and clusters fitted on it; fitted and saved first if none are saved."""
    matrix = _saved_matrix(spark, data_dir)
    root = _model_root(spark, data_dir, f"segmentation-{k}", *USER_TABLES)
    saved = sinks.latest_version_folder(spark, root, marker="model/_SUCCESS")
    fitted = segments.load_segmentation(spark, saved) if saved else None
    if fitted is None:
        saved = sinks.write_version_folder(root)
        segments.save_segmentation(spark, segments.fit_segmentation(matrix, k=k), saved)
        fitted = segments.load_segmentation(spark, saved)
    return matrix, fitted


def _segments(spark, data_dir, k=4):
    matrix, fitted = _segmentation(spark, data_dir, k)
    return matrix, segments.assign_segments(matrix, fitted["scaler"], fitted["centroids"])


def kmeans_segments(spark, data_dir):
    return _segments(spark, data_dir)[1]


def cluster_centroids(spark, data_dir):
    m, seg = _segments(spark, data_dir)
    return segments.cluster_centroids(m, seg)


def segment_distribution(spark, data_dir):
    return segments.segment_distribution(_segments(spark, data_dir)[1], k=4)


def cluster_deviation(spark, data_dir):
    t = _t(spark, data_dir)
    seg = _segments(spark, data_dir)[1]
    return segments.cluster_deviation(seg, segments.user_ride_metrics(t.users_static, t.ride_events), t.ride_events)


def kmeans_select_k(spark, data_dir):
    return segments.kmeans_select_k(_saved_matrix(spark, data_dir))


def _trained_segmentation(spark, data_dir, k=4, refit=False):
    """The dataset's saved segmentation with its codes; fitted on all users first if none is saved, or if asked to.

    Unlike the models of single analyses, it stays as it is when the data changes.
    """
    root = registry_path(spark, f"trained-segmentation-{k}", data_dir)
    saved = None if refit else sinks.latest_version_folder(spark, root, marker="model/_SUCCESS")
    fitted = segments.load_segmentation(spark, saved) if saved else None
    if fitted is None:
        t, saved = _t(spark, data_dir), sinks.write_version_folder(root)
        codes = segments.fit_codes(t.ride_events, t.special_events, t.users_static)
        segments.save_segmentation(spark, {**_segmentation(spark, data_dir, k)[1], "codes": codes}, saved)
        fitted = segments.load_segmentation(spark, saved)
    return fitted


def train_segmentation_models(spark, data_dir, k=4, refit=False):
    """Score all users with the saved codes, scaler and clusters, which are fitted first if the dataset has none."""
    t, fitted = _t(spark, data_dir), _trained_segmentation(spark, data_dir, k, refit)
    return segments.score_users(t.ride_events, t.special_events, t.users_static, fitted).drop("features")


def segment_new_users(spark, data_dir):
    """Score the users of the ride topic with the saved segmentation, without fitting it anew."""
    t, fitted = _t(spark, data_dir), _trained_segmentation(spark, data_dir)
    rides = consumer.nest_rides(consumer.good_rows(avro.decode_ride_messages(t.ride_messages)))
    return segments.score_users(rides, t.special_events, t.users_static, fitted)


# ---- outliers --------------------------------------------------------------

def outlier_features(spark, data_dir):
    ev = _t(spark, data_dir).ride_events
    return outliers.outlier_features(ev, outliers.fit_traffic_codes(ev))


def _forest(spark, data_dir):
    """Outlier features and the forest for them; fitted and saved first if none is saved or its features differ."""
    events = _t(spark, data_dir).ride_events
    root = _model_root(spark, data_dir, "outlier_forest", "ride_events")
    saved = sinks.latest_version_folder(spark, root, marker="metadata/_SUCCESS")
    loaded = outliers.load_forest(spark, saved) if saved else None
    if loaded is None or loaded[0].features != outliers.OUTLIER_FEATURES:
        codes = outliers.fit_traffic_codes(events)
        features = outliers.outlier_features(events, codes).persist()
        saved = sinks.write_version_folder(root)
        outliers.save_forest(spark, outliers.fit_isolation_forest(features), codes, saved)
        features.unpersist()
        loaded = outliers.load_forest(spark, saved)
    model, codes = loaded
    return outliers.outlier_features(events, codes), model


def isolation_forest(spark, data_dir):
    """Score every completed ride with the dataset's forest."""
    return outliers.isolation_forest_scores(*_forest(spark, data_dir))


def outlier_model_roundtrip(spark, data_dir):
    """Score with the saved forest and codes; fit and save first when none is saved or it is stale."""
    return outliers.isolation_forest_scores(*_forest(spark, data_dir))


def outlier_explanations(spark, data_dir):
    features, model = _forest(spark, data_dir)
    return outliers.outlier_explanations(features, outliers.isolation_forest_scores(features, model), model)


def outlier_ride_table(spark, data_dir):
    scores = outliers.isolation_forest_scores(*_forest(spark, data_dir))
    return outliers.outlier_ride_table(scores, _t(spark, data_dir).ride_events)


def outliers_iqr(spark, data_dir):
    return outliers.outliers_iqr(_t(spark, data_dir).ride_events)


def outliers_zscore(spark, data_dir):
    return outliers.outliers_zscore(_t(spark, data_dir).ride_events)


def outliers_multi_metric(spark, data_dir):
    return outliers.outliers_multi_metric(_t(spark, data_dir).ride_events)


def user_outlier_rates(spark, data_dir):
    t = _t(spark, data_dir)
    return outliers.user_outlier_rates(segments.user_features(t.ride_events, t.special_events),
                                       outliers.outliers_multi_metric(t.ride_events))


def outlier_rate_summary(spark, data_dir):
    return outliers.outlier_rate_summary(outliers.outliers_multi_metric(_t(spark, data_dir).ride_events))


# ---- dashboards ------------------------------------------------------------

def operations_dashboard_refresh(spark, data_dir):
    """All operations figures from every ride file of the folder."""
    from ridepulse.plans import dashboards
    from ridepulse.sources.schemas import RIDE_EVENT
    from ridepulse.sources.tables import scan_glob

    use_utc(spark)
    rides = scan_glob(spark, f"{data_dir.rstrip('/')}/ride_events*.parquet", schema=RIDE_EVENT)
    return dashboards.operations_dashboard_refresh(rides)


def emissions_dashboard_refresh(spark, data_dir, date_range=("All", "All"), powertrain="All",
                                traffic_level="All", area="All"):
    """All carbon footprint figures for the chosen filters (all disabled by default)."""
    from ridepulse.plans import dashboards

    return dashboards.emissions_dashboard_refresh(_em(spark, data_dir), date_range=date_range,
                                                  powertrain=powertrain, traffic_level=traffic_level, area=area)
