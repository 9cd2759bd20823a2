"""Runnable jobs: each takes a Spark session and a data folder, returns a DataFrame.

A data folder holds the airline feed tables as Parquet (see
``flightlens.sources.tables``). Each job reads only the tables it needs and
returns a lazy DataFrame, except the segmentation jobs (which fit models),
companion groups (which iterate to convergence, checkpointing each round),
the CSV round trip and batch run jobs (which write outputs) and the
streaming jobs (which run their stream to completion before returning the
result table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.columns import past_months
from flightlens.operators import profiling as pf
from flightlens.operators import quality as qa
from flightlens.operators.relational import dedup_by_key, sample_rows
from flightlens.plans import batch, booking_store, demand, history, journeys, network, passengers, roundtrip, timetable
from flightlens.plans import deliveries as dl
from flightlens.plans import features as ft
from flightlens.plans import reports as rp
from flightlens.plans import segments as sgm
from flightlens.plans import warehouse as wh
from flightlens.plans.airline_tables import AirlineTables
from flightlens.settings import DEFAULTS
from flightlens.sources import schemas
from flightlens.sources.sinks import fresh_dir, stored
from flightlens.sources.tables import read_table, table_path
from flightlens.streaming import airline as st


def _tables(spark: SparkSession, data_dir: str) -> AirlineTables:
    return AirlineTables.from_folder(spark, data_dir)


# ------------------------------------------------------ dimensions and facts

def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: birth day fixed, gender defaulted; empty when a customer rule fails."""
    return _tables(spark, data_dir).dim_customer


def dim_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent-flyer member dimension: the three member columns as stored."""
    return _tables(spark, data_dir).dim_member


def dim_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station geography dimension: the thirteen station columns as stored."""
    return _tables(spark, data_dir).dim_geo


def dim_flight_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leg snapshot with its concatenated flight-leg identifier."""
    return _tables(spark, data_dir).dim_flight_leg


def fact_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booking version with leg and segment identifiers; empty when a booking rule fails."""
    return _tables(spark, data_dir).fact_booking


def fact_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticket coupon with the sixteen columns used downstream."""
    return _tables(spark, data_dir).fact_ticket


def fact_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check-in without the carrier and class columns."""
    return _tables(spark, data_dir).fact_checkin


# -------------------------------------------------------------------- masters

def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer with tier and enrolment date (null for non-members)."""
    return _tables(spark, data_dir).customer_master


def flight_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leg with origin and destination geography, distance, haul class and hour."""
    return _tables(spark, data_dir).flight_master


def segment_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each booked segment with its ticket, check-in and flags."""
    return _tables(spark, data_dir).segment_master


# ------------------------------------------------------------------- features

def customer_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier, days enrolled, age and gender of each customer at the as-of date."""
    return _tables(spark, data_dir).customer_profile_features


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination, first departure and booking lead time of each flown trip."""
    return _tables(spark, data_dir).trip_summary


def customer_travel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past-year and all-time travel features of each customer who flew."""
    return _tables(spark, data_dir).customer_travel_features


def pnr_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flown segments and distinct customers of each reservation."""
    return _tables(spark, data_dir).pnr_features


def station_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent delays, heavy delays and daily punctuality of each departure station."""
    return _tables(spark, data_dir).station_features


def customer_features_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer profile with its travel features (null if never flown)."""
    return _tables(spark, data_dir).customer_features_joined


def customer_features_treated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready customer features: indicators, imputed age, zero-filled travel."""
    return _tables(spark, data_dir).customer_features_treated


# -------------------------------------------------------------------- quality

def feed_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix and rule report of the customer and booking feeds."""
    t = _tables(spark, data_dir)
    cust = wh.customer_quality_report(t.traveler).select(F.lit("traveler").alias("table_name"), "*")
    book = wh.booking_quality_report(t.booking).select(F.lit("booking").alias("table_name"), "*")
    return cust.unionByName(book)


def ticket_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the six-column segment key identifies ticket rows uniquely."""
    return qa.check_key(_tables(spark, data_dir).ticket, wh.SEGMENT_KEY)


def duplicate_ticket_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment keys held by several ticket rows, which multiply segments and revenue."""
    return pf.duplicate_keys(_tables(spark, data_dir).ticket, wh.SEGMENT_KEY, "rev_amt")


def booking_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 20 percent sample of bookings (seed 99), by segment."""
    b = _tables(spark, data_dir).booking
    return sample_rows(b, 0.2, 99, keys=wh.segment_id()).select(*wh.BOOKING_COLUMNS)


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values in each booking column."""
    b = _tables(spark, data_dir).booking
    return pf.missing_rate(b, wh.BOOKING_COLUMNS)


def orphan_station_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station codes used by legs or bookings that have no geography row."""
    t = _tables(spark, data_dir)
    return rp.orphan_station_codes(t.flight_leg_snapshot, t.booking, t.ref_geo)


def leg_snapshot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs stored more than once and whether their delays disagree."""
    return rp.leg_snapshot_conflicts(_tables(spark, data_dir).dim_flight_leg)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per departure month, segments without ticket or check-in and tickets without booking."""
    t = _tables(spark, data_dir)
    return rp.feed_reconciliation(t.fact_booking, t.ticket, t.checkin)


# ------------------------------------------------------------------ profiling

def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact descriptive profile of every booking column."""
    return pf.profile_columns(_tables(spark, data_dir).booking, wh.BOOKING_COLUMNS, exact=True)


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every booking column with sketch-based distinct counts."""
    return pf.profile_columns(_tables(spark, data_dir).booking, wh.BOOKING_COLUMNS, exact=False)


INDICATORS = [*ft.GENDER_LEVELS, *ft.TIER_LEVELS]


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each value of the six indicator columns."""
    return pf.value_histogram(_tables(spark, data_dir).customer_features_treated, INDICATORS)


def checkin_source_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in channels ranked by use."""
    return pf.frequency_ranking(_tables(spark, data_dir).checkin, "ckin_source")


def binned_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-width histograms of past-year segments and revenue."""
    treated = _tables(spark, data_dir).customer_features_treated
    return pf.binned_histogram(treated, {"cmcnt_seg_tvl_p1y": 10, "cmsum_rev_tvl_p1y": 50})


def gender_indicator_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint counts of gender code and gender indicators."""
    treated = _tables(spark, data_dir).customer_features_treated
    return pf.joint_histogram(treated, ["cmstr_gender_cd", *ft.GENDER_LEVELS])


def tier_indicator_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint counts of tier and tier indicators, exposing uncovered tiers."""
    treated = _tables(spark, data_dir).customer_features_treated
    return pf.joint_histogram(treated, ["cmstr_tier_now", *ft.TIER_LEVELS])


# ------------------------------------------------------------------- reports

def recent_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer profiles enrolled less than three years before the as-of date."""
    return rp.recent_enrollments(_tables(spark, data_dir).customer_profile_features)


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age and mean years enrolled of each tier."""
    return rp.tier_summary(_tables(spark, data_dir).customer_profile_features)


def earliest_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member with the earliest valid enrolment date."""
    return rp.earliest_members(_tables(spark, data_dir).member_lvl)


def station_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and country of each departure station used by legs."""
    t = _tables(spark, data_dir)
    return rp.station_locations(t.flight_leg_snapshot, t.ref_geo)


def route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, haul class and leg count of every route in the leg snapshot."""
    t = _tables(spark, data_dir)
    return rp.route_distances(t.flight_leg_snapshot, t.ref_geo)


def tier_travel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and mean past-year travel of each tier."""
    return rp.tier_travel_summary(_tables(spark, data_dir).customer_features_treated)


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs, cancellations, mean delay, on-time share and haul of each route."""
    return rp.route_performance(_tables(spark, data_dir).flight_master)


def route_revenue_p1y(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flown segments, customers and revenue of each route in the past year."""
    return rp.route_revenue_p1y(_tables(spark, data_dir).segment_master)


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred customers with the highest past-year revenue."""
    return rp.top_customers_by_revenue(_tables(spark, data_dir).customer_travel_features)


def no_show_rate_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of departed, not cancelled segments that were not flown, per station."""
    return rp.no_show_rate_by_station(_tables(spark, data_dir).segment_master)


def checkin_channel_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flown segments per tier and check-in channel."""
    t = _tables(spark, data_dir)
    return rp.checkin_channel_by_tier(t.segment_master, t.member_lvl)


def monthly_station_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs and on-time share per departure station and month."""
    return rp.monthly_station_punctuality(_tables(spark, data_dir).flight_leg_snapshot)


def lead_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly histogram of booking lead time over flown trips."""
    return rp.lead_time_histogram(_tables(spark, data_dir).trip_summary)


def pnr_party_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations and flown segments by number of distinct customers."""
    return rp.pnr_party_size_distribution(_tables(spark, data_dir).pnr_features)


def lapsed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who flew before but not in the past year."""
    return rp.lapsed_customers(_tables(spark, data_dir).customer_travel_features)


def load_factor_by_route_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers over seats per route and month on operated legs."""
    return rp.load_factor_by_route_month(_tables(spark, data_dir).flight_leg_snapshot)


def delay_by_departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay and delayed share by scheduled departure hour."""
    return rp.delay_by_departure_hour(_tables(spark, data_dir).flight_master)


def approx_distinct_customers_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct customers booked out of each station."""
    return rp.approx_distinct_customers_by_station(_tables(spark, data_dir).booking)


def station_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay of each station."""
    return rp.station_delay_quantiles(_tables(spark, data_dir).flight_leg_snapshot)


def busiest_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty routes with the most booking rows."""
    return rp.busiest_routes_approx(_tables(spark, data_dir).booking)


def booking_version_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments by number of versions, with the share whose latest is cancelled."""
    return rp.booking_version_churn(_tables(spark, data_dir).fact_booking)


def connection_share_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-version segments arriving at each station to connect onward."""
    return rp.connection_share_by_station(_tables(spark, data_dir).segment_master)


def customer_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of past-year revenue from each decile of customers."""
    return rp.customer_revenue_share(_tables(spark, data_dir).customer_travel_features)


# ---------------------------------------------------------------- deliveries

def customer_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of accepted customer delivery files, after the birth-day fix."""
    rows = dl.load_customer_deliveries(_tables(spark, data_dir).feed_lines).rows
    return rows.select("file_name", "line_no", *dl.CUSTOMER_FIELDS)


def booking_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of accepted booking delivery files, with leg and segment ids."""
    rows = dl.load_booking_deliveries(_tables(spark, data_dir).feed_lines).rows
    return rows.select("file_name", "line_no", *wh.BOOKING_COLUMNS, "flight_leg_id", "psj_id")


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, malformed lines, re-sent lines and verdict of each delivered file."""
    return dl.feed_file_audit(_tables(spark, data_dir).feed_lines)


def customer_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered customers that are new or differ from the stored customer rows."""
    t = _tables(spark, data_dir)
    return dl.customer_delivery_diff(t.traveler, dl.load_customer_deliveries(t.feed_lines).rows)


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table after accepted deliveries replace or add customers."""
    t = _tables(spark, data_dir)
    return dl.customer_upsert(t.traveler, dl.load_customer_deliveries(t.feed_lines).rows)


def delivery_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and delivery day: files, rejected files, lines, malformed lines and rule violations."""
    return dl.delivery_quality_by_day(_tables(spark, data_dir).feed_lines)


def merge_booking_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every segment in the standing history, after the deliveries are appended; written as a table."""
    versions = booking_delivery_history(spark, data_dir)
    latest = dl.merge_booking_versions(versions.where("source = 'history'"), versions.where("source = 'delivery'"))
    return stored(latest, "booking-latest-versions")


# --------------------------------------------------------------- segmentation

def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unscaled four-number model input of each treated customer row."""
    return sgm.assemble_features(_tables(spark, data_dir).customer_features_treated)


def kmeans_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three k-means customer segments; every treated row labelled.

    The labelled table and the fitted centres are written side by side in a
    new folder under the shared working folder; the labelled table is read
    back from there.
    """
    seg = sgm.kmeans_customer_segments(_tables(spark, data_dir).customer_features_treated)
    out = fresh_dir(spark, "kmeans-segments")
    seg.centres.write.parquet(f"{out}/centres")
    seg.labelled.write.parquet(f"{out}/labelled")
    return spark.read.parquet(f"{out}/labelled")


def kmeans_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean features of each fitted k-means segment."""
    return sgm.kmeans_segment_profile(_tables(spark, data_dir).customer_features_treated)


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means cost for k from 2 to 8, to choose the number of segments."""
    return sgm.kmeans_k_sweep(_tables(spark, data_dir).customer_features_treated)


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each treated row projected onto the top two principal components."""
    return sgm.pca_project(_tables(spark, data_dir).customer_features_treated)


def pca_kmeans_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three k-means segments in the space of the top two components."""
    treated = _tables(spark, data_dir).customer_features_treated
    return sgm.pca_kmeans_customer_segments(treated).labelled


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each treated row labelled with the nearest of three fixed centres."""
    return sgm.assign_fixed_segments(_tables(spark, data_dir).customer_features_treated)


def segment_tier_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treated rows per tier and fixed-centre segment."""
    return sgm.segment_tier_crosstab(_tables(spark, data_dir).customer_features_treated)


# ------------------------------------------------------------------ streaming

def leg_delay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leg counts per station and day from the leg snapshots read as a stream."""
    return st.leg_delay_stream(spark, table_path(data_dir, "flight_leg_snapshot"))


def checkin_source_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins per departure date and channel from check-ins read as a stream."""
    return st.checkin_source_stream(spark, table_path(data_dir, "checkin"))


def booking_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest booking version per segment from delivered lines read as a stream."""
    latest, _dropped = st.booking_stream_latest(spark, table_path(data_dir, "feed_lines"))
    return latest


def feed_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival report per feed and day from delivered lines read as a stream."""
    return st.feed_arrival_monitor(spark, table_path(data_dir, "feed_lines"))


# -------------------------------------------------------------------- graphs

def companion_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped with everyone they share a reservation with, transitively."""
    return rp.companion_groups(_tables(spark, data_dir).booking)


# ------------------------------------------------------------------ batch run

def feed_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven feeds written as headerless CSV and read back with their schemas."""
    t = _tables(spark, data_dir)
    tables = {name: getattr(t, name) for name in schemas.FEEDS}
    return roundtrip.feed_csv_round_trip(spark, tables, schemas.FEEDS, fresh_dir(spark, "csv-round-trip"))


def run_app_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch run into a new output folder; returns the output manifest."""
    return batch.run_batch(spark, data_dir, fresh_dir(spark, "batch-runs"))


def rerun_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch run into this data folder's standing output folder.

    Outputs already written with the same code and inputs are reused; the
    rest (after an interruption, or after inputs or code changed) are built.
    """
    return batch.run_batch(spark, data_dir, batch.standing_dir(spark, data_dir))


# -------------------------------------------------------------- more reports

def cabin_mix_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-version segments per route and cabin with the cabin's share."""
    return rp.cabin_mix_by_route(_tables(spark, data_dir).fact_booking)


def enrollment_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enrolment year: profiles, past-year flyers and mean revenue."""
    return rp.enrollment_cohorts(_tables(spark, data_dir).customer_features_treated)


def monthly_route_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flown segments and revenue per route and departure month."""
    return rp.monthly_route_revenue(_tables(spark, data_dir).segment_master)


def flight_leg_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known status of each flight leg, so that its delay counts once; written as a table."""
    return stored(wh.flight_leg_latest(read_table(spark, data_dir, "leg_snapshot_log")), "flight-leg-latest")


def ticket_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ticket row per segment key, so that joining tickets does not multiply segments."""
    rest = [c for c in wh.TICKET_COLUMNS if c not in wh.SEGMENT_KEY]
    return dedup_by_key(_tables(spark, data_dir).fact_ticket, wh.SEGMENT_KEY).select(*wh.SEGMENT_KEY, *rest)


def booking_delivery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data folder's standing booking history, after every accepted delivered version is appended once."""
    return booking_store.apply_deliveries(spark, data_dir, _tables(spark, data_dir).fact_booking, booking_feed_load(spark, data_dir))


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered feed files checked against the sender's line counts."""
    return dl.delivery_completeness(read_table(spark, data_dir, "feed_manifest"), read_table(spark, data_dir, "feed_lines"))


# ------------------------------------------------------- history and journeys

def customer_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past-year travel of each customer at thirteen month ends, written as a table."""
    return stored(history.customer_feature_history(_tables(spark, data_dir).flown_segments), "feature-history")


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose fixed-centre segment differs from that of a year before."""
    t = _tables(spark, data_dir)
    return history.segment_migration(t.dim_customer, t.flown_segments)


def saved_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past-year flyers added, removed or changed between two saved month ends."""
    return history.saved_run_diff(_tables(spark, data_dir).flown_segments)


def next_year_flyer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated probability that each customer flies in the coming year."""
    scores, _quality = history.next_year_flyer_model(_tables(spark, data_dir).flown_segments)
    return scores


def delivery_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready customer features after the accepted deliveries are merged in.

    The merged customers and bookings and the refreshed features are written as
    tables. The stored feeds stay as they are, so a second run gives the same.
    """
    t = _tables(spark, data_dir)
    customers = stored(customer_upsert(spark, data_dir).drop("source"), "merged-customers")
    delivered = booking_feed_load(spark, data_dir).drop("file_name", "line_no")
    bookings = stored(t.fact_booking.unionByName(delivered), "merged-bookings")
    merged = t.replaced(traveler=customers, fact_booking=bookings)
    return stored(merged.customer_features_treated, "refreshed-features")


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments on hand 90 to 0 days before departure, per route and month."""
    return journeys.booking_pace(_tables(spark, data_dir).fact_booking)


def origin_destination_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys per pair of true end points, connecting segments joined."""
    return journeys.origin_destination_demand(_tables(spark, data_dir).fact_booking)


def station_connection_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of connection times at each station."""
    t = _tables(spark, data_dir)
    return journeys.station_connection_times(t.fact_booking, t.fact_checkin, flight_leg_latest(spark, data_dir))


def feed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines that cannot be used, with the reason, from lines read as a stream."""
    quarantined, _counts = st.feed_line_quarantine(spark, table_path(data_dir, "feed_lines"))
    return quarantined


# ------------------------------------------------- passengers and the network

def impossible_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked segments of one customer whose times overlap."""
    return passengers.impossible_itineraries(_tables(spark, data_dir).fact_booking, flight_leg_latest(spark, data_dir))


def cabin_at_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each check-in beside the booking as it stood at that moment."""
    t = _tables(spark, data_dir)
    return passengers.cabin_at_checkin(t.checkin, t.fact_booking)


def revenue_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket revenue by month, country, city and station with subtotals."""
    t = _tables(spark, data_dir)
    return network.revenue_by_geography(t.ticket, t.ref_geo)


def customers_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per station in each month of the past year and in all of it, from saved daily summaries."""
    saved = stored(passengers.daily_customer_sketches(_tables(spark, data_dir).booking), "daily-customers")
    return passengers.customers_in_ranges(saved, past_months(DEFAULTS.as_of, 12))


def time_to_next_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon customers of each tier travel again."""
    t = _tables(spark, data_dir)
    return passengers.time_to_next_trip(t.trip_summary, t.member_lvl)


def station_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations by their weight in the network of journeys."""
    return network.station_importance(origin_destination_demand(spark, data_dir))


def earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest arrival between all stations on each day of the reporting month, connections included."""
    month = past_months(DEFAULTS.as_of, 1)[0]
    return timetable.earliest_arrival(timetable.departures(read_table(spark, data_dir, "leg_snapshot_log"), *month))


def unconstrained_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers who would have flown per route and month, had full flights had more seats."""
    return demand.unconstrained_demand(_tables(spark, data_dir).flight_leg_snapshot)


def delivery_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bursts in which each delivered file's lines arrived, from lines read as a stream."""
    return st.delivery_bursts(spark, table_path(data_dir, "feed_lines"))
