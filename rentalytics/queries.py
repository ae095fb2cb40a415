"""Named queries: each takes ``(spark, root)``, reads the tables under ``root``
and returns the result DataFrame of one report with the default run
configuration (``ReportConfig()``).

These are the entry points a scheduler or notebook calls; the plans they wrap
take tables and a configuration and can be reused with other parameters.
"""

from __future__ import annotations

import hashlib
import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rentalytics.config import ReportConfig
from rentalytics.jobs import booking_relation as _booking_relation
from rentalytics.jobs import booking_states as _booking_states
from rentalytics.jobs import landing as _landing
from rentalytics.jobs import monthly_run as _monthly_run
from rentalytics.jobs import quarantine as _quarantine
from rentalytics.jobs import revisions as _revisions
from rentalytics.jobs import storage as _storage
from rentalytics.jobs import weekly_run as _weekly_run
from rentalytics.jobs import weekly_trend as _weekly_trend
from rentalytics.plans import analytics as _analytics
from rentalytics.plans import approximate as _approximate
from rentalytics.plans import bookings as _bookings
from rentalytics.plans import dealers as _dealers
from rentalytics.plans import demand as _demand
from rentalytics.plans import fleet as _fleet
from rentalytics.plans import history as _history
from rentalytics.plans import issues as _issues
from rentalytics.plans import monthly as _monthly
from rentalytics.plans import payments as _payments
from rentalytics.plans import quality as _quality
from rentalytics.plans import reassignment as _reassignment
from rentalytics.plans import sites as _sites
from rentalytics.plans import weekly as _weekly
from rentalytics.sources.tables import Tables
from rentalytics.streaming import jobs as _streaming
from rentalytics.streaming import sources as _stream_sources

DEFAULT = ReportConfig()
REGIONAL = DEFAULT.with_profile("regional")


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# Booking relation and its parts.
def plan_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return _bookings.plan_vehicles(_t(spark, root))


def first_booked(spark: SparkSession, root: str) -> DataFrame:
    return _bookings.first_booked(_t(spark, root), DEFAULT)


def booking_facts(spark: SparkSession, root: str) -> DataFrame:
    return _bookings.booking_facts_report(_t(spark, root), DEFAULT)


# Weekly statistics sections.
def rental_duration_buckets(spark: SparkSession, root: str) -> DataFrame:
    return _weekly.rental_duration_buckets(_t(spark, root), DEFAULT)


def rental_duration_buckets_regional(spark: SparkSession, root: str) -> DataFrame:
    return _weekly.rental_duration_buckets(_t(spark, root), REGIONAL)


def bookings_by_model(spark: SparkSession, root: str) -> DataFrame:
    return _weekly.bookings_by_model(_t(spark, root), DEFAULT)


def bookings_by_model_distinct(spark: SparkSession, root: str) -> DataFrame:
    return _weekly.bookings_by_model(_t(spark, root), DEFAULT, count_mode="distinct")


def bookings_by_model_regional(spark: SparkSession, root: str) -> DataFrame:
    return _weekly.bookings_by_model(_t(spark, root), REGIONAL)


def bookings_by_regist_type(spark: SparkSession, root: str) -> DataFrame:
    return _weekly.bookings_by_regist_type(_t(spark, root), DEFAULT)


def bookings_by_regist_type_regional(spark: SparkSession, root: str) -> DataFrame:
    return _weekly.bookings_by_regist_type(_t(spark, root), REGIONAL)


def weekly_reserved_days(spark: SparkSession, root: str) -> DataFrame:
    return _weekly.weekly_reserved_days(_t(spark, root), DEFAULT)


# Fleet.
def fleet_relation(spark: SparkSession, root: str) -> DataFrame:
    return _fleet.fleet_relation(_t(spark, root), DEFAULT)


def fleet_by_country_model(spark: SparkSession, root: str) -> DataFrame:
    return _fleet.fleet_by_country_model(_t(spark, root), DEFAULT)


def fleet_by_dealer(spark: SparkSession, root: str) -> DataFrame:
    return _fleet.fleet_by_dealer(_t(spark, root), DEFAULT)


def vehicles_without_plan(spark: SparkSession, root: str) -> DataFrame:
    return _fleet.vehicles_without_plan(_t(spark, root), DEFAULT)


def location_name_inventory(spark: SparkSession, root: str) -> DataFrame:
    return _fleet.location_name_inventory(_t(spark, root), DEFAULT)


# Payments.
def payment_labels(spark: SparkSession, root: str) -> DataFrame:
    return _payments.payment_labels(_t(spark, root))


def payment_channel_detail(spark: SparkSession, root: str) -> DataFrame:
    return _payments.payment_channel_detail(_t(spark, root), DEFAULT)


def payment_channel_counts(spark: SparkSession, root: str) -> DataFrame:
    return _payments.payment_channel_counts(_t(spark, root), DEFAULT)


# Issue-tracker report and its summaries.
def issue_status_report(spark: SparkSession, root: str) -> DataFrame:
    return _issues.issue_status_report(_t(spark, root).issues, DEFAULT)


def issue_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return _issues.issue_column_profile(_t(spark, root).issues, DEFAULT)


def unmapped_issue_values(spark: SparkSession, root: str) -> DataFrame:
    return _issues.unmapped_issue_values(_t(spark, root).issues, DEFAULT)


def issue_backlog_by_region(spark: SparkSession, root: str) -> DataFrame:
    return _issues.issue_backlog_by_region(_t(spark, root).issues, DEFAULT)


def issue_resolution_days(spark: SparkSession, root: str) -> DataFrame:
    return _issues.issue_resolution_days(_t(spark, root).issues, DEFAULT)


def issue_weekly_flow(spark: SparkSession, root: str) -> DataFrame:
    return _issues.issue_weekly_flow(_t(spark, root).issues, DEFAULT)


def issue_type_mix_by_region(spark: SparkSession, root: str) -> DataFrame:
    return _issues.issue_type_mix_by_region(_t(spark, root).issues, DEFAULT)


def issue_export_validation(spark: SparkSession, root: str) -> DataFrame:
    return _issues.issue_export_validation(_t(spark, root).issues, DEFAULT)


# Monthly fleet and utilisation.
def monthly_fleet_size(spark: SparkSession, root: str) -> DataFrame:
    return _monthly.monthly_fleet_size(_t(spark, root), DEFAULT)


def monthly_fleet_size_with_plan(spark: SparkSession, root: str) -> DataFrame:
    return _monthly.monthly_fleet_size_with_plan(_t(spark, root), DEFAULT)


def monthly_available_minutes(spark: SparkSession, root: str) -> DataFrame:
    return _monthly.monthly_available_minutes(_t(spark, root), DEFAULT)


def monthly_reserved_minutes(spark: SparkSession, root: str) -> DataFrame:
    return _monthly.monthly_reserved_minutes(_t(spark, root), DEFAULT)


def monthly_fleet_utilisation(spark: SparkSession, root: str) -> DataFrame:
    return _monthly.monthly_fleet_utilisation(_t(spark, root), DEFAULT)


def monthly_utilisation_by_country(spark: SparkSession, root: str) -> DataFrame:
    return _monthly.monthly_utilisation_by_country(_t(spark, root), DEFAULT)


def monthly_reserved_minutes_by_dealer(spark: SparkSession, root: str) -> DataFrame:
    return _monthly.monthly_reserved_minutes_by_dealer(_t(spark, root), DEFAULT)


def daily_active_rentals(spark: SparkSession, root: str) -> DataFrame:
    return _monthly.daily_active_rentals(_t(spark, root), DEFAULT)


def fleet_growth_by_month(spark: SparkSession, root: str) -> DataFrame:
    return _monthly.fleet_growth_by_month(_t(spark, root), DEFAULT)


# Booking revision history.
def reservation_status_path(spark: SparkSession, root: str) -> DataFrame:
    return _history.reservation_status_path(_t(spark, root).reservations)


def reservation_durations(spark: SparkSession, root: str) -> DataFrame:
    return _history.reservation_durations(_t(spark, root).reservations)


def late_synced_revisions(spark: SparkSession, root: str) -> DataFrame:
    return _history.late_synced_revisions(_t(spark, root).reservations)


# Reports on the booking and fleet relations.
def weekly_bookings_trend(spark: SparkSession, root: str) -> DataFrame:
    return _analytics.weekly_bookings_trend(_t(spark, root), DEFAULT)


def bookings_week_over_week(spark: SparkSession, root: str) -> DataFrame:
    return _analytics.bookings_week_over_week(_t(spark, root), DEFAULT)


def dealer_weekly_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return _analytics.dealer_weekly_scorecard(_t(spark, root), DEFAULT)


def weekly_reserved_days_by_dealer(spark: SparkSession, root: str) -> DataFrame:
    return _analytics.weekly_reserved_days_by_dealer(_t(spark, root), DEFAULT)


def station_booking_top10(spark: SparkSession, root: str) -> DataFrame:
    return _analytics.station_booking_top10(_t(spark, root), DEFAULT)


def regist_type_by_country(spark: SparkSession, root: str) -> DataFrame:
    return _analytics.regist_type_by_country(_t(spark, root), DEFAULT)


def cancellation_rate_by_model(spark: SparkSession, root: str) -> DataFrame:
    return _analytics.cancellation_rate_by_model(_t(spark, root), DEFAULT)


def booking_lead_time_buckets(spark: SparkSession, root: str) -> DataFrame:
    return _analytics.booking_lead_time_buckets(_t(spark, root), DEFAULT)


def model_fleet_vs_bookings(spark: SparkSession, root: str) -> DataFrame:
    return _analytics.model_fleet_vs_bookings(_t(spark, root), DEFAULT)


def one_way_rental_share(spark: SparkSession, root: str) -> DataFrame:
    return _analytics.one_way_rental_share(_t(spark, root), DEFAULT)


def payment_channel_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    return _analytics.payment_channel_share_by_country(_t(spark, root), DEFAULT)


def double_booked_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return _analytics.double_booked_vehicles(_t(spark, root), DEFAULT)


# Data-quality audits.
def reservation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _quality.reservation_quarantine(t.reservations, t.business)


def orphan_reference_audit(spark: SparkSession, root: str) -> DataFrame:
    return _quality.orphan_reference_audit(_t(spark, root))


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return _quality.exact_duplicate_rows(_t(spark, root))


def status_value_inventory(spark: SparkSession, root: str) -> DataFrame:
    return _quality.status_value_inventory(_t(spark, root))


def latest_model_variants(spark: SparkSession, root: str) -> DataFrame:
    return _quality.latest_model_variants(_t(spark, root))


def standard_model_resolution(spark: SparkSession, root: str) -> DataFrame:
    return _quality.standard_model_resolution(_t(spark, root))


def join_stage_audit(spark: SparkSession, root: str) -> DataFrame:
    return _quality.join_stage_audit(_t(spark, root), DEFAULT)


def reservation_state_history(spark: SparkSession, root: str) -> DataFrame:
    return _history.reservation_state_history(_t(spark, root).reservations)


def reservation_current_state(spark: SparkSession, root: str) -> DataFrame:
    return _history.current_state(_t(spark, root).reservations)


# Runs that land and publish (written under the session's output root).
def _run_folder(spark: SparkSession, name: str, root: str) -> str:
    """A folder per run name and source root, so runs over different sources never mix."""
    tag = hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12]
    return os.path.join(_storage.output_root(spark), f"{name}-{tag}")


def weekly_statistics_run(spark: SparkSession, root: str) -> DataFrame:
    return _weekly_run.weekly_statistics_run(spark, _t(spark, root), _run_folder(spark, "weekly", root), DEFAULT)


def regional_weekly_statistics_run(spark: SparkSession, root: str) -> DataFrame:
    return _weekly_run.weekly_statistics_run(spark, _t(spark, root), _run_folder(spark, "weekly-regional", root),
                                             REGIONAL)


def monthly_fleet_summary(spark: SparkSession, root: str) -> DataFrame:
    return _monthly_run.monthly_fleet_summary_run(spark, _t(spark, root), _run_folder(spark, "monthly", root), DEFAULT)


def reservations_snapshot_landing(spark: SparkSession, root: str) -> DataFrame:
    return _landing.reservations_snapshot_landing(
        spark, _t(spark, root).reservations, _run_folder(spark, "extracts", root), DEFAULT.report_date)


def reservation_quarantine_run(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _quarantine.quarantine_run(spark, t.reservations, t.business, _run_folder(spark, "quarantine", root))


def _merged_states(spark: SparkSession, root: str, name: str) -> _booking_states.BookingStates:
    """The stored states of ``root``'s bookings, with all its revisions merged; those merged before change nothing."""
    states = _booking_states.BookingStates(spark, _run_folder(spark, name, root))
    states.merge(_t(spark, root).reservations)
    return states


def reservation_current_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    return _merged_states(spark, root, "bookings-state").current_state()


def reservation_state_history_merge(spark: SparkSession, root: str) -> DataFrame:
    return _merged_states(spark, root, "bookings-history").state_history()


# Streaming jobs: each reads its table under ``root`` as a file stream, runs
# until the available files are processed, and returns the maintained table.
def streaming_reservation_ingest(spark: SparkSession, root: str) -> DataFrame:
    folder = _run_folder(spark, "stream-ingest", root)
    _streaming.start_revision_ingest(_stream_sources.table_stream(spark, root, "reservations"), folder).awaitTermination()
    return _revisions.RevisionStore(spark, folder).revisions()


def _first_booked_stream(spark: SparkSession, root: str, name: str) -> str:
    folder = _run_folder(spark, name, root)
    stream = _stream_sources.table_stream(spark, root, "reservations")
    _streaming.start_first_booked(stream, folder, DEFAULT).awaitTermination()
    return folder


def streaming_first_booked(spark: SparkSession, root: str) -> DataFrame:
    return _streaming.first_booked_table(spark, _first_booked_stream(spark, root, "stream-first-booked"))


def streaming_weekly_first_bookings(spark: SparkSession, root: str) -> DataFrame:
    return _streaming.weekly_first_bookings_table(spark, _first_booked_stream(spark, root, "stream-weekly-first"))


def streaming_payment_channel_latest(spark: SparkSession, root: str) -> DataFrame:
    folder = _run_folder(spark, "stream-payment", root)
    stream = _stream_sources.table_stream(spark, root, "payment")
    _streaming.start_payment_channel_latest(stream, folder).awaitTermination()
    return _streaming.payment_channel_latest_table(spark, folder)


def streaming_reservation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    folder = _run_folder(spark, "stream-quarantine", root)
    stream = _stream_sources.table_stream(spark, root, "reservations")
    _streaming.start_reservation_quarantine(stream, _t(spark, root).business, folder).awaitTermination()
    return _streaming.quarantine_table(spark, folder).select("id", "reservation_id", "rule")


def streaming_unpaid_bookings(spark: SparkSession, root: str) -> DataFrame:
    folder = _run_folder(spark, "stream-unpaid", root)
    streams = [_stream_sources.table_stream(spark, root, table) for table in ("reservations", "payment")]
    _streaming.start_unpaid_bookings(*streams, folder).awaitTermination()
    return _streaming.unpaid_bookings_table(spark, folder)


# Approximate dashboards.
def approx_distinct_vehicles_by_country(spark: SparkSession, root: str) -> DataFrame:
    return _approximate.approx_distinct_vehicles_by_country(_t(spark, root), DEFAULT)


def approx_distinct_bookings_by_week(spark: SparkSession, root: str) -> DataFrame:
    return _approximate.approx_distinct_bookings_by_week(_t(spark, root), DEFAULT)


def approx_rental_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return _approximate.approx_rental_duration_quantiles(_t(spark, root), DEFAULT)


def approx_top_rented_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return _approximate.approx_top_rented_vehicles(_t(spark, root), DEFAULT)


def bookings_by_country(spark: SparkSession, root: str) -> DataFrame:
    return _analytics.bookings_by_country(_t(spark, root), DEFAULT)


def monthly_reserved_minutes_by_model(spark: SparkSession, root: str) -> DataFrame:
    return _analytics.monthly_reserved_minutes_by_model(_t(spark, root), DEFAULT)


def monthly_utilisation_by_model(spark: SparkSession, root: str) -> DataFrame:
    return _analytics.monthly_utilisation_by_model(_t(spark, root), DEFAULT)


def regional_monthly_fleet_summary(spark: SparkSession, root: str) -> DataFrame:
    return _monthly_run.monthly_fleet_by_profile_run(
        spark, _t(spark, root), _run_folder(spark, "monthly-by-profile", root), DEFAULT, REGIONAL)


def vehicle_idle_periods(spark: SparkSession, root: str) -> DataFrame:
    return _monthly.vehicle_idle_periods(_t(spark, root), DEFAULT)


#: The reported week's run and the three before it.
LAST_RUNS = [DEFAULT.report_date - timedelta(weeks=n) for n in range(4)]


def weekly_statistics_trend(spark: SparkSession, root: str) -> DataFrame:
    """The last four weekly runs, in the folder that :func:`weekly_statistics_run` publishes to."""
    return _weekly_trend.weekly_statistics_trend(
        spark, _t(spark, root), _run_folder(spark, "weekly", root), DEFAULT, LAST_RUNS)


def booking_relation_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The stored booking relation brought up to date by the last four weekly runs."""
    return _booking_relation.refresh_booking_relation(
        spark, _t(spark, root), _run_folder(spark, "booking-relation", root), DEFAULT, LAST_RUNS)


def payments_by_booking_state(spark: SparkSession, root: str) -> DataFrame:
    return _payments.payments_by_booking_state(_t(spark, root))


def peak_vehicles_out(spark: SparkSession, root: str) -> DataFrame:
    return _demand.peak_vehicles_out(_t(spark, root))


def double_booking_reassignment(spark: SparkSession, root: str) -> DataFrame:
    return _reassignment.double_booking_reassignment(_t(spark, root))


def fleet_rollup(spark: SparkSession, root: str) -> DataFrame:
    return _fleet.fleet_rollup(_t(spark, root), DEFAULT)


def site_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return _sites.site_name_variants(_t(spark, root))


def issue_survival_by_region(spark: SparkSession, root: str) -> DataFrame:
    return _issues.issue_survival_by_region(_t(spark, root).issues, DEFAULT)


def weekly_bookings_restatement(spark: SparkSession, root: str) -> DataFrame:
    return _analytics.weekly_bookings_restatement(_t(spark, root), DEFAULT)


def dealer_bookings_forecast(spark: SparkSession, root: str) -> DataFrame:
    return _dealers.dealer_bookings_forecast(_t(spark, root), DEFAULT)


def dealer_payment_statement(spark: SparkSession, root: str) -> DataFrame:
    return _dealers.dealer_payment_statement(_t(spark, root))
