"""DuckDB SQL stating what the weekly, fleet and payment reports return.

Tests run these statements over the same Parquet tables (registered as views
under their table names) and compare them with the Spark plans.  Placeholders
in braces are filled from a :class:`ReportConfig` by :func:`render`.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from rentalytics.config import ReportConfig
from rentalytics.functions.periods import previous_month, previous_week, week_before


def params(cfg: ReportConfig) -> dict:
    week = previous_week(cfg.as_of)
    month = previous_month(cfg.as_of)

    def ts(v):
        return f"TIMESTAMP '{v.strftime('%Y-%m-%d %H:%M:%S')}'"

    def strings(values):
        return ", ".join("'" + v.replace("'", "''") + "'" for v in values)

    e1, e2, e3 = cfg.duration_edges
    return {
        "cutover": ts(cfg.cutover),
        "week_start": ts(week.start),
        "week_end": ts(week.end),
        "prev_week_start": ts(week_before(week).start),
        "prev_week_end": ts(week_before(week).end),
        "month_start": ts(month.start),
        "month_end": ts(month.end),
        "floor": ts(cfg.fleet_floor),
        "excluded": strings(cfg.excluded_sites) if cfg.excluded_sites else "NULL",
        "statuses": strings(cfg.bookable_statuses),
        "as_of": f"DATE '{cfg.as_of.isoformat()}'",
        "run_date": f"DATE '{cfg.report_date.isoformat()}'",
        "e1": e1, "e2": e2, "e3": e3,
    }


def render(sql: str, cfg: ReportConfig) -> str:
    return sql.format(**params(cfg))


PLAN_VEHICLES_SQL = """
SELECT cv.vehicle_id, cv.charge_id
FROM chargevehicle cv JOIN charge c ON cv.charge_id = c.id
WHERE cv.deleted_at IS NULL AND c.deleted_at IS NULL
"""

FIRST_BOOKED_SQL = """
SELECT reservation_id, min(created_at) AS reservated_at
FROM reservations
WHERE created_at BETWEEN {cutover} AND {week_end}
GROUP BY reservation_id
"""

_BOOKABLE = """
SELECT r.id, r.reservation_id, r.group_id, r.reservation_start_time, r.reservation_end_time, fb.reservated_at
FROM reservations r JOIN (""" + FIRST_BOOKED_SQL + """) fb ON fb.reservation_id = r.reservation_id
WHERE r.deleted_at IS NULL AND r.reservation_status IN ({statuses})
  AND fb.reservated_at BETWEEN {cutover} AND {week_end}
"""

_SITES = "SELECT id FROM locations WHERE name IS NOT NULL AND name NOT IN ({excluded})"

_STANDARD = """
SELECT v.vehicle_model_id AS model_id, s.vehicle_model_name AS model_name
FROM (SELECT DISTINCT vehicle_model_id, standard_model_id, vehicle_model_name
      FROM vehicle_models WHERE is_standard = 0) v
JOIN (SELECT standard_model_id, vehicle_model_name FROM vehicle_models WHERE is_standard = 1) s
  ON s.standard_model_id IS NOT DISTINCT FROM v.standard_model_id
"""


def _booking_facts(rv: str, veh: str) -> str:
    return """
SELECT b.id, b.reservation_id, rv.vehicle_id, rv.pickup_station_id, m.model_name,
       b.reservation_start_time, b.reservation_end_time, b.reservated_at, b.group_id
FROM (""" + _BOOKABLE + """) b
JOIN (""" + rv + """) rv ON rv.reservation_id = b.reservation_id
JOIN (""" + _SITES + """) site ON site.id = rv.pickup_station_id
JOIN (""" + veh + """) veh ON veh.vehicle_id = rv.vehicle_id
JOIN (""" + _STANDARD + """) m ON m.model_id = veh.model_id
JOIN (""" + PLAN_VEHICLES_SQL + """) pv ON pv.vehicle_id = rv.vehicle_id
"""


_RV = "SELECT reservation_id, vehicle_id, pickup_station_id FROM rental_vehicles WHERE deleted_at IS NULL"
_RV_DISTINCT = "SELECT DISTINCT reservation_id, vehicle_id, pickup_station_id FROM rental_vehicles WHERE deleted_at IS NULL"
_VEH = "SELECT DISTINCT vehicle_id, model_id FROM vehicles"
_VEH_LIVE = "SELECT DISTINCT vehicle_id, model_id FROM vehicles WHERE deleted_at IS NULL"

BOOKING_FACTS_ROWS = _booking_facts(_RV, _VEH)
REGIONAL_BOOKING_FACTS_ROWS = _booking_facts(_RV_DISTINCT, _VEH_LIVE)

BOOKING_FACTS_SQL = """
SELECT id, reservation_id, vehicle_id, pickup_station_id, model_name, reservation_start_time,
       reservation_end_time, reservated_at
FROM (""" + BOOKING_FACTS_ROWS + """) f
"""

REGIONAL_DURATION_ROWS = """
SELECT b.reservation_start_time, b.reservation_end_time
FROM (""" + _BOOKABLE + """) b
JOIN (""" + _RV_DISTINCT + """) rv ON rv.reservation_id = b.reservation_id
JOIN (""" + _SITES + """) site ON site.id = rv.pickup_station_id
JOIN (""" + PLAN_VEHICLES_SQL + """) pv ON pv.vehicle_id = rv.vehicle_id
"""


def _buckets(rows: str) -> str:
    return """
SELECT count(*) FILTER (WHERE d BETWEEN 0 AND {e1} - 1) AS upto_1w,
       count(*) FILTER (WHERE d BETWEEN {e1} AND {e2} - 1) AS upto_1m,
       count(*) FILTER (WHERE d BETWEEN {e2} AND {e3} - 1) AS m1_to_m3,
       count(*) FILTER (WHERE d >= {e3}) AS over_3m,
       count(*) AS total
FROM (SELECT date_diff('day', CAST(reservation_start_time AS DATE), CAST(reservation_end_time AS DATE)) AS d
      FROM (""" + rows + """) f) x
"""


RENTAL_DURATION_BUCKETS_SQL = _buckets(BOOKING_FACTS_ROWS)
RENTAL_DURATION_BUCKETS_REGIONAL_SQL = _buckets(REGIONAL_DURATION_ROWS)


def _by_model(rows: str) -> str:
    return """
SELECT model_name,
       count(*) FILTER (WHERE reservated_at BETWEEN {week_start} AND {week_end}) AS week_count,
       count(*) AS total_count
FROM (""" + rows + """) f WHERE model_name IS NOT NULL GROUP BY model_name
"""


BOOKINGS_BY_MODEL_SQL = _by_model(BOOKING_FACTS_ROWS)
BOOKINGS_BY_MODEL_REGIONAL_SQL = _by_model(REGIONAL_BOOKING_FACTS_ROWS)

BOOKINGS_BY_MODEL_DISTINCT_SQL = """
SELECT model_name,
       count(DISTINCT reservation_id) FILTER (WHERE reservated_at BETWEEN {week_start} AND {week_end}) AS week_count,
       count(DISTINCT reservation_id) AS total_count
FROM (""" + BOOKING_FACTS_ROWS + """) f WHERE model_name IS NOT NULL GROUP BY model_name
"""


def _by_regist_type(rows: str) -> str:
    return """
SELECT s.reservation_regist_type AS regist_type, count(*) AS reservation_count, count(*) AS reservated_count
FROM (""" + rows + """) f
JOIN reservation_short s ON s.reservation_id = f.reservation_id AND s.deleted_at IS NULL
WHERE s.reservation_regist_type IS NOT NULL
GROUP BY s.reservation_regist_type
"""


BOOKINGS_BY_REGIST_TYPE_SQL = _by_regist_type(BOOKING_FACTS_ROWS)
BOOKINGS_BY_REGIST_TYPE_REGIONAL_SQL = _by_regist_type(REGIONAL_BOOKING_FACTS_ROWS)

RESERVED_DAY_ROWS = """
SELECT id, reservation_id, group_id,
       date_sub('day', greatest(reservation_start_time, {week_start}), least(reservation_end_time, {week_end})) + 1 AS days
FROM reservations
WHERE deleted_at IS NULL AND reservation_status IN ({statuses})
  AND reservation_start_time IS NOT NULL AND reservation_end_time IS NOT NULL
  AND reservation_end_time >= reservation_start_time
  AND reservation_start_time <= {week_end} AND reservation_end_time >= {week_start}
"""

WEEKLY_RESERVED_DAYS_SQL = """
SELECT CAST(coalesce(sum(days), 0) AS BIGINT) AS reserved_days FROM (""" + RESERVED_DAY_ROWS + """) x
"""

WEEKLY_RESERVED_DAYS_BY_DEALER_SQL = """
SELECT x.group_id, b.name AS business_name, CAST(sum(days) AS BIGINT) AS reserved_days
FROM (""" + RESERVED_DAY_ROWS + """) x LEFT JOIN business b ON b.id = x.group_id
GROUP BY x.group_id, b.name
"""

FLEET_RELATION_SQL = """
SELECT DISTINCT b.id AS business_id, b.name AS business_name, b.created_at AS business_created_at,
       l.id AS location_id, l.name AS location_name, l.created_at AS location_created_at,
       v.id AS vehicle_row_id, m.vehicle_model_name AS variant_name, m.standard_model_id,
       s.vehicle_model_name AS model_name, c.country_name
FROM business b
LEFT JOIN (SELECT * FROM locations WHERE name IS NOT NULL AND name NOT IN ({excluded})) l
  ON l.business_id = b.id
JOIN vehicles v ON v.group_id = b.id AND v.station_id IS NOT DISTINCT FROM l.id
JOIN vehicle_models m ON m.vehicle_model_id = v.model_id
JOIN (SELECT * FROM vehicle_models WHERE is_standard = 1) s
  ON s.standard_model_id IS NOT DISTINCT FROM m.standard_model_id
JOIN country c ON c.id = b.country_id
WHERE b.deleted_at IS NULL AND v.deleted_at IS NULL AND (l.id IS NULL OR l.deleted_at IS NULL)
"""

FLEET_BY_COUNTRY_MODEL_SQL = """
SELECT country_name, model_name, count(*) AS vehicle_count
FROM (""" + FLEET_RELATION_SQL + """) f
WHERE country_name IS NOT NULL AND model_name IS NOT NULL
GROUP BY country_name, model_name
"""

FLEET_BY_DEALER_SQL = """
SELECT country_name, business_name, business_created_at, location_name, location_created_at,
       count(*) AS vehicle_count
FROM (""" + FLEET_RELATION_SQL + """) f
WHERE country_name IS NOT NULL AND business_name IS NOT NULL AND business_created_at IS NOT NULL
  AND location_name IS NOT NULL AND location_created_at IS NOT NULL
GROUP BY country_name, business_name, business_created_at, location_name, location_created_at
"""

PAYMENT_LABELS_SQL = """
SELECT id, reservation_id, CASE WHEN pg_tid IS NULL THEN 'Offline' ELSE 'Online' END AS on_off
FROM payment WHERE deleted_at IS NULL AND reservation_count IN (0, 1)
"""

PAYMENT_CHANNEL_DETAIL_SQL = """
WITH fb AS (""" + FIRST_BOOKED_SQL + """),
q AS (
  SELECT DISTINCT r.reservation_id FROM reservations r JOIN business b ON b.id = r.group_id
  WHERE r.deleted_at IS NULL AND b.deleted_at IS NULL AND r.reservation_status IN ({statuses})
    AND r.created_at >= {cutover}),
lab AS (SELECT reservation_id, arg_max(on_off, id) AS on_off FROM (""" + PAYMENT_LABELS_SQL + """) p
        GROUP BY reservation_id)
SELECT q.reservation_id, coalesce(lab.on_off, 'Offline') AS on_off
FROM q JOIN fb ON fb.reservation_id = q.reservation_id
LEFT JOIN lab ON lab.reservation_id = q.reservation_id
WHERE fb.reservated_at BETWEEN {week_start} AND {week_end}
"""

PAYMENT_CHANNEL_COUNTS_SQL = """
SELECT on_off, count(*) AS reservation_count FROM (""" + PAYMENT_CHANNEL_DETAIL_SQL + """) d GROUP BY on_off
"""

VEHICLES_WITHOUT_PLAN_SQL = """
SELECT v.id, v.vehicle_id, v.group_id, v.station_id, l.name AS station_name
FROM vehicles v LEFT JOIN locations l ON l.id = v.station_id
WHERE v.deleted_at IS NULL
  AND v.vehicle_id NOT IN (SELECT vehicle_id FROM (""" + PLAN_VEHICLES_SQL + """) p)
"""

LOCATION_NAME_INVENTORY_SQL = """
SELECT name, count(*) AS sites, count(*) FILTER (WHERE deleted_at IS NULL) AS live_sites
FROM locations WHERE name IS NOT NULL AND name NOT IN ({excluded}) GROUP BY name
"""


def _case(column: str, mapping: dict) -> str:
    if not mapping:
        return column
    def q(v):
        return "'" + v.replace("'", "''") + "'"
    whens = " ".join(f"WHEN {column} = {q(k)} THEN {q(v)}" for k, v in mapping.items())
    return f"(CASE {whens} ELSE {column} END)"


def _iso(column: str) -> str:
    head = f"substr({column}, 1, 10)"
    return (f"(CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({head}, '%Y-%m-%d') AS DATE) END)")


def render_issues(sql: str, cfg: ReportConfig) -> str:
    """Issue-report SQL with the recoding maps of ``cfg`` filled in."""
    return sql.replace("<STATUS>", _case("status", cfg.status_map)).replace(
        "<REPORTER>", _case("reporter", cfg.reporter_map)).replace(
        "<REPORTED_ON>", _iso("created")).replace("<UPDATED_ON>", _iso("updated"))


_ISSUE_BASE = r"""
SELECT issue_key, created, updated, summary, security_level, issue_type,
       reporter AS raw_reporter, status AS raw_status,
       CASE WHEN regexp_full_match(substr(issue_key, 6), '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(trim(substr(issue_key, 6)) AS BIGINT) END AS seq,
       <REPORTER> AS reporter, <STATUS> AS status, <REPORTED_ON> AS reported_on,
       CASE WHEN <STATUS> = 'Done' THEN <UPDATED_ON> END AS resolved_on
FROM issues
"""

ISSUE_REPORT_ROWS = """
SELECT security_level AS region, issue_type AS type, issue_key AS id, summary AS description,
       reporter, status, strftime(reported_on, '%d-%b-%Y') AS reported_date,
       strftime(resolved_on, '%d-%b-%Y') AS resolved_date, reported_on, resolved_on,
       seq, issue_key, created, summary, security_level, issue_type, raw_reporter, raw_status, updated
FROM (""" + _ISSUE_BASE + """) b
"""

ISSUE_STATUS_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY seq ASC NULLS LAST, issue_key ASC NULLS FIRST,
         created ASC NULLS FIRST, summary ASC NULLS FIRST, security_level ASC NULLS FIRST,
         issue_type ASC NULLS FIRST, raw_reporter ASC NULLS FIRST, raw_status ASC NULLS FIRST,
         updated ASC NULLS FIRST) AS BIGINT) AS row_no,
       region, type, id, description, reporter, status, reported_date, resolved_date
FROM (""" + ISSUE_REPORT_ROWS + """) r
"""

ISSUE_COLUMN_PROFILE_SQL = """
WITH r AS (""" + ISSUE_REPORT_ROWS + """),
u AS (
  SELECT 'region' AS column_name, region AS value FROM r UNION ALL
  SELECT 'type', type FROM r UNION ALL
  SELECT 'id', id FROM r UNION ALL
  SELECT 'description', description FROM r UNION ALL
  SELECT 'reporter', reporter FROM r UNION ALL
  SELECT 'status', status FROM r UNION ALL
  SELECT 'reported_date', reported_date FROM r UNION ALL
  SELECT 'resolved_date', resolved_date FROM r),
g AS (SELECT column_name, value, count(*) AS n FROM u GROUP BY column_name, value)
SELECT column_name,
       CAST(coalesce(sum(n) FILTER (WHERE value IS NOT NULL), 0) AS BIGINT) AS count,
       count(value) AS "unique",
       first(value ORDER BY n DESC, value ASC) FILTER (WHERE value IS NOT NULL) AS top,
       max(n) FILTER (WHERE value IS NOT NULL) AS freq
FROM g GROUP BY column_name
"""

UNMAPPED_ISSUE_VALUES_SQL = """
SELECT field, value, count(*) AS issues FROM (
  SELECT 'reporter' AS field, reporter AS value FROM issues
  WHERE reporter IS NULL OR <REPORTER> IS NOT DISTINCT FROM reporter AND reporter NOT IN (<REPORTER_KEYS>)
  UNION ALL
  SELECT 'status', status FROM issues
  WHERE status IS NULL OR status NOT IN (<STATUS_KEYS>)
) x GROUP BY field, value
"""

ISSUE_BACKLOG_BY_REGION_SQL = """
SELECT region, status, count(*) AS issue_count FROM (""" + ISSUE_REPORT_ROWS + """) r GROUP BY region, status
"""

ISSUE_RESOLUTION_DAYS_SQL = """
SELECT region, count(*) AS done_issues, avg(days) AS mean_days,
       CAST(quantile_disc(days, 0.5) AS BIGINT) AS median_days, CAST(max(days) AS BIGINT) AS max_days
FROM (SELECT region, date_diff('day', reported_on, resolved_on) AS days
      FROM (""" + ISSUE_REPORT_ROWS + """) r
      WHERE status = 'Done' AND reported_on IS NOT NULL AND resolved_on IS NOT NULL) x
GROUP BY region
"""

ISSUE_WEEKLY_FLOW_SQL = """
SELECT week_start, opened, resolved,
       CAST(sum(opened - resolved) OVER (ORDER BY week_start) AS BIGINT) AS open_after
FROM (SELECT week_start, CAST(sum(o) AS BIGINT) AS opened, CAST(sum(r) AS BIGINT) AS resolved FROM (
        SELECT CAST(date_trunc('week', reported_on) AS DATE) AS week_start, 1 AS o, 0 AS r
        FROM (""" + ISSUE_REPORT_ROWS + """) a WHERE reported_on IS NOT NULL
        UNION ALL
        SELECT CAST(date_trunc('week', resolved_on) AS DATE), 0, 1
        FROM (""" + ISSUE_REPORT_ROWS + """) b WHERE resolved_on IS NOT NULL) u
      GROUP BY week_start) w
"""

ISSUE_TYPE_MIX_BY_REGION_SQL = """
SELECT region, issue_type, issue_count,
       issue_count / sum(issue_count) OVER (PARTITION BY region) AS share
FROM (SELECT security_level AS region, issue_type, count(*) AS issue_count
      FROM issues GROUP BY security_level, issue_type) g
"""

ISSUE_EXPORT_VALIDATION_SQL = """
WITH k AS (SELECT issue_key, count(*) AS n FROM issues GROUP BY issue_key),
i AS (SELECT i.*, k.n FROM issues i JOIN k ON k.issue_key = i.issue_key)
SELECT issue_key, 'bad_key' AS "check" FROM i WHERE NOT regexp_full_match(issue_key, '[A-Z]{4}-[0-9]+')
UNION ALL SELECT issue_key, 'repeated_key' FROM i WHERE n > 1
UNION ALL SELECT issue_key, 'bad_created' FROM i WHERE <REPORTED_ON> IS NULL
UNION ALL SELECT issue_key, 'bad_updated' FROM i
  WHERE updated IS NOT NULL AND updated <> '' AND <UPDATED_ON> IS NULL
"""


def render_unmapped(cfg: ReportConfig) -> str:
    def keys(m):
        return ", ".join("'" + k.replace("'", "''") + "'" for k in m) if m else None

    sql = UNMAPPED_ISSUE_VALUES_SQL
    rk, sk = keys(cfg.reporter_map), keys(cfg.status_map)
    sql = sql.replace("reporter IS NULL OR <REPORTER> IS NOT DISTINCT FROM reporter AND reporter NOT IN (<REPORTER_KEYS>)",
                      f"reporter IS NULL OR reporter NOT IN ({rk})" if rk else "TRUE")
    sql = sql.replace("status IS NULL OR status NOT IN (<STATUS_KEYS>)",
                      f"status IS NULL OR status NOT IN ({sk})" if sk else "TRUE")
    return sql


MONTHLY_FLEET_ROWS = """
SELECT v.id, v.vehicle_id, v.group_id,
       date_sub('minute', greatest(v.created_at, {month_start}), {month_end}) AS minutes
FROM vehicles v
WHERE v.deleted_at IS NULL AND v.created_at BETWEEN {floor} AND {month_end}
  AND v.station_id IN (SELECT id FROM locations WHERE deleted_at IS NULL AND name IS NOT NULL
                       AND name NOT IN ({excluded}))
"""

MONTHLY_RESERVED_ROWS = """
SELECT id, reservation_id, group_id,
       date_sub('minute', greatest(reservation_start_time, {month_start}),
                least(reservation_end_time, {month_end})) AS minutes
FROM reservations
WHERE deleted_at IS NULL AND reservation_status IS NOT NULL
  AND reservation_status NOT IN ('DELETED', 'CANCELED')
  AND reservation_start_time IS NOT NULL AND reservation_end_time IS NOT NULL
  AND reservation_end_time >= reservation_start_time
  AND reservation_start_time <= {month_end} AND reservation_end_time >= {month_start}
"""

MONTHLY_FLEET_SIZE_SQL = "SELECT count(*) AS vehicle_count FROM (" + MONTHLY_FLEET_ROWS + ") f"

MONTHLY_FLEET_SIZE_WITH_PLAN_SQL = """
SELECT count(*) AS vehicle_count FROM (""" + MONTHLY_FLEET_ROWS + """) f
JOIN chargevehicle cv ON cv.vehicle_id = f.vehicle_id AND cv.deleted_at IS NULL
"""

MONTHLY_AVAILABLE_MINUTES_SQL = """
SELECT CAST(coalesce(sum(minutes), 0) AS BIGINT) AS available_minutes FROM (""" + MONTHLY_FLEET_ROWS + """) f
"""

MONTHLY_RESERVED_MINUTES_SQL = """
SELECT CAST(coalesce(sum(minutes), 0) AS BIGINT) AS reserved_minutes FROM (""" + MONTHLY_RESERVED_ROWS + """) r
"""

MONTHLY_FLEET_UTILISATION_SQL = """
SELECT a.available_minutes, r.reserved_minutes,
       CASE WHEN a.available_minutes <> 0 THEN r.reserved_minutes / a.available_minutes END AS utilisation
FROM (""" + MONTHLY_AVAILABLE_MINUTES_SQL + """) a, (""" + MONTHLY_RESERVED_MINUTES_SQL + """) r
"""

MONTHLY_FLEET_SUMMARY_SQL = """
SELECT {month_start} AS month_start, {month_end} AS month_end, s.vehicle_count,
       p.vehicle_count AS vehicle_count_with_plan, a.available_minutes, r.reserved_minutes
FROM (""" + MONTHLY_FLEET_SIZE_SQL + """) s, (""" + MONTHLY_FLEET_SIZE_WITH_PLAN_SQL + """) p,
     (""" + MONTHLY_AVAILABLE_MINUTES_SQL + """) a, (""" + MONTHLY_RESERVED_MINUTES_SQL + """) r
"""

_GROUP_COUNTRY = "SELECT b.id AS group_id, c.country_name FROM business b LEFT JOIN country c ON c.id = b.country_id"

MONTHLY_UTILISATION_BY_COUNTRY_SQL = """
SELECT country_name, CAST(sum(am) AS BIGINT) AS available_minutes, CAST(sum(rm) AS BIGINT) AS reserved_minutes,
       CASE WHEN sum(am) <> 0 THEN sum(rm) / sum(am) END AS utilisation
FROM (SELECT g.country_name, f.minutes AS am, 0 AS rm FROM (""" + MONTHLY_FLEET_ROWS + """) f
        LEFT JOIN (""" + _GROUP_COUNTRY + """) g ON g.group_id = f.group_id
      UNION ALL
      SELECT g.country_name, 0, r.minutes FROM (""" + MONTHLY_RESERVED_ROWS + """) r
        LEFT JOIN (""" + _GROUP_COUNTRY + """) g ON g.group_id = r.group_id) x
GROUP BY country_name
"""

MONTHLY_RESERVED_MINUTES_BY_DEALER_SQL = """
SELECT group_id, business_name, reserved_minutes,
       CAST(row_number() OVER (ORDER BY reserved_minutes DESC, group_id ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT r.group_id, b.name AS business_name, CAST(sum(r.minutes) AS BIGINT) AS reserved_minutes
      FROM (""" + MONTHLY_RESERVED_ROWS + """) r LEFT JOIN business b ON b.id = r.group_id
      GROUP BY r.group_id, b.name) g
"""

CURRENT_STATE_SQL = """
SELECT reservation_id, s.id, s.group_id, s.reservation_status, s.reservation_start_time,
       s.reservation_end_time, s.created_at, s.deleted_at IS NOT NULL AS is_deleted, revision_count
FROM (SELECT reservation_id,
             arg_max({'id': id, 'group_id': group_id, 'reservation_status': reservation_status,
                      'reservation_start_time': reservation_start_time,
                      'reservation_end_time': reservation_end_time, 'created_at': created_at,
                      'deleted_at': deleted_at}, (created_at, id)) AS s,
             count(DISTINCT id) AS revision_count
      FROM reservations GROUP BY reservation_id) x
""".replace("{", "{{").replace("}", "}}")

DAILY_ACTIVE_RENTALS_SQL = """
WITH cs AS (""" + CURRENT_STATE_SQL.replace("s.deleted_at IS NOT NULL AS is_deleted", "s.deleted_at") + """),
days AS (SELECT CAST(d AS DATE) AS day FROM range(CAST({month_start} AS DATE),
           CAST({month_end} AS DATE) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT days.day, count(cs.reservation_id) AS active_bookings
FROM days LEFT JOIN cs
  ON cs.deleted_at IS NULL AND cs.reservation_status IN ({statuses})
 AND cs.reservation_start_time IS NOT NULL AND cs.reservation_end_time IS NOT NULL
 AND cs.reservation_end_time >= cs.reservation_start_time
 AND cs.reservation_start_time <= days.day + INTERVAL 1 DAY - INTERVAL 1 SECOND
 AND cs.reservation_end_time >= days.day
GROUP BY days.day
"""

FLEET_GROWTH_BY_MONTH_SQL = """
WITH v AS (SELECT v.*, g.country_name, CAST(date_trunc('month', v.created_at) AS DATE) AS cm
           FROM vehicles v LEFT JOIN (""" + _GROUP_COUNTRY + """) g ON g.group_id = v.group_id),
spans AS (SELECT country_name, min(cm) AS first_month FROM v GROUP BY country_name),
grid AS (SELECT s.country_name, CAST(m AS DATE) AS month
         FROM spans s, LATERAL (SELECT unnest(generate_series(s.first_month, (SELECT max(cm) FROM v),
                                INTERVAL 1 MONTH)) AS m) x)
SELECT grid.country_name, grid.month,
       count(*) FILTER (WHERE v.cm = grid.month) AS registered,
       count(*) FILTER (WHERE v.cm <= grid.month) AS cumulative,
       count(*) FILTER (WHERE v.cm <= grid.month AND (v.deleted_at IS NULL OR
             v.deleted_at > grid.month + INTERVAL 1 MONTH - INTERVAL 1 SECOND)) AS live_at_end
FROM grid LEFT JOIN v ON v.country_name IS NOT DISTINCT FROM grid.country_name
GROUP BY grid.country_name, grid.month
"""

RESERVATION_STATUS_PATH_SQL = """
SELECT reservation_id, count(DISTINCT id) AS revisions,
       arg_min_null(reservation_status, (created_at, id)) AS first_status,
       arg_max_null(reservation_status, (created_at, id)) AS last_status,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at,
       coalesce(bool_or(reservation_status = 'INUSE'), false) AS was_in_use
FROM reservations GROUP BY reservation_id
"""

RESERVATION_STATE_HISTORY_SQL = """
SELECT id, reservation_id, reservation_status, reservation_start_time, reservation_end_time,
       created_at AS valid_from,
       lead(created_at) OVER (PARTITION BY reservation_id ORDER BY created_at, id) AS valid_to,
       lead(created_at) OVER (PARTITION BY reservation_id ORDER BY created_at, id) IS NULL AS is_current
FROM (SELECT DISTINCT * FROM reservations) r
"""

RESERVATION_DURATIONS_SQL = """
SELECT id, reservation_id,
       CAST(date_diff('day', CAST(reservation_start_time AS DATE), CAST(reservation_end_time AS DATE)) AS INTEGER)
         AS calendar_days,
       date_sub('day', reservation_start_time, reservation_end_time) + 1 AS elapsed_days,
       date_sub('minute', reservation_start_time, reservation_end_time) AS minutes
FROM (SELECT DISTINCT * FROM reservations) r
WHERE reservation_start_time IS NOT NULL AND reservation_end_time IS NOT NULL
"""

LATE_SYNCED_REVISIONS_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE synced_at > created_at + INTERVAL 24 HOUR) AS late_rows,
       CAST(floor(max(epoch_us(synced_at) - epoch_us(created_at)) / 3600000000) AS BIGINT) AS max_lag_hours
FROM (SELECT DISTINCT * FROM reservations) r GROUP BY 1
"""


WEEKLY_BOOKINGS_TREND_SQL = """
SELECT week_start, model_name, bookings,
       CAST(sum(bookings) OVER (PARTITION BY model_name ORDER BY week_start) AS BIGINT) AS cumulative
FROM (SELECT CAST(date_trunc('week', reservated_at) AS DATE) AS week_start, model_name, count(*) AS bookings
      FROM (""" + BOOKING_FACTS_ROWS + """) f WHERE model_name IS NOT NULL GROUP BY 1, 2) g
"""

BOOKINGS_WEEK_OVER_WEEK_SQL = """
SELECT model_name, this_week, previous_week, this_week - previous_week AS change,
       CASE WHEN previous_week <> 0 THEN (this_week - previous_week) / previous_week END AS change_ratio
FROM (SELECT model_name,
             count(*) FILTER (WHERE reservated_at BETWEEN {week_start} AND {week_end}) AS this_week,
             count(*) FILTER (WHERE reservated_at BETWEEN {prev_week_start} AND {prev_week_end}) AS previous_week
      FROM (""" + BOOKING_FACTS_ROWS + """) f WHERE model_name IS NOT NULL GROUP BY model_name) g
WHERE this_week <> 0 OR previous_week <> 0
"""

DEALER_WEEKLY_SCORECARD_SQL = """
SELECT b.id AS business_id, b.name AS business_name,
       coalesce(fl.n, 0) AS fleet, coalesce(bk.w, 0) AS week_bookings, coalesce(bk.t, 0) AS total_bookings,
       CAST(coalesce(d.days, 0) AS BIGINT) AS reserved_days
FROM business b
LEFT JOIN (SELECT business_id, count(*) AS n FROM (""" + FLEET_RELATION_SQL + """) f GROUP BY 1) fl
  ON fl.business_id = b.id
LEFT JOIN (SELECT group_id, count(*) FILTER (WHERE reservated_at BETWEEN {week_start} AND {week_end}) AS w,
                  count(*) AS t FROM (""" + BOOKING_FACTS_ROWS + """) f GROUP BY 1) bk ON bk.group_id = b.id
LEFT JOIN (SELECT group_id, sum(days) AS days FROM (""" + RESERVED_DAY_ROWS + """) r GROUP BY 1) d
  ON d.group_id = b.id
WHERE b.deleted_at IS NULL
"""

STATION_BOOKING_TOP10_SQL = """
SELECT CAST(row_number() OVER (ORDER BY bookings DESC, pickup_station_id) AS INTEGER) AS rank,
       pickup_station_id, location_name, bookings, week_bookings
FROM (SELECT f.pickup_station_id, l.name AS location_name, count(*) AS bookings,
             count(*) FILTER (WHERE reservated_at BETWEEN {week_start} AND {week_end}) AS week_bookings
      FROM (""" + BOOKING_FACTS_ROWS + """) f LEFT JOIN locations l ON l.id = f.pickup_station_id
      GROUP BY f.pickup_station_id, l.name) g
ORDER BY bookings DESC, pickup_station_id LIMIT 10
"""

REGIST_TYPE_BY_COUNTRY_SQL = """
SELECT g.country_name, s.reservation_regist_type AS regist_type, count(*) AS rows
FROM (""" + BOOKING_FACTS_ROWS + """) f
JOIN reservation_short s ON s.reservation_id = f.reservation_id AND s.deleted_at IS NULL
LEFT JOIN (""" + _GROUP_COUNTRY + """) g ON g.group_id = f.group_id
WHERE s.reservation_regist_type IS NOT NULL
GROUP BY 1, 2
"""

CANCELLATION_RATE_BY_MODEL_SQL = """
WITH cs AS (SELECT reservation_id, arg_max_null(reservation_status, (created_at, id)) AS status
            FROM reservations GROUP BY reservation_id),
bm AS (SELECT DISTINCT rv.reservation_id, m.model_name
       FROM rental_vehicles rv JOIN (SELECT DISTINCT vehicle_id, model_id FROM vehicles) v ON v.vehicle_id = rv.vehicle_id
       JOIN (""" + _STANDARD + """) m ON m.model_id = v.model_id
       WHERE rv.deleted_at IS NULL)
SELECT model_name, count(*) AS bookings, count(*) FILTER (WHERE cs.status = 'CANCELED') AS cancelled,
       count(*) FILTER (WHERE cs.status = 'CANCELED') / count(*) AS rate
FROM bm JOIN cs ON cs.reservation_id = bm.reservation_id GROUP BY model_name
"""

BOOKING_LEAD_TIME_BUCKETS_SQL = """
WITH cs AS (SELECT reservation_id, arg_max_null(reservation_start_time, (created_at, id)) AS start_time
            FROM reservations GROUP BY reservation_id),
l AS (SELECT date_sub('hour', fb.reservated_at, cs.start_time) AS lead
      FROM (""" + FIRST_BOOKED_SQL + """) fb LEFT JOIN cs ON cs.reservation_id = fb.reservation_id)
SELECT 'same_day' AS bucket, count(*) FILTER (WHERE lead < 24) AS bookings FROM l
UNION ALL SELECT 'd1_to_d6', count(*) FILTER (WHERE lead >= 24 AND lead < 168) FROM l
UNION ALL SELECT 'w1_to_w4', count(*) FILTER (WHERE lead >= 168 AND lead < 672) FROM l
UNION ALL SELECT 'over_4w', count(*) FILTER (WHERE lead >= 672) FROM l
UNION ALL SELECT 'unknown', count(*) FILTER (WHERE lead IS NULL) FROM l
"""

MODEL_FLEET_VS_BOOKINGS_SQL = """
WITH fl AS (SELECT model_name, count(*) AS fleet FROM (""" + FLEET_RELATION_SQL + """) f GROUP BY 1),
wk AS (SELECT model_name, count(*) AS week_bookings FROM (""" + BOOKING_FACTS_ROWS + """) f
       WHERE model_name IS NOT NULL AND reservated_at BETWEEN {week_start} AND {week_end} GROUP BY 1)
SELECT coalesce(fl.model_name, wk.model_name) AS model_name, coalesce(fleet, 0) AS fleet,
       coalesce(week_bookings, 0) AS week_bookings,
       CASE WHEN coalesce(fleet, 0) <> 0 THEN coalesce(week_bookings, 0) / fleet END AS bookings_per_vehicle
FROM fl FULL OUTER JOIN wk ON fl.model_name = wk.model_name
"""

ONE_WAY_RENTAL_SHARE_SQL = """
SELECT l.business_id, count(*) AS assignments,
       count(*) FILTER (WHERE rv.return_station_id <> rv.pickup_station_id) AS one_way,
       count(*) FILTER (WHERE rv.return_station_id <> rv.pickup_station_id) / count(*) AS share
FROM (SELECT DISTINCT * FROM rental_vehicles
      WHERE deleted_at IS NULL AND pickup_station_id IS NOT NULL AND return_station_id IS NOT NULL) rv
LEFT JOIN locations l ON l.id = rv.pickup_station_id
GROUP BY l.business_id
"""

PAYMENT_CHANNEL_SHARE_BY_COUNTRY_SQL = """
WITH d AS (""" + PAYMENT_CHANNEL_DETAIL_SQL + """),
lg AS (SELECT r.reservation_id, arg_max(r.group_id, (r.created_at, r.id)) AS group_id
       FROM reservations r JOIN business b ON b.id = r.group_id
       WHERE r.deleted_at IS NULL AND b.deleted_at IS NULL AND r.reservation_status IN ({statuses})
         AND r.created_at >= {cutover}
       GROUP BY r.reservation_id)
SELECT g.country_name, count(*) AS bookings, count(*) FILTER (WHERE d.on_off = 'Online') AS online,
       count(*) FILTER (WHERE d.on_off = 'Online') / count(*) AS online_share
FROM d JOIN lg ON lg.reservation_id = d.reservation_id
LEFT JOIN (""" + _GROUP_COUNTRY + """) g ON g.group_id = lg.group_id
GROUP BY g.country_name
"""

DOUBLE_BOOKED_VEHICLES_SQL = """
WITH cs AS (SELECT reservation_id, s.* FROM (
              SELECT reservation_id,
                     arg_max({{'st': reservation_status, 's': reservation_start_time, 'e': reservation_end_time,
                              'd': deleted_at}}, (created_at, id)) AS s
              FROM reservations GROUP BY reservation_id) x),
cur AS (SELECT reservation_id, s AS start_time, e AS end_time FROM cs
        WHERE d IS NULL AND st IN ('CONFIRMED', 'INUSE') AND s IS NOT NULL AND e IS NOT NULL AND e >= s),
h AS (SELECT DISTINCT rv.reservation_id, rv.vehicle_id, cur.start_time, cur.end_time
      FROM rental_vehicles rv JOIN cur ON cur.reservation_id = rv.reservation_id WHERE rv.deleted_at IS NULL)
SELECT a.vehicle_id, a.reservation_id AS first_reservation_id, b.reservation_id AS second_reservation_id,
       greatest(a.start_time, b.start_time) AS overlap_start, least(a.end_time, b.end_time) AS overlap_end
FROM h a JOIN h b ON a.vehicle_id = b.vehicle_id AND a.reservation_id < b.reservation_id
WHERE a.start_time <= b.end_time AND b.start_time <= a.end_time
"""

RESERVATION_QUARANTINE_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM reservations GROUP BY ALL)
SELECT id, reservation_id, 'bad_status' AS rule FROM d
  WHERE reservation_status IS NULL OR reservation_status NOT IN
        ('CONFIRMED', 'INUSE', 'RETURNED', 'CANCELED', 'DELETED', 'PENDING')
UNION ALL SELECT id, reservation_id, 'null_end' FROM d WHERE reservation_end_time IS NULL
UNION ALL SELECT id, reservation_id, 'end_before_start' FROM d WHERE reservation_end_time < reservation_start_time
UNION ALL SELECT id, reservation_id, 'null_group' FROM d WHERE group_id IS NULL
UNION ALL SELECT id, reservation_id, 'unknown_group' FROM d
  WHERE group_id IS NOT NULL AND group_id NOT IN (SELECT id FROM business)
UNION ALL SELECT id, reservation_id, 'repeated_row' FROM d WHERE copies > 1
"""

STATUS_VALUE_INVENTORY_SQL = """
SELECT table_name, status, count(*) AS rows,
       coalesce(status IN ('CONFIRMED', 'INUSE', 'RETURNED', 'CANCELED', 'DELETED', 'PENDING'), false) AS canonical
FROM (SELECT 'reservations' AS table_name, reservation_status AS status FROM reservations
      UNION ALL SELECT 'reservation_short', reservation_status FROM reservation_short) x
GROUP BY table_name, status
"""

STANDARD_MODEL_RESOLUTION_SQL = """
SELECT v.vehicle_model_id, v.standard_model_id, v.vehicle_model_name AS variant_name,
       s.vehicle_model_name AS standard_name
FROM (SELECT DISTINCT vehicle_model_id, standard_model_id, vehicle_model_name FROM vehicle_models
      WHERE is_standard = 0) v
JOIN vehicle_models s ON s.is_standard = 1 AND s.standard_model_id IS NOT DISTINCT FROM v.standard_model_id
"""

_ORPHAN_RELATIONSHIPS = [
    ("rental_vehicles", "reservation_id", "reservations", "reservation_id"),
    ("reservation_short", "reservation_id", "reservations", "reservation_id"),
    ("payment", "reservation_id", "reservations", "reservation_id"),
    ("rental_vehicles", "vehicle_id", "vehicles", "vehicle_id"),
    ("chargevehicle", "vehicle_id", "vehicles", "vehicle_id"),
    ("rental_vehicles", "pickup_station_id", "locations", "id"),
    ("vehicles", "station_id", "locations", "id"),
    ("reservations", "group_id", "business", "id"),
    ("vehicles", "group_id", "business", "id"),
    ("locations", "business_id", "business", "id"),
    ("vehicles", "model_id", "vehicle_models", "vehicle_model_id"),
    ("chargevehicle", "charge_id", "charge", "id"),
    ("business", "country_id", "country", "id"),
]

ORPHAN_REFERENCE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{col}' AS relationship, count(*) AS child_rows, "
    f"count(*) FILTER (WHERE {col} IS NULL) AS null_refs, "
    f"count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL)) "
    f"AS orphan_rows FROM {c}"
    for c, col, p, k in _ORPHAN_RELATIONSHIPS)

_AUDITED = ["reservations", "rental_vehicles", "reservation_short", "payment", "vehicles", "vehicle_models",
            "chargevehicle", "charge", "business", "locations", "country", "issues"]

EXACT_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS distinct_rows, "
    f"(SELECT count(*) FROM {n}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS repeated"
    for n in _AUDITED)

JOIN_STAGE_AUDIT_SQL = """
WITH fb AS (""" + FIRST_BOOKED_SQL + """),
s2 AS (SELECT r.*, rv.vehicle_id, rv.pickup_station_id FROM reservations r
       LEFT JOIN (""" + _RV + """) rv ON rv.reservation_id = r.reservation_id),
s3 AS (SELECT * FROM s2 WHERE pickup_station_id IN (""" + _SITES + """)),
s4 AS (SELECT s3.*, v.model_id FROM s3 JOIN (""" + _VEH + """) v ON v.vehicle_id = s3.vehicle_id),
s5 AS (SELECT s4.*, m.standard_model_id FROM s4
       JOIN (SELECT DISTINCT vehicle_model_id, standard_model_id, vehicle_model_name FROM vehicle_models
             WHERE is_standard = 0) m ON m.vehicle_model_id = s4.model_id),
s6 AS (SELECT s5.* FROM s5 JOIN vehicle_models sm ON sm.is_standard = 1
       AND sm.standard_model_id IS NOT DISTINCT FROM s5.standard_model_id),
s7 AS (SELECT s6.* FROM s6 JOIN (""" + PLAN_VEHICLES_SQL + """) p ON p.vehicle_id = s6.vehicle_id),
s8 AS (SELECT s7.*, fb.reservated_at FROM s7 JOIN fb ON fb.reservation_id = s7.reservation_id),
s9 AS (SELECT * FROM s8 WHERE deleted_at IS NULL AND reservation_status IN ({statuses})
       AND reservated_at BETWEEN {cutover} AND {week_end})
SELECT 1 AS step, 'reservations' AS stage, (SELECT count(*) FROM reservations) AS rows
UNION ALL SELECT 2, 'left join live vehicle assignments', (SELECT count(*) FROM s2)
UNION ALL SELECT 3, 'pickup site rule', (SELECT count(*) FROM s3)
UNION ALL SELECT 4, 'vehicle model pairs', (SELECT count(*) FROM s4)
UNION ALL SELECT 5, 'variant catalogue rows', (SELECT count(*) FROM s5)
UNION ALL SELECT 6, 'standard model rows', (SELECT count(*) FROM s6)
UNION ALL SELECT 7, 'live plan assignments', (SELECT count(*) FROM s7)
UNION ALL SELECT 8, 'first-booked time', (SELECT count(*) FROM s8)
UNION ALL SELECT 9, 'reservation filters', (SELECT count(*) FROM s9)
"""


def _manifest(sections: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT {{run_date}} AS run_date, '{name}' AS section, CAST({i} AS INTEGER) AS position, "
        f"(SELECT count(*) FROM ({sql}) s{i}) AS row_count"
        for i, (name, sql) in enumerate(sections, start=1))


WEEKLY_STATISTICS_RUN_SQL = _manifest([
    ("rental_duration_buckets", RENTAL_DURATION_BUCKETS_SQL),
    ("bookings_by_model", BOOKINGS_BY_MODEL_SQL),
    ("fleet_by_country_model", FLEET_BY_COUNTRY_MODEL_SQL),
    ("fleet_by_dealer", FLEET_BY_DEALER_SQL),
    ("payment_channel_counts", PAYMENT_CHANNEL_COUNTS_SQL),
    ("bookings_by_regist_type", BOOKINGS_BY_REGIST_TYPE_SQL),
    ("weekly_reserved_days", WEEKLY_RESERVED_DAYS_SQL),
])

REGIONAL_WEEKLY_STATISTICS_RUN_SQL = _manifest([
    ("rental_duration_buckets_regional", RENTAL_DURATION_BUCKETS_REGIONAL_SQL),
    ("bookings_by_model_regional", BOOKINGS_BY_MODEL_REGIONAL_SQL),
    ("fleet_by_country_model", FLEET_BY_COUNTRY_MODEL_SQL),
    ("fleet_by_dealer", FLEET_BY_DEALER_SQL),
    ("payment_channel_counts", PAYMENT_CHANNEL_COUNTS_SQL),
    ("bookings_by_regist_type_regional", BOOKINGS_BY_REGIST_TYPE_REGIONAL_SQL),
    ("weekly_reserved_days", WEEKLY_RESERVED_DAYS_SQL),
])

RESERVATIONS_SNAPSHOT_LANDING_SQL = """
SELECT id, reservation_id, group_id, reservation_status, reservation_start_time, reservation_end_time,
       created_at, deleted_at, synced_at, note, {run_date} AS snapshot_date
FROM reservations
"""


STREAMING_FIRST_BOOKED_SQL = """
SELECT reservation_id, min(created_at) AS reservated_at FROM reservations
WHERE created_at >= {cutover} GROUP BY reservation_id
"""

STREAMING_WEEKLY_FIRST_BOOKINGS_SQL = """
SELECT CAST(date_trunc('week', reservated_at) AS DATE) AS week_start, count(*) AS bookings
FROM (""" + STREAMING_FIRST_BOOKED_SQL + """) f GROUP BY 1
"""

STREAMING_PAYMENT_CHANNEL_LATEST_SQL = """
SELECT reservation_id, max(id) AS payment_id, arg_max(on_off, id) AS on_off
FROM (""" + PAYMENT_LABELS_SQL + """) p GROUP BY reservation_id
"""

STREAMING_RESERVATION_INGEST_SQL = "SELECT DISTINCT * FROM reservations"


BOOKINGS_BY_COUNTRY_SQL = """
SELECT g.country_name,
       count(*) FILTER (WHERE f.reservated_at BETWEEN {week_start} AND {week_end}) AS week_count,
       count(*) AS total_count
FROM (""" + BOOKING_FACTS_ROWS + """) f LEFT JOIN (""" + _GROUP_COUNTRY + """) g ON g.group_id = f.group_id
GROUP BY g.country_name
"""

MONTHLY_RESERVED_MINUTES_BY_MODEL_SQL = """
WITH last AS (SELECT reservation_id, max_by(id, (created_at, id)) AS id FROM reservations GROUP BY reservation_id),
pb AS (SELECT DISTINCT r.reservation_id, r.minutes FROM (""" + MONTHLY_RESERVED_ROWS + """) r
       JOIN last ON last.id = r.id),
vm AS (SELECT DISTINCT v.vehicle_id, m.model_name FROM (SELECT DISTINCT vehicle_id, model_id FROM vehicles) v
       JOIN (""" + _STANDARD + """) m ON m.model_id = v.model_id)
SELECT vm.model_name, CAST(sum(pb.minutes) AS BIGINT) AS reserved_minutes,
       count(DISTINCT rv.reservation_id) AS bookings
FROM (SELECT DISTINCT reservation_id, vehicle_id FROM rental_vehicles WHERE deleted_at IS NULL) rv
JOIN vm ON vm.vehicle_id = rv.vehicle_id
JOIN pb ON pb.reservation_id = rv.reservation_id
GROUP BY vm.model_name
"""


MONTHLY_UTILISATION_BY_MODEL_SQL = """
WITH av AS (SELECT m.model_name, sum(f.minutes) AS am
            FROM (""" + MONTHLY_FLEET_ROWS.replace("SELECT v.id, v.vehicle_id, v.group_id,", "SELECT v.id, v.vehicle_id, v.group_id, v.model_id,") + """) f
            JOIN (SELECT DISTINCT * FROM (""" + _STANDARD + """) s) m ON m.model_id = f.model_id
            GROUP BY m.model_name),
rs AS (""" + MONTHLY_RESERVED_MINUTES_BY_MODEL_SQL + """)
SELECT coalesce(av.model_name, rs.model_name) AS model_name,
       CAST(coalesce(av.am, 0) AS BIGINT) AS available_minutes,
       CAST(coalesce(rs.reserved_minutes, 0) AS BIGINT) AS reserved_minutes,
       CASE WHEN coalesce(av.am, 0) <> 0 THEN coalesce(rs.reserved_minutes, 0) / av.am END AS utilisation
FROM av FULL OUTER JOIN rs ON av.model_name = rs.model_name
"""


REGIONAL_MONTHLY_FLEET_SUMMARY_SQL = """
WITH f AS (""" + MONTHLY_FLEET_ROWS + """),
p AS (SELECT f.minutes FROM f JOIN chargevehicle c ON c.vehicle_id = f.vehicle_id WHERE c.deleted_at IS NULL),
r AS (""" + MONTHLY_RESERVED_MINUTES_SQL + """)
SELECT 'default' AS profile, {month_start} AS month_start, {month_end} AS month_end, count(*) AS vehicle_count,
       CAST(coalesce(sum(minutes), 0) AS BIGINT) AS available_minutes, (SELECT reserved_minutes FROM r) AS reserved_minutes
FROM f
UNION ALL
SELECT 'regional', {month_start}, {month_end}, count(*), CAST(coalesce(sum(minutes), 0) AS BIGINT),
       (SELECT reserved_minutes FROM r)
FROM p
"""

# A stretch begins where the vehicle becomes available or a booking ends, if no other booking holds it then.
VEHICLE_IDLE_PERIODS_SQL = """
WITH f AS (SELECT v.vehicle_id, greatest(min(v.created_at), {month_start}) AS since
           FROM vehicles v JOIN (""" + MONTHLY_FLEET_ROWS + """) m ON m.id = v.id GROUP BY v.vehicle_id),
last AS (SELECT * FROM reservations
         QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY created_at DESC, id DESC) = 1),
b AS (SELECT DISTINCT a.vehicle_id, l.reservation_start_time AS s, l.reservation_end_time AS e
      FROM last l JOIN rental_vehicles a ON a.reservation_id = l.reservation_id
      WHERE a.deleted_at IS NULL AND l.deleted_at IS NULL AND l.reservation_status IN ('CONFIRMED', 'INUSE', 'RETURNED')
        AND l.reservation_end_time > l.reservation_start_time),
c AS (SELECT vehicle_id, since AS t FROM f
      UNION SELECT b.vehicle_id, b.e FROM b JOIN f ON f.vehicle_id = b.vehicle_id WHERE b.e > f.since),
g AS (SELECT c.vehicle_id, c.t AS idle_from,
             least({month_end}, coalesce((SELECT min(b.s) FROM b WHERE b.vehicle_id = c.vehicle_id AND b.s > c.t),
                                         {month_end})) AS idle_to
      FROM c WHERE c.t < {month_end}
        AND NOT EXISTS (SELECT 1 FROM b WHERE b.vehicle_id = c.vehicle_id AND b.s <= c.t AND b.e > c.t))
SELECT vehicle_id, idle_from, idle_to, date_sub('minute', idle_from, idle_to) AS idle_minutes FROM g
"""

_HOLDING = """
SELECT * FROM (SELECT * FROM reservations
               QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY created_at DESC, id DESC) = 1) last
WHERE deleted_at IS NULL AND reservation_status IN ('CONFIRMED', 'INUSE', 'RETURNED')
  AND reservation_end_time > reservation_start_time
"""

PAYMENTS_BY_BOOKING_STATE_SQL = """
SELECT p.id AS payment_id, p.reservation_id, p.paid_at, p.amount, p.currency, r.id AS revision_id, r.reservation_status
FROM payment p LEFT JOIN (SELECT DISTINCT id, reservation_id, reservation_status, created_at FROM reservations) r
  ON r.reservation_id = p.reservation_id AND r.created_at <= p.paid_at
WHERE p.deleted_at IS NULL
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY r.created_at DESC NULLS LAST, r.id DESC NULLS LAST) = 1
"""

PEAK_VEHICLES_OUT_SQL = """
WITH b AS (SELECT a.pickup_station_id AS site, a.vehicle_id AS v, l.reservation_start_time AS s, l.reservation_end_time AS e
           FROM (""" + _HOLDING + """) l JOIN rental_vehicles a ON a.reservation_id = l.reservation_id
           WHERE a.deleted_at IS NULL AND a.pickup_station_id IS NOT NULL),
m AS (SELECT site, s AS t FROM b UNION SELECT site, e FROM b),
n AS (SELECT m.site, m.t, count(DISTINCT b.v) AS n FROM m LEFT JOIN b ON b.site = m.site AND b.s <= m.t AND b.e > m.t
      GROUP BY m.site, m.t),
p AS (SELECT site, t, n FROM n QUALIFY row_number() OVER (PARTITION BY site ORDER BY n DESC, t) = 1)
SELECT p.site AS pickup_station_id, p.n AS peak_vehicles, p.t AS peak_from, min(n.t) AS peak_to
FROM p JOIN n ON n.site = p.site AND n.t > p.t AND n.n < p.n GROUP BY p.site, p.n, p.t
"""

FLEET_ROLLUP_SQL = """
WITH f AS (""" + FLEET_RELATION_SQL + """)
SELECT 'total' AS level, CAST(NULL AS VARCHAR) AS country_name, CAST(NULL AS VARCHAR) AS model_name,
       CAST(NULL AS BIGINT) AS business_id, CAST(NULL AS BIGINT) AS location_id, CAST(NULL AS VARCHAR) AS business_name,
       CAST(NULL AS VARCHAR) AS location_name, count(*) AS vehicle_count, count(DISTINCT vehicle_row_id) AS distinct_vehicles
FROM f
UNION ALL SELECT 'country', country_name, NULL, NULL, NULL, NULL, NULL, count(*), count(DISTINCT vehicle_row_id)
FROM f GROUP BY country_name
UNION ALL SELECT 'country_model', country_name, model_name, NULL, NULL, NULL, NULL, count(*), count(DISTINCT vehicle_row_id)
FROM f GROUP BY country_name, model_name
UNION ALL SELECT 'dealer_group', country_name, NULL, business_id, NULL, business_name, NULL, count(*), count(DISTINCT vehicle_row_id)
FROM f GROUP BY country_name, business_id, business_name
UNION ALL SELECT 'dealership', country_name, NULL, business_id, location_id, business_name, location_name, count(*),
       count(DISTINCT vehicle_row_id)
FROM f GROUP BY country_name, business_id, business_name, location_id, location_name
"""

ISSUE_SURVIVAL_BY_REGION_SQL = """
WITH i AS (SELECT security_level AS region, coalesce(<STATUS> = 'Done', false) AS done, <REPORTED_ON> AS reported,
                  <UPDATED_ON> AS updated FROM issues),
w AS (SELECT region, done, date_diff('day', reported, CASE WHEN done THEN updated ELSE
             (SELECT greatest(max(reported), max(updated)) FROM i) END) AS days FROM i),
d AS (SELECT region, days, count(*) FILTER (done) AS resolved, count(*) AS n FROM w WHERE days >= 0 GROUP BY region, days),
r AS (SELECT region, days, resolved, CAST(sum(n) OVER (PARTITION BY region ORDER BY days DESC) AS BIGINT) AS at_risk FROM d)
SELECT region, days, at_risk, resolved,
       product(1 - resolved / at_risk) OVER (PARTITION BY region ORDER BY days) AS still_open
FROM r WHERE resolved > 0
"""

STREAMING_UNPAID_BOOKINGS_SQL = """
WITH b AS (SELECT reservation_id, min(created_at) AS made_at, min(created_at) + INTERVAL 72 HOURS AS deadline
           FROM reservations GROUP BY reservation_id)
SELECT * FROM b
WHERE deadline <= (SELECT max(created_at) FROM reservations)
  AND NOT EXISTS (SELECT 1 FROM payment p WHERE p.reservation_id = b.reservation_id AND p.deleted_at IS NULL
                  AND p.amount > 0 AND NOT isnan(p.amount) AND p.paid_at <= b.deadline)
"""


def booking_relation_refresh_sql(cfg: ReportConfig, run_dates: list[date]) -> str:
    """What the runs of ``run_dates`` report, from relations joined anew for every date."""
    reached = "(SELECT * FROM reservations WHERE synced_at < TIMESTAMP '{day}')"
    runs, before = [], None
    for day in sorted(run_dates):
        source = reached.format(day=day)
        facts = render(BOOKING_FACTS_SQL, replace(cfg, as_of=day)).replace("FROM reservations", f"FROM {source}")
        known = f"(SELECT count(*) FROM {reached.format(day=before[0])} k)" if before else "0"
        added, removed = ((f"(SELECT count(*) FROM (({facts}) EXCEPT ALL ({before[1]})) a)",
                           f"(SELECT count(*) FROM (({before[1]}) EXCEPT ALL ({facts})) g)") if before
                          else (f"(SELECT count(*) FROM ({facts}) a)", "CAST(0 AS BIGINT)"))
        runs.append(f"SELECT DATE '{day}' AS run_date, (SELECT count(*) FROM {source} s) - {known} AS new_revisions, "
                    f"{added} AS added_rows, {removed} AS removed_rows, (SELECT count(*) FROM ({facts}) t) AS total_rows")
        before = day, facts
    return "\nUNION ALL ".join(runs)
