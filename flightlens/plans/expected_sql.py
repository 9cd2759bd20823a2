"""Plain-SQL statements of what the warehouse, feature and report tables hold.

Each ``<TABLE>_SQL`` constant is a standalone DuckDB query over the feed
tables registered as views under their own names (``traveler``,
``member_lvl``, ``booking``, ``ticket``, ``checkin``,
``flight_leg_snapshot``, ``ref_geo``). They are written independently of the
Spark code, row by row and with explicit orderings, and serve as the
expected results in the test suite. Shared steps are composed from the
``_CTE`` fragments below.
"""

from __future__ import annotations

# Dates are yyyy-MM-dd text; anything else parses to null.
_DATE = "try_strptime({c}, '%Y-%m-%d')::DATE"

_FACT_BOOKING_CTE = """
fb_check AS (
  SELECT count(*) FILTER (WHERE pnr IS NULL) AS bad_pnr,
         count(*) FILTER (WHERE NOT coalesce(pnr_creation_dt <= '2014-07-31', false)) AS bad_dt,
         count(*) AS n
  FROM booking),
fact_booking AS (
  SELECT pnr, pnr_creation_dt, cust_id, bk_active_tm, bk_inactive_tm, flt_num, carrier_cd,
         flt_leg_dprt_dt, flt_leg_dprt_tm, flt_leg_arrv_tm, sch_leg_orig_cd, sch_leg_dest_cd,
         cabin, "class", num_pax, action_cd, seg_num, conn_next, conn_prev,
         carrier_cd || CAST(flt_num AS VARCHAR) || flt_leg_dprt_dt || sch_leg_orig_cd
           || sch_leg_dest_cd AS flight_leg_id,
         cust_id || pnr || pnr_creation_dt || flt_leg_dprt_dt || sch_leg_orig_cd
           || sch_leg_dest_cd AS psj_id
  FROM booking, fb_check
  WHERE fb_check.bad_pnr = 0
    AND (fb_check.n = 0 OR fb_check.bad_dt::DOUBLE / fb_check.n < 0.001))"""

_DIM_CUSTOMER_CTE = """
dc_fixed AS (
  SELECT cust_id, birth_yyyy, birth_mm,
         CASE WHEN birth_dd BETWEEN 1 AND 31 OR birth_dd IS NULL THEN birth_dd END AS birth_dd,
         coalesce(gender_cd, 'NA') AS gender
  FROM traveler),
dc_check AS (
  SELECT count(*) FILTER (WHERE NOT coalesce(birth_mm BETWEEN 1 AND 12 OR birth_mm IS NULL, false))
       + count(*) FILTER (WHERE NOT coalesce(birth_dd BETWEEN 1 AND 31 OR birth_dd IS NULL, false)) AS bad
  FROM dc_fixed),
dim_customer AS (
  SELECT cust_id, birth_yyyy, birth_mm, birth_dd, gender FROM dc_fixed, dc_check WHERE bad = 0)"""

_CUSTOMER_MASTER_CTE = _DIM_CUSTOMER_CTE + """,
customer_master AS (
  SELECT c.cust_id, c.birth_yyyy, c.birth_mm, c.birth_dd, c.gender, m.curr_lvl, m.enroll_dt
  FROM dim_customer c LEFT JOIN member_lvl m ON c.cust_id = m.cust_id)"""

_PROFILE_CTE = _CUSTOMER_MASTER_CTE + """,
profile AS (
  SELECT cust_id, curr_lvl AS cmstr_tier_now,
         CAST(DATE '2014-07-31' - """ + _DATE.format(c="enroll_dt") + """ AS INTEGER) AS cmcnt_days_enroll_now,
         CAST(2014 - birth_yyyy AS BIGINT) AS cmint_age_now,
         gender AS cmstr_gender_cd
  FROM customer_master)"""

_FLIGHT_MASTER_CTE = """
dim_flight_leg AS (
  SELECT *, carrier_cd || flt_num || flt_leg_dprt_dt || sch_leg_orig_cd || sch_leg_dest_cd
              AS flight_leg_id
  FROM flight_leg_snapshot),
fm_geo AS (
  SELECT l.*,
         o.location_desc, o.location_type, o.city_cd, o.city_desc, o.country_cd, o.country_desc,
         o.latitude, o.longitude, o.region_cd, o.geog_cd, o.time_zone_cd, o.subregion_desc,
         l.sch_leg_dest_cd AS location_id,
         d.location_desc AS location_desc_dest, d.location_type AS location_type_dest,
         d.city_cd AS city_cd_dest, d.city_desc AS city_desc_dest, d.country_cd AS country_cd_dest,
         d.country_desc AS country_desc_dest, d.latitude AS latitude_dest,
         d.longitude AS longitude_dest, d.region_cd AS region_cd_dest, d.geog_cd AS geog_cd_dest,
         d.time_zone_cd AS time_zone_cd_dest, d.subregion_desc AS subregion_desc_dest
  FROM dim_flight_leg l
  LEFT JOIN ref_geo o ON l.sch_leg_orig_cd = o.location_id
  LEFT JOIN ref_geo d ON l.sch_leg_dest_cd = d.location_id),
fm_dist AS (
  SELECT *, 2 * 3960 * asin(sqrt(
            pow(sin((latitude::DOUBLE - latitude_dest::DOUBLE) * 3.14159 / 180 / 2), 2)
            + cos(latitude::DOUBLE * 3.14159 / 180) * cos(latitude_dest::DOUBLE * 3.14159 / 180)
              * pow(sin((longitude::DOUBLE - longitude_dest::DOUBLE) * 3.14159 / 180 / 2), 2)))
            AS orig_dest_dist
  FROM fm_geo),
flight_master AS (
  SELECT *, CASE WHEN orig_dest_dist > 3000 THEN 'L' ELSE 'S' END AS haul_type,
         substring(flt_leg_dprt_tm, 12, 2) AS flt_leg_dprt_hr
  FROM fm_dist)"""

_SEGMENT_MASTER_CTE = _FACT_BOOKING_CTE + """,
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY psj_id ORDER BY
      bk_inactive_tm DESC NULLS LAST, bk_active_tm DESC NULLS LAST, pnr DESC NULLS LAST,
      pnr_creation_dt DESC NULLS LAST, cust_id DESC NULLS LAST, flt_num DESC NULLS LAST,
      carrier_cd DESC NULLS LAST, flt_leg_dprt_dt DESC NULLS LAST, flt_leg_dprt_tm DESC NULLS LAST,
      flt_leg_arrv_tm DESC NULLS LAST, sch_leg_orig_cd DESC NULLS LAST,
      sch_leg_dest_cd DESC NULLS LAST, cabin DESC NULLS LAST, "class" DESC NULLS LAST,
      num_pax DESC NULLS LAST, action_cd DESC NULLS LAST, seg_num DESC NULLS LAST,
      conn_next DESC NULLS LAST, conn_prev DESC NULLS LAST, flight_leg_id DESC NULLS LAST) AS rn
    FROM fact_booking) WHERE rn = 1),
segment_master AS (
  SELECT l.*, t.tkt_num, t.issued_dt, t.rev_update_dt, t.coupon_num, t.point_of_issue_cd,
         t.pos_country_cd, t.rev_tkt_ind, t.mktg_flt_num, t.rev_amt, t.fuel_surcharge_amt,
         c.ckin_seq_num, c.ckin_pax_num, c.seat, c.ckin_tm, c.ckin_source,
         """ + _DATE.format(c="l.flt_leg_dprt_dt") + """ AS flt_leg_dprt_ts,
         (c.ckin_seq_num IS NOT NULL OR c.ckin_tm IS NOT NULL OR c.seat IS NOT NULL) AS travel_flag,
         """ + _DATE.format(c="l.flt_leg_dprt_dt") + """ > DATE '2013-07-31' AS ind_flt_leg_dprt_p1y
  FROM latest l
  LEFT JOIN ticket t ON l.cust_id = t.cust_id AND l.pnr = t.pnr
    AND l.pnr_creation_dt = t.pnr_creation_dt AND l.flt_leg_dprt_dt = t.flt_leg_dprt_dt
    AND l.sch_leg_orig_cd = t.sch_leg_orig_cd AND l.sch_leg_dest_cd = t.sch_leg_dest_cd
  LEFT JOIN checkin c ON l.cust_id = c.cust_id AND l.pnr = c.pnr
    AND l.pnr_creation_dt = c.pnr_creation_dt AND l.sch_leg_orig_cd = c.sch_leg_orig_cd
    AND l.flt_leg_dprt_dt = c.flt_leg_dprt_dt AND l.flt_num = c.flt_num)"""

_FLOWN_CTE = _SEGMENT_MASTER_CTE + "," + _FLIGHT_MASTER_CTE + """,
flown AS (
  SELECT s.*, f.haul_type, f.dprt_delay_ind
  FROM segment_master s LEFT JOIN flight_master f ON s.flight_leg_id = f.flight_leg_id
  WHERE s.travel_flag),
trip_rows AS (
  SELECT *, count(*) OVER (PARTITION BY cust_id, pnr, pnr_creation_dt) AS n_rows,
         row_number() OVER (PARTITION BY cust_id, pnr, pnr_creation_dt ORDER BY
           flt_leg_dprt_tm DESC NULLS LAST, psj_id DESC NULLS LAST,
           sch_leg_orig_cd DESC NULLS LAST, sch_leg_dest_cd DESC NULLS LAST) AS rn_last,
         min(flt_leg_dprt_ts) OVER (PARTITION BY cust_id, pnr, pnr_creation_dt) AS first_dt
  FROM flown),
trip_summary AS (
  SELECT cust_id, pnr, pnr_creation_dt,
         CASE WHEN n_rows > 1 THEN sch_leg_orig_cd ELSE sch_leg_dest_cd END AS pnrstr_dst_cd,
         first_dt AS pnrdat_1st_flt_dt,
         CAST(first_dt - """ + _DATE.format(c="pnr_creation_dt") + """ AS INTEGER) AS pnrday_lead_bkg_flt
  FROM trip_rows WHERE rn_last = 1),
ctf_base AS (
  SELECT cust_id,
    sum(CASE WHEN ind_flt_leg_dprt_p1y THEN 1.0 ELSE 0.0 END)::DOUBLE AS cmcnt_seg_tvl_p1y,
    sum(CASE WHEN ind_flt_leg_dprt_p1y THEN rev_amt::DOUBLE ELSE 0.0 END)::DOUBLE AS cmsum_rev_tvl_p1y,
    sum(CASE WHEN ind_flt_leg_dprt_p1y AND haul_type = 'L' THEN 1.0 ELSE 0.0 END)::DOUBLE
      AS cmcnt_lh_seg_tvl_p1y,
    sum(CASE WHEN ind_flt_leg_dprt_p1y THEN dprt_delay_ind::DOUBLE ELSE 0.0 END)::DOUBLE
      AS cmcnt_seg_depdly_p1y,
    max(flt_leg_dprt_ts) AS cmdat_seg_tvl_last
  FROM flown GROUP BY cust_id),
ctf_last5 AS (
  SELECT cust_id, CAST(sum(dprt_delay_ind) AS BIGINT) AS cmcnt_seg_depdly_l5s FROM (
    SELECT cust_id, dprt_delay_ind, row_number() OVER (PARTITION BY cust_id ORDER BY
      flt_leg_dprt_tm DESC NULLS LAST, psj_id DESC NULLS LAST, dprt_delay_ind DESC NULLS LAST) AS rn
    FROM flown) WHERE rn <= 5 GROUP BY cust_id),
ctf_dst AS (
  SELECT cust_id, pnrstr_dst_cd AS cmstr_mf_dst_cd FROM (
    SELECT cust_id, pnrstr_dst_cd, row_number() OVER (PARTITION BY cust_id
      ORDER BY count(*) DESC, pnrstr_dst_cd ASC) AS rn
    FROM trip_summary WHERE pnrstr_dst_cd IS NOT NULL GROUP BY cust_id, pnrstr_dst_cd)
  WHERE rn = 1),
ctf_lead AS (
  SELECT cust_id, avg(pnrday_lead_bkg_flt)::DOUBLE AS cmavg_lead_bkg_flt
  FROM trip_summary GROUP BY cust_id),
customer_travel_features AS (
  SELECT b.cust_id, cmcnt_seg_tvl_p1y, cmsum_rev_tvl_p1y, cmcnt_lh_seg_tvl_p1y, cmcnt_seg_depdly_p1y,
         cmcnt_seg_depdly_l5s, cmdat_seg_tvl_last,
         cmcnt_lh_seg_tvl_p1y / nullif(cmcnt_seg_tvl_p1y, 0) AS cmpct_lh_seg_tvl_p1y,
         CAST(DATE '2014-07-31' - cmdat_seg_tvl_last AS INTEGER) AS cmcnt_days_last_flt,
         cmstr_mf_dst_cd, cmavg_lead_bkg_flt
  FROM ctf_base b LEFT JOIN ctf_last5 USING (cust_id) LEFT JOIN ctf_dst USING (cust_id)
  LEFT JOIN ctf_lead USING (cust_id))"""

_TREATED_CTE = _FLOWN_CTE + "," + _PROFILE_CTE + """,
joined AS (
  SELECT p.*, t.* EXCLUDE (cust_id)
  FROM profile p LEFT JOIN customer_travel_features t ON p.cust_id = t.cust_id),
treated AS (
  SELECT cust_id, cmstr_tier_now, cmcnt_days_enroll_now, cmstr_gender_cd, cmcnt_seg_depdly_p1y,
         cmcnt_seg_depdly_l5s, cmdat_seg_tvl_last, cmpct_lh_seg_tvl_p1y, cmcnt_days_last_flt,
         cmstr_mf_dst_cd, cmavg_lead_bkg_flt,
         (SELECT avg(cmint_age_now)::DOUBLE FROM joined) AS cmint_avg_age_now,
         CASE WHEN cmstr_gender_cd = 'F' THEN 1 ELSE 0 END AS cmind_gender_f,
         CASE WHEN cmstr_gender_cd = 'M' THEN 1 ELSE 0 END AS cmind_gender_m,
         CASE WHEN cmstr_tier_now = '0' THEN 1 ELSE 0 END AS cmind_tier0_now,
         CASE WHEN cmstr_tier_now = '1' THEN 1 ELSE 0 END AS cmind_tier1_now,
         CASE WHEN cmstr_tier_now = '2' THEN 1 ELSE 0 END AS cmind_tier2_now,
         CASE WHEN cmstr_tier_now = '3' THEN 1 ELSE 0 END AS cmind_tier3_now,
         coalesce(cmint_age_now::DOUBLE, (SELECT avg(cmint_age_now)::DOUBLE FROM joined))
           AS cmint_age_now,
         coalesce(cmcnt_seg_tvl_p1y, 0.0) AS cmcnt_seg_tvl_p1y,
         coalesce(cmcnt_lh_seg_tvl_p1y, 0.0) AS cmcnt_lh_seg_tvl_p1y,
         coalesce(cmsum_rev_tvl_p1y, 0.0) AS cmsum_rev_tvl_p1y
  FROM joined)"""


def _with(cte: str, select: str) -> str:
    return "WITH " + cte.strip() + "\n" + select.strip()


DIM_CUSTOMER_SQL = _with(_DIM_CUSTOMER_CTE, "SELECT * FROM dim_customer")
DIM_MEMBER_SQL = "SELECT cust_id, curr_lvl, enroll_dt FROM member_lvl"
DIM_GEO_SQL = "SELECT * FROM ref_geo"
DIM_FLIGHT_LEG_SQL = _with(_FLIGHT_MASTER_CTE, "SELECT * FROM dim_flight_leg")
FACT_BOOKING_SQL = _with(_FACT_BOOKING_CTE, "SELECT * FROM fact_booking")
FACT_TICKET_SQL = """
SELECT tkt_num, issued_dt, rev_update_dt, coupon_num, point_of_issue_cd, pos_country_cd,
       rev_tkt_ind, mktg_flt_num, sch_leg_orig_cd, sch_leg_dest_cd, flt_leg_dprt_dt, rev_amt,
       fuel_surcharge_amt, cust_id, pnr, pnr_creation_dt
FROM ticket"""
FACT_CHECKIN_SQL = """
SELECT flt_leg_dprt_dt, flt_num, sch_leg_orig_cd, ckin_seq_num, ckin_pax_num, seat, ckin_tm,
       ckin_source, cust_id, pnr, pnr_creation_dt
FROM checkin"""
CUSTOMER_MASTER_SQL = _with(_CUSTOMER_MASTER_CTE, "SELECT * FROM customer_master")
FLIGHT_MASTER_SQL = _with(_FLIGHT_MASTER_CTE, "SELECT * FROM flight_master")
SEGMENT_MASTER_SQL = _with(_SEGMENT_MASTER_CTE, "SELECT * FROM segment_master")
CUSTOMER_PROFILE_FEATURES_SQL = _with(_PROFILE_CTE, "SELECT * FROM profile")
TRIP_SUMMARY_SQL = _with(_FLOWN_CTE, "SELECT * FROM trip_summary")
CUSTOMER_TRAVEL_FEATURES_SQL = _with(_FLOWN_CTE, "SELECT * FROM customer_travel_features")
CUSTOMER_FEATURES_JOINED_SQL = _with(_TREATED_CTE, "SELECT * FROM joined")
CUSTOMER_FEATURES_TREATED_SQL = _with(_TREATED_CTE, "SELECT * FROM treated")

PNR_FEATURES_SQL = _with(_SEGMENT_MASTER_CTE, """
SELECT pnr, pnr_creation_dt, count(*) FILTER (WHERE travel_flag)::DOUBLE AS pnrcnt_seg_tvl,
       count(DISTINCT cust_id) AS pnrcnt_uniq_cm
FROM segment_master GROUP BY pnr, pnr_creation_dt""")

STATION_FEATURES_SQL = _with(_FLIGHT_MASTER_CTE + """,
sf AS (SELECT *, """ + _DATE.format(c="flt_leg_dprt_dt") + """ AS d FROM flight_master),
daily AS (
  SELECT sch_leg_orig_cd, flt_leg_dprt_dt,
         count(*) FILTER (WHERE NOT coalesce(dprt_delay_minutes > 0, false))::DOUBLE
           / nullif(count(flight_leg_id), 0) AS rate
  FROM sf WHERE CAST(d + INTERVAL 3 MONTH AS DATE) > DATE '2014-07-31'
  GROUP BY sch_leg_orig_cd, flt_leg_dprt_dt),
punc AS (SELECT sch_leg_orig_cd, avg(rate) AS depstnavg_daily_punc FROM daily GROUP BY 1),
main AS (
  SELECT sch_leg_orig_cd,
    avg(dprt_delay_minutes) FILTER (WHERE d + 7 > DATE '2014-07-31' AND haul_type = 'L')::DOUBLE
      AS depstnavg_lh_dly_mins_p1w,
    avg(dprt_delay_minutes) FILTER (WHERE d + 7 > DATE '2014-07-31' AND haul_type = 'S')::DOUBLE
      AS depstnavg_sh_dly_mins_p1w,
    CAST(sum(1.0) FILTER (WHERE CAST(d + INTERVAL 1 MONTH AS DATE) > DATE '2014-07-31'
                          AND dprt_delay_minutes > 180) AS DOUBLE) AS depstncnt_dly_3hr_p1m
  FROM sf GROUP BY sch_leg_orig_cd)""", """
SELECT m.*, p.depstnavg_daily_punc
FROM main m LEFT JOIN punc p ON m.sch_leg_orig_cd IS NOT DISTINCT FROM p.sch_leg_orig_cd""")

RECENT_ENROLLMENTS_SQL = _with(_PROFILE_CTE, """
SELECT count(*) FILTER (WHERE cmcnt_days_enroll_now / 365 < 3) AS n_customers FROM profile""")

TIER_SUMMARY_SQL = _with(_PROFILE_CTE, """
SELECT cmstr_tier_now, avg(cmint_age_now)::DOUBLE AS tieravg_age_now,
       avg(cmcnt_days_enroll_now / 365)::DOUBLE AS tieravg_years_enroll_now
FROM profile GROUP BY cmstr_tier_now""")

EARLIEST_MEMBERS_SQL = """
SELECT cust_id, curr_lvl, enroll_dt FROM member_lvl
WHERE try_strptime(enroll_dt, '%Y-%m-%d') IS NOT NULL
ORDER BY try_strptime(enroll_dt, '%Y-%m-%d'), cust_id NULLS FIRST, curr_lvl NULLS FIRST
LIMIT 1"""

STATION_LOCATIONS_SQL = """
SELECT s.station_cd, g.city_desc, g.country_desc
FROM (SELECT DISTINCT sch_leg_orig_cd AS station_cd FROM flight_leg_snapshot
      WHERE sch_leg_orig_cd IS NOT NULL) s
LEFT JOIN ref_geo g ON s.station_cd = g.location_id"""

ROUTE_DISTANCES_SQL = _with(_FLIGHT_MASTER_CTE, """
SELECT sch_leg_orig_cd, sch_leg_dest_cd, any_value(orig_dest_dist) AS orig_dest_dist,
       any_value(haul_type) AS haul_type, count(*) AS n_legs
FROM flight_master WHERE sch_leg_orig_cd IS NOT NULL AND sch_leg_dest_cd IS NOT NULL
GROUP BY 1, 2""")

TIER_TRAVEL_SUMMARY_SQL = _with(_TREATED_CTE, """
SELECT cmstr_tier_now, count(*) AS n_rows, avg(cmcnt_seg_tvl_p1y) AS avg_seg_tvl_p1y,
       avg(cmcnt_lh_seg_tvl_p1y) AS avg_lh_seg_tvl_p1y, avg(cmsum_rev_tvl_p1y) AS avg_rev_tvl_p1y
FROM treated GROUP BY 1""")

ROUTE_PERFORMANCE_SQL = _with(_FLIGHT_MASTER_CTE, """
SELECT sch_leg_orig_cd, sch_leg_dest_cd, count(*) AS n_legs,
       count(*) FILTER (WHERE cnxl_ind = 1) AS n_cancelled,
       avg(dprt_delay_minutes)::DOUBLE AS avg_delay_minutes,
       count(*) FILTER (WHERE NOT coalesce(dprt_delay_minutes > 0, false))::DOUBLE / count(*)
         AS on_time_share,
       max(haul_type) AS haul_type
FROM flight_master
WHERE """ + _DATE.format(c="flt_leg_dprt_dt") + """ <= DATE '2014-07-31'
GROUP BY 1, 2""")

ROUTE_REVENUE_P1Y_SQL = _with(_SEGMENT_MASTER_CTE, """
SELECT sch_leg_orig_cd, sch_leg_dest_cd, count(*) AS n_segments,
       count(DISTINCT cust_id) AS n_customers, sum(rev_amt::DOUBLE) AS revenue
FROM segment_master WHERE travel_flag AND ind_flt_leg_dprt_p1y GROUP BY 1, 2""")

TOP_CUSTOMERS_BY_REVENUE_SQL = _with(_FLOWN_CTE, """
SELECT CAST(row_number() OVER (ORDER BY cmsum_rev_tvl_p1y DESC, cust_id) AS INTEGER) AS rank,
       cust_id, cmsum_rev_tvl_p1y, cmcnt_seg_tvl_p1y
FROM customer_travel_features WHERE cmsum_rev_tvl_p1y IS NOT NULL
ORDER BY cmsum_rev_tvl_p1y DESC, cust_id LIMIT 100""")

NO_SHOW_RATE_BY_STATION_SQL = _with(_SEGMENT_MASTER_CTE, """
SELECT sch_leg_orig_cd, count(*) AS n_segments, count(*) FILTER (WHERE NOT travel_flag) AS n_not_flown,
       count(*) FILTER (WHERE NOT travel_flag)::DOUBLE / count(*) AS no_show_rate
FROM segment_master
WHERE flt_leg_dprt_ts <= DATE '2014-07-31' AND action_cd IS DISTINCT FROM 'XX'
GROUP BY 1""")

CHECKIN_CHANNEL_BY_TIER_SQL = _with(_SEGMENT_MASTER_CTE, """
SELECT m.curr_lvl, s.ckin_source, count(*) AS n_segments
FROM segment_master s LEFT JOIN member_lvl m ON s.cust_id = m.cust_id
WHERE s.travel_flag GROUP BY 1, 2""")

MONTHLY_STATION_PUNCTUALITY_SQL = """
SELECT sch_leg_orig_cd, strftime(d, '%Y-%m') AS month, count(*) AS n_legs,
       count(*) FILTER (WHERE dprt_delay_minutes > 0) AS n_late,
       1 - count(*) FILTER (WHERE dprt_delay_minutes > 0)::DOUBLE / count(*) AS on_time_share
FROM (SELECT *, """ + _DATE.format(c="flt_leg_dprt_dt") + """ AS d FROM flight_leg_snapshot)
WHERE d <= DATE '2014-07-31' GROUP BY 1, 2"""

LEAD_TIME_HISTOGRAM_SQL = _with(_FLOWN_CTE, """
SELECT CAST(floor(pnrday_lead_bkg_flt / 7) * 7 AS INTEGER) AS bin_lower, count(*) AS n_trips
FROM trip_summary GROUP BY 1""")

PNR_PARTY_SIZE_DISTRIBUTION_SQL = _with(_SEGMENT_MASTER_CTE + """,
pf AS (
  SELECT pnr, pnr_creation_dt, count(*) FILTER (WHERE travel_flag)::DOUBLE AS pnrcnt_seg_tvl,
         count(DISTINCT cust_id) AS pnrcnt_uniq_cm
  FROM segment_master GROUP BY pnr, pnr_creation_dt)""", """
SELECT pnrcnt_uniq_cm, count(*) AS n_reservations, sum(pnrcnt_seg_tvl) AS flown_segments
FROM pf GROUP BY 1""")

LAPSED_CUSTOMERS_SQL = _with(_FLOWN_CTE, """
SELECT cust_id, cmdat_seg_tvl_last, cmcnt_days_last_flt
FROM customer_travel_features WHERE cmcnt_seg_tvl_p1y = 0""")

LOAD_FACTOR_BY_ROUTE_MONTH_SQL = """
SELECT sch_leg_orig_cd, sch_leg_dest_cd, strftime(d, '%Y-%m') AS month, count(*) AS n_legs,
       sum(pax_cnt) AS pax, sum(seat_cnt) AS seats,
       sum(pax_cnt)::DOUBLE / nullif(sum(seat_cnt), 0) AS load_factor
FROM (SELECT *, """ + _DATE.format(c="flt_leg_dprt_dt") + """ AS d FROM flight_leg_snapshot)
WHERE d <= DATE '2014-07-31' AND cnxl_ind IS DISTINCT FROM 1
  AND pax_cnt IS NOT NULL AND seat_cnt IS NOT NULL
GROUP BY 1, 2, 3"""

DELAY_BY_DEPARTURE_HOUR_SQL = _with(_FLIGHT_MASTER_CTE, """
SELECT flt_leg_dprt_hr, count(*) AS n_legs, avg(dprt_delay_minutes)::DOUBLE AS avg_delay_minutes,
       avg(dprt_delay_ind)::DOUBLE AS delayed_share
FROM flight_master WHERE dprt_delay_minutes IS NOT NULL GROUP BY 1""")

CONNECTION_SHARE_BY_STATION_SQL = _with(_SEGMENT_MASTER_CTE, """
SELECT sch_leg_dest_cd, count(*) AS n_segments, count(*) FILTER (WHERE conn_next = 1) AS n_connecting,
       count(*) FILTER (WHERE conn_next = 1)::DOUBLE / count(*) AS connecting_share
FROM segment_master GROUP BY 1""")

CUSTOMER_REVENUE_SHARE_SQL = _with(_FLOWN_CTE + """,
r AS (
  SELECT cust_id, cmsum_rev_tvl_p1y AS rev,
         row_number() OVER (ORDER BY cmsum_rev_tvl_p1y DESC, cust_id) AS r,
         count(*) OVER () AS n, sum(cmsum_rev_tvl_p1y) OVER () AS total
  FROM customer_travel_features WHERE cmsum_rev_tvl_p1y IS NOT NULL)""", """
SELECT CAST(ceil(10.0 * r / n) AS INTEGER) AS decile, count(*) AS n_customers, sum(rev) AS revenue,
       sum(rev) / nullif(any_value(total), 0) AS revenue_share
FROM r GROUP BY 1""")

BOOKING_VERSION_CHURN_SQL = _with(_SEGMENT_MASTER_CTE + """,
counts AS (SELECT psj_id, count(*) AS n_versions FROM fact_booking
           WHERE psj_id IS NOT NULL GROUP BY psj_id)""", """
SELECT c.n_versions, count(*) AS n_segments,
       avg(CASE WHEN l.action_cd = 'XX' THEN 1.0 ELSE 0.0 END)::DOUBLE AS cancelled_share
FROM counts c JOIN latest l ON c.psj_id = l.psj_id GROUP BY 1""")

TICKET_KEY_CHECK_SQL = """
SELECT sum(n)::BIGINT AS rows, count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS repeated_keys,
       sum(n) = count(*) AS is_key
FROM (SELECT count(*) AS n FROM ticket
      GROUP BY cust_id, pnr, pnr_creation_dt, flt_leg_dprt_dt, sch_leg_orig_cd, sch_leg_dest_cd)"""

DUPLICATE_TICKET_KEYS_SQL = """
SELECT cust_id, pnr, pnr_creation_dt, flt_leg_dprt_dt, sch_leg_orig_cd, sch_leg_dest_cd,
       count(*) AS n_rows, count(DISTINCT ticket) AS n_distinct_rows,
       sum(rev_amt::DOUBLE) AS total_rev_amt
FROM ticket
GROUP BY cust_id, pnr, pnr_creation_dt, flt_leg_dprt_dt, sch_leg_orig_cd, sch_leg_dest_cd
HAVING count(*) > 1"""

MISSING_RATES_SQL = """
UNPIVOT (SELECT count(*) AS rows,
  count(*) FILTER (WHERE pnr IS NULL) AS pnr, count(*) FILTER (WHERE pnr_creation_dt IS NULL) AS pnr_creation_dt,
  count(*) FILTER (WHERE cust_id IS NULL) AS cust_id, count(*) FILTER (WHERE bk_active_tm IS NULL) AS bk_active_tm,
  count(*) FILTER (WHERE bk_inactive_tm IS NULL) AS bk_inactive_tm, count(*) FILTER (WHERE flt_num IS NULL) AS flt_num,
  count(*) FILTER (WHERE carrier_cd IS NULL) AS carrier_cd, count(*) FILTER (WHERE flt_leg_dprt_dt IS NULL) AS flt_leg_dprt_dt,
  count(*) FILTER (WHERE flt_leg_dprt_tm IS NULL) AS flt_leg_dprt_tm, count(*) FILTER (WHERE flt_leg_arrv_tm IS NULL) AS flt_leg_arrv_tm,
  count(*) FILTER (WHERE sch_leg_orig_cd IS NULL) AS sch_leg_orig_cd, count(*) FILTER (WHERE sch_leg_dest_cd IS NULL) AS sch_leg_dest_cd,
  count(*) FILTER (WHERE cabin IS NULL) AS cabin, count(*) FILTER (WHERE "class" IS NULL) AS "class",
  count(*) FILTER (WHERE num_pax IS NULL) AS num_pax, count(*) FILTER (WHERE action_cd IS NULL) AS action_cd,
  count(*) FILTER (WHERE seg_num IS NULL) AS seg_num, count(*) FILTER (WHERE conn_next IS NULL) AS conn_next,
  count(*) FILTER (WHERE conn_prev IS NULL) AS conn_prev
  FROM booking)
ON COLUMNS(* EXCLUDE (rows)) INTO NAME column_name VALUE missing"""

MISSING_RATES_SQL = f"""
SELECT column_name, rows, missing, 100.0 * missing / nullif(rows, 0) AS missing_pct
FROM ({MISSING_RATES_SQL.strip()})"""

ORPHAN_STATION_CODES_SQL = """
WITH codes AS (
  SELECT sch_leg_orig_cd AS c FROM flight_leg_snapshot UNION SELECT sch_leg_dest_cd FROM flight_leg_snapshot
  UNION SELECT sch_leg_orig_cd FROM booking UNION SELECT sch_leg_dest_cd FROM booking),
orphans AS (SELECT c FROM codes WHERE c IS NOT NULL AND c NOT IN (SELECT location_id FROM ref_geo))
SELECT c AS station_cd,
  (SELECT count(*) FROM flight_leg_snapshot l WHERE l.sch_leg_orig_cd = c OR l.sch_leg_dest_cd = c)
    AS leg_rows,
  (SELECT count(*) FROM booking b WHERE b.sch_leg_orig_cd = c OR b.sch_leg_dest_cd = c) AS booking_rows
FROM orphans"""

LEG_SNAPSHOT_CONFLICTS_SQL = _with(_FLIGHT_MASTER_CTE, """
SELECT flight_leg_id, count(*) AS n_rows,
       count(DISTINCT dprt_delay_minutes) + max(CASE WHEN dprt_delay_minutes IS NULL THEN 1 ELSE 0 END)
         AS n_delay_values,
       min(dprt_delay_minutes) AS min_delay, max(dprt_delay_minutes) AS max_delay
FROM dim_flight_leg WHERE flight_leg_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2""")

CHECKIN_SOURCE_RANKING_SQL = """
SELECT ckin_source, n_rows, n_rows::DOUBLE / sum(n_rows) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n_rows DESC, ckin_source ASC NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT ckin_source, count(*) AS n_rows FROM checkin GROUP BY 1)"""

GENDER_INDICATOR_CROSSCHECK_SQL = _with(_TREATED_CTE, """
SELECT cmstr_gender_cd, cmind_gender_f, cmind_gender_m, count(*) AS n_rows FROM treated GROUP BY 1, 2, 3""")

TIER_INDICATOR_CROSSCHECK_SQL = _with(_TREATED_CTE, """
SELECT cmstr_tier_now, cmind_tier0_now, cmind_tier1_now, cmind_tier2_now, cmind_tier3_now,
       count(*) AS n_rows
FROM treated GROUP BY 1, 2, 3, 4, 5""")

BINNED_HISTOGRAM_SQL = _with(_TREATED_CTE, """
SELECT 'cmcnt_seg_tvl_p1y' AS column_name, floor(cmcnt_seg_tvl_p1y / 10) * 10 AS bin_lower,
       count(*) AS n_rows FROM treated GROUP BY 2
UNION ALL
SELECT 'cmsum_rev_tvl_p1y', floor(cmsum_rev_tvl_p1y / 50) * 50, count(*) FROM treated GROUP BY 2""")

VALUE_HISTOGRAM_SQL = _with(_TREATED_CTE + """,
long AS (
  SELECT 'cmind_gender_f' AS column_name, cmind_gender_f AS value FROM treated
  UNION ALL SELECT 'cmind_gender_m', cmind_gender_m FROM treated
  UNION ALL SELECT 'cmind_tier0_now', cmind_tier0_now FROM treated
  UNION ALL SELECT 'cmind_tier1_now', cmind_tier1_now FROM treated
  UNION ALL SELECT 'cmind_tier2_now', cmind_tier2_now FROM treated
  UNION ALL SELECT 'cmind_tier3_now', cmind_tier3_now FROM treated)""", """
SELECT column_name, value, count(*) AS n_rows,
       count(*)::DOUBLE / (SELECT count(*) FROM treated) AS share
FROM long GROUP BY 1, 2""")

FEED_RULE_REPORT_SQL = """
WITH t AS (SELECT count(*) AS n,
    count(*) FILTER (WHERE birth_dd NOT BETWEEN 1 AND 31) AS fix_dd,
    count(*) FILTER (WHERE NOT coalesce(birth_mm BETWEEN 1 AND 12 OR birth_mm IS NULL, false)) AS bad_mm,
    count(*) FILTER (WHERE NOT coalesce(
        CASE WHEN birth_dd BETWEEN 1 AND 31 THEN birth_dd END BETWEEN 1 AND 31
        OR CASE WHEN birth_dd BETWEEN 1 AND 31 THEN birth_dd END IS NULL, false)) AS bad_dd
  FROM traveler),
b AS (SELECT count(*) AS n, count(*) FILTER (WHERE pnr IS NULL) AS bad_pnr,
    count(*) FILTER (WHERE NOT coalesce(pnr_creation_dt <= '2014-07-31', false)) AS bad_dt
  FROM booking)
SELECT 'traveler' AS table_name, 'fix_birth_dd' AS check_name, n AS rows, fix_dd AS violations,
       fix_dd::DOUBLE / nullif(n, 0) AS rate, false AS failed FROM t
UNION ALL SELECT 'traveler', 'rule_birth_mm', n, bad_mm, bad_mm::DOUBLE / nullif(n, 0), bad_mm > 0 FROM t
UNION ALL SELECT 'traveler', 'rule_birth_dd', n, bad_dd, bad_dd::DOUBLE / nullif(n, 0), bad_dd > 0 FROM t
UNION ALL SELECT 'booking', 'rule_pnr', n, bad_pnr, bad_pnr::DOUBLE / nullif(n, 0), bad_pnr > 0 FROM b
UNION ALL SELECT 'booking', 'rule_pnr_dt', n, bad_dt, bad_dt::DOUBLE / nullif(n, 0),
       coalesce(bad_dt::DOUBLE / nullif(n, 0) >= 0.001, false) FROM b"""

FEED_RECONCILIATION_SQL = _with(_FACT_BOOKING_CTE + """,
segs AS (SELECT psj_id, any_value(cust_id) AS cust_id, any_value(pnr) AS pnr,
                any_value(pnr_creation_dt) AS pnr_creation_dt, any_value(flt_leg_dprt_dt) AS flt_leg_dprt_dt,
                any_value(sch_leg_orig_cd) AS sch_leg_orig_cd, any_value(sch_leg_dest_cd) AS sch_leg_dest_cd
         FROM fact_booking WHERE psj_id IS NOT NULL GROUP BY psj_id),
seg_flags AS (
  SELECT substring(s.flt_leg_dprt_dt, 1, 7) AS month,
    NOT EXISTS (SELECT 1 FROM ticket t WHERE t.cust_id = s.cust_id AND t.pnr = s.pnr
      AND t.pnr_creation_dt = s.pnr_creation_dt AND t.flt_leg_dprt_dt = s.flt_leg_dprt_dt
      AND t.sch_leg_orig_cd = s.sch_leg_orig_cd AND t.sch_leg_dest_cd = s.sch_leg_dest_cd) AS no_ticket,
    NOT EXISTS (SELECT 1 FROM checkin c WHERE c.cust_id = s.cust_id AND c.pnr = s.pnr
      AND c.pnr_creation_dt = s.pnr_creation_dt AND c.flt_leg_dprt_dt = s.flt_leg_dprt_dt
      AND c.sch_leg_orig_cd = s.sch_leg_orig_cd) AS no_checkin
  FROM segs s),
sm AS (SELECT month, count(*) AS segments, count(*) FILTER (WHERE no_ticket) AS no_ticket,
              count(*) FILTER (WHERE no_checkin) AS no_checkin FROM seg_flags GROUP BY 1),
tm AS (
  SELECT substring(t.flt_leg_dprt_dt, 1, 7) AS month,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM fact_booking b WHERE b.cust_id = t.cust_id
      AND b.pnr = t.pnr AND b.pnr_creation_dt = t.pnr_creation_dt
      AND b.flt_leg_dprt_dt = t.flt_leg_dprt_dt AND b.sch_leg_orig_cd = t.sch_leg_orig_cd
      AND b.sch_leg_dest_cd = t.sch_leg_dest_cd)) AS orphan_tickets
  FROM ticket t GROUP BY 1)""", """
SELECT month, coalesce(segments, 0) AS segments, coalesce(no_ticket, 0) AS no_ticket,
       coalesce(no_checkin, 0) AS no_checkin, coalesce(orphan_tickets, 0) AS orphan_tickets
FROM sm FULL JOIN tm USING (month)""")

BOOKING_SAMPLE_SQL = """
SELECT pnr, pnr_creation_dt, cust_id, bk_active_tm, bk_inactive_tm, flt_num, carrier_cd,
       flt_leg_dprt_dt, flt_leg_dprt_tm, flt_leg_arrv_tm, sch_leg_orig_cd, sch_leg_dest_cd, cabin,
       "class", num_pax, action_cd, seg_num, conn_next, conn_prev
FROM booking
WHERE (cust_id || pnr || pnr_creation_dt || flt_leg_dprt_dt || sch_leg_orig_cd || sch_leg_dest_cd) IS NOT NULL
  AND ('0x' || substring(md5('99|' || cust_id || pnr || pnr_creation_dt || flt_leg_dprt_dt
                             || sch_leg_orig_cd || sch_leg_dest_cd), 1, 8))::UBIGINT::DOUBLE
      < 0.2 * 4294967296"""

PROFILE_COLUMNS_SQL = """
WITH b AS (SELECT * FROM booking),
long AS (
  SELECT 'pnr' AS column_name, pnr AS v, NULL::BIGINT AS x FROM b
  UNION ALL SELECT 'pnr_creation_dt', pnr_creation_dt, NULL FROM b
  UNION ALL SELECT 'cust_id', cust_id, NULL FROM b
  UNION ALL SELECT 'bk_active_tm', bk_active_tm, NULL FROM b
  UNION ALL SELECT 'bk_inactive_tm', bk_inactive_tm, NULL FROM b
  UNION ALL SELECT 'flt_num', NULL, flt_num FROM b
  UNION ALL SELECT 'carrier_cd', carrier_cd, NULL FROM b
  UNION ALL SELECT 'flt_leg_dprt_dt', flt_leg_dprt_dt, NULL FROM b
  UNION ALL SELECT 'flt_leg_dprt_tm', flt_leg_dprt_tm, NULL FROM b
  UNION ALL SELECT 'flt_leg_arrv_tm', flt_leg_arrv_tm, NULL FROM b
  UNION ALL SELECT 'sch_leg_orig_cd', sch_leg_orig_cd, NULL FROM b
  UNION ALL SELECT 'sch_leg_dest_cd', sch_leg_dest_cd, NULL FROM b
  UNION ALL SELECT 'cabin', cabin, NULL FROM b
  UNION ALL SELECT 'class', "class", NULL FROM b
  UNION ALL SELECT 'num_pax', NULL, num_pax FROM b
  UNION ALL SELECT 'action_cd', action_cd, NULL FROM b
  UNION ALL SELECT 'seg_num', NULL, seg_num FROM b
  UNION ALL SELECT 'conn_next', NULL, conn_next FROM b
  UNION ALL SELECT 'conn_prev', NULL, conn_prev FROM b)
SELECT column_name, count(*) AS rows, count(coalesce(v, CAST(x AS VARCHAR))) AS non_null,
       count(DISTINCT coalesce(v, CAST(x AS VARCHAR))) AS distinct_values,
       coalesce(min(v), CAST(min(x) AS VARCHAR)) AS min_value,
       coalesce(max(v), CAST(max(x) AS VARCHAR)) AS max_value,
       avg(x)::DOUBLE AS mean, stddev_samp(x)::DOUBLE AS stddev
FROM long GROUP BY column_name"""

CABIN_MIX_BY_ROUTE_SQL = _with(_SEGMENT_MASTER_CTE + """,
counts AS (SELECT sch_leg_orig_cd, sch_leg_dest_cd, cabin, count(*) AS n_segments
           FROM latest WHERE psj_id IS NOT NULL GROUP BY 1, 2, 3)""", """
SELECT *, n_segments::DOUBLE / sum(n_segments) OVER (PARTITION BY sch_leg_orig_cd, sch_leg_dest_cd) AS share
FROM counts""")

ENROLLMENT_COHORTS_SQL = _with(_TREATED_CTE, """
SELECT CAST(year(DATE '2014-07-31' - cmcnt_days_enroll_now) AS INTEGER) AS enroll_year, count(*) AS n_rows,
       count(*) FILTER (WHERE cmcnt_seg_tvl_p1y > 0) AS n_flown_p1y,
       avg(cmsum_rev_tvl_p1y) AS avg_rev_tvl_p1y
FROM treated GROUP BY 1""")

MONTHLY_ROUTE_REVENUE_SQL = _with(_SEGMENT_MASTER_CTE, """
SELECT sch_leg_orig_cd, sch_leg_dest_cd, month, count(DISTINCT coalesce(psj_id, '')) AS n_segments, sum(amount) AS revenue
FROM (SELECT *, strftime(flt_leg_dprt_ts, '%Y-%m') AS month, rev_amt::DOUBLE AS amount,
             row_number() OVER (PARTITION BY psj_id, sch_leg_orig_cd, sch_leg_dest_cd, flt_leg_dprt_ts, tkt_num, coupon_num
                                ORDER BY issued_dt DESC NULLS LAST, rev_amt DESC NULLS LAST) AS place
      FROM segment_master WHERE travel_flag)
WHERE place = 1 GROUP BY 1, 2, 3""")

FLIGHT_LEG_LATEST_SQL = """
SELECT * EXCLUDE (place) FROM (
  SELECT carrier_cd || flt_num || flt_leg_dprt_dt || sch_leg_orig_cd || sch_leg_dest_cd AS flight_leg_id,
         snapshot_tm, flt_leg_dprt_tm, flt_leg_arrv_tm, cnxl_ind, act_dprt_tm, act_arrv_tm, dprt_delay_minutes,
         count(DISTINCT snapshot_tm) OVER leg AS n_snapshots,
         row_number() OVER (leg ORDER BY snapshot_tm DESC, snapshot_id DESC) AS place
  FROM leg_snapshot_log
  WINDOW leg AS (PARTITION BY carrier_cd, flt_num, flt_leg_dprt_dt, sch_leg_orig_cd, sch_leg_dest_cd))
WHERE place = 1"""

DELIVERY_COMPLETENESS_SQL = """
SELECT file_name, line_cnt AS expected_lines, coalesce(n, 0) AS delivered_lines,
       CASE WHEN m.listed IS NULL THEN 'unlisted' WHEN n IS NULL AND coalesce(line_cnt, 1) > 0 THEN 'missing'
            WHEN line_cnt IS NULL THEN 'uncounted' WHEN coalesce(n, 0) < line_cnt THEN 'truncated'
            WHEN n > line_cnt THEN 'excess' ELSE 'complete' END AS status
FROM (SELECT file_name, line_cnt, true AS listed FROM feed_manifest) m
FULL JOIN (SELECT file_name, count(DISTINCT line_no) AS n FROM feed_lines GROUP BY 1) d USING (file_name)"""

ASSEMBLE_FEATURES_SQL = _with(_TREATED_CTE, """
SELECT cust_id,
       CASE WHEN cmint_age_now IS NOT NULL
            THEN [cmcnt_seg_tvl_p1y, cmcnt_lh_seg_tvl_p1y, cmsum_rev_tvl_p1y, cmint_age_now] END AS features
FROM treated""")

# Squared distances to the fixed centres (0, 0, 0, 45), (4, 1, 2500, 45), (15, 5, 12000, 45).
_FIXED_DISTANCES = _TREATED_CTE + """,
dist AS (
  SELECT *,
    pow(cmcnt_seg_tvl_p1y, 2) + pow(cmcnt_lh_seg_tvl_p1y, 2) + pow(cmsum_rev_tvl_p1y, 2)
      + pow(cmint_age_now - 45, 2) AS d0,
    pow(cmcnt_seg_tvl_p1y - 4, 2) + pow(cmcnt_lh_seg_tvl_p1y - 1, 2) + pow(cmsum_rev_tvl_p1y - 2500, 2)
      + pow(cmint_age_now - 45, 2) AS d1,
    pow(cmcnt_seg_tvl_p1y - 15, 2) + pow(cmcnt_lh_seg_tvl_p1y - 5, 2) + pow(cmsum_rev_tvl_p1y - 12000, 2)
      + pow(cmint_age_now - 45, 2) AS d2
  FROM treated),
assigned AS (
  SELECT *,
    CASE WHEN d0 IS NULL THEN NULL WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END
      AS prediction,
    sqrt(least(d0, d1, d2)) AS distance
  FROM dist)"""

ASSIGN_SEGMENTS_SQL = _with(_FIXED_DISTANCES, """
SELECT cust_id, CAST(prediction AS INTEGER) AS prediction, distance FROM assigned""")

SEGMENT_TIER_CROSSTAB_SQL = _with(_FIXED_DISTANCES, """
SELECT cmstr_tier_now, CAST(prediction AS INTEGER) AS prediction, count(*) AS n_rows
FROM assigned GROUP BY 1, 2""")

LEG_DELAY_STREAM_SQL = """
SELECT sch_leg_orig_cd, flt_leg_dprt_dt, count(*) AS n_legs,
       count(*) FILTER (WHERE dprt_delay_minutes > 0) AS n_late,
       count(*) FILTER (WHERE dprt_delay_minutes IS NULL) AS n_null_delay
FROM flight_leg_snapshot GROUP BY 1, 2"""

CHECKIN_SOURCE_STREAM_SQL = """
SELECT flt_leg_dprt_dt, ckin_source, count(*) AS n_checkins FROM checkin GROUP BY 1, 2"""

FEED_ARRIVAL_MONITOR_SQL = """
WITH e AS (
  SELECT *, min(line_id) OVER (PARTITION BY file_name, line_no) AS first_id,
         min(arrived_at) OVER (PARTITION BY file_name) AS opened
  FROM feed_lines)
SELECT feed, CAST(arrived_at AS DATE) AS arrival_day, count(*) AS n_rows,
       count(DISTINCT file_name) AS n_files,
       count(*) FILTER (WHERE line_id <> first_id) AS n_resent,
       count(*) FILTER (WHERE arrived_at > opened + INTERVAL 24 HOUR) AS n_late
FROM e GROUP BY 1, 2"""

COMPANION_GROUPS_SQL = """
WITH RECURSIVE
links AS (
  SELECT DISTINCT cust_id, pnr, pnr_creation_dt FROM booking
  WHERE cust_id IS NOT NULL AND pnr IS NOT NULL AND pnr_creation_dt IS NOT NULL),
adjacent AS (
  SELECT DISTINCT a.cust_id AS src, b.cust_id AS dst
  FROM links a JOIN links b ON a.pnr = b.pnr AND a.pnr_creation_dt = b.pnr_creation_dt),
reach(src, dst) AS (
  SELECT cust_id, cust_id FROM (SELECT DISTINCT cust_id FROM booking WHERE cust_id IS NOT NULL)
  UNION
  SELECT r.src, a.dst FROM reach r JOIN adjacent a ON r.dst = a.src)
SELECT src AS cust_id, min(dst) AS group_id, count(*) AS group_size FROM reach GROUP BY src"""

_HISTORY_CTE = _FLOWN_CTE + """,
history AS (
  SELECT m::DATE AS as_of_dt, cust_id,
         count(*) FILTER (WHERE flt_leg_dprt_ts > m - INTERVAL 1 YEAR)::DOUBLE AS cmcnt_seg_tvl_p1y,
         count(*) FILTER (WHERE flt_leg_dprt_ts > m - INTERVAL 1 YEAR AND haul_type = 'L')::DOUBLE
           AS cmcnt_lh_seg_tvl_p1y,
         sum(CASE WHEN flt_leg_dprt_ts > m - INTERVAL 1 YEAR THEN rev_amt::DOUBLE ELSE 0 END) AS cmsum_rev_tvl_p1y,
         (m::DATE - max(flt_leg_dprt_ts))::INTEGER AS cmcnt_days_last_flt
  FROM flown JOIN (SELECT last_day(DATE '2013-07-01' + to_months(i::INTEGER)) AS m FROM range(13) r(i)) ends
    ON flt_leg_dprt_ts <= m
  GROUP BY m, cust_id)"""

CUSTOMER_FEATURE_HISTORY_SQL = _with(_HISTORY_CTE, "SELECT * FROM history")

SEGMENT_MIGRATION_SQL = _with(_HISTORY_CTE + "," + _DIM_CUSTOMER_CTE + """,
states AS (
  SELECT c.cust_id, d.m, coalesce(cmcnt_seg_tvl_p1y, 0) AS s, coalesce(cmcnt_lh_seg_tvl_p1y, 0) AS l,
         coalesce(cmsum_rev_tvl_p1y, 0) AS r
  FROM (SELECT DISTINCT cust_id FROM dim_customer) c
  CROSS JOIN (VALUES (DATE '2013-07-31'), (DATE '2014-07-31')) d(m)
  LEFT JOIN history h ON h.cust_id = c.cust_id AND h.as_of_dt = d.m),
distances AS (
  SELECT *, s * s + l * l + r * r AS d0, (s - 4) ** 2 + (l - 1) ** 2 + (r - 2500) ** 2 AS d1,
         (s - 15) ** 2 + (l - 5) ** 2 + (r - 12000) ** 2 AS d2 FROM states),
labels AS (
  SELECT *, CASE WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END AS segment FROM distances)""", """
SELECT a.cust_id, b.segment AS segment_before, a.segment AS segment_after, b.r AS revenue_before, a.r AS revenue_after
FROM labels a JOIN labels b ON a.cust_id = b.cust_id AND a.m > b.m WHERE a.segment <> b.segment""")

SAVED_RUN_DIFF_SQL = _with(_HISTORY_CTE + """,
flyers AS (SELECT * FROM history WHERE cmcnt_seg_tvl_p1y > 0),
sides AS (
  SELECT coalesce(o.cust_id, n.cust_id) AS cust_id, o.cust_id IS NULL AS added, n.cust_id IS NULL AS removed,
         concat_ws(',',
           CASE WHEN o.cmcnt_seg_tvl_p1y <> n.cmcnt_seg_tvl_p1y THEN 'cmcnt_seg_tvl_p1y' END,
           CASE WHEN o.cmcnt_lh_seg_tvl_p1y <> n.cmcnt_lh_seg_tvl_p1y THEN 'cmcnt_lh_seg_tvl_p1y' END,
           CASE WHEN abs(o.cmsum_rev_tvl_p1y - n.cmsum_rev_tvl_p1y) > 0.001
                  OR (o.cmsum_rev_tvl_p1y IS NULL) <> (n.cmsum_rev_tvl_p1y IS NULL)
                THEN 'cmsum_rev_tvl_p1y' END) AS names
  FROM (SELECT * FROM flyers WHERE as_of_dt = '2014-06-30') o
  FULL JOIN (SELECT * FROM flyers WHERE as_of_dt = '2014-07-31') n ON o.cust_id = n.cust_id)""", """
SELECT cust_id, CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN added OR removed THEN '' ELSE names END AS changed_columns
FROM sides WHERE added OR removed OR names <> ''""")

BOOKING_PACE_SQL = _with(_FACT_BOOKING_CTE + """,
dated AS (SELECT *, """ + _DATE.format(c="flt_leg_dprt_dt") + """ AS d FROM fact_booking WHERE psj_id IS NOT NULL),
days AS (SELECT *, strftime(d - days_before, '%Y-%m-%d') AS t
         FROM dated CROSS JOIN (VALUES (90), (60), (30), (14), (7), (0)) v(days_before) WHERE d <= '2014-07-31')""", """
SELECT sch_leg_orig_cd, sch_leg_dest_cd, strftime(d, '%Y-%m') AS month, days_before,
       count(DISTINCT psj_id) AS n_segments
FROM days
WHERE left(bk_active_tm, 10) <= t AND (bk_inactive_tm IS NULL OR left(bk_inactive_tm, 10) > t)
  AND action_cd IS DISTINCT FROM 'XX'
GROUP BY ALL""")

ORIGIN_DESTINATION_DEMAND_SQL = _with("RECURSIVE " + _SEGMENT_MASTER_CTE.lstrip() + """,
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY cust_id, pnr, pnr_creation_dt
                               ORDER BY seg_num, flt_leg_dprt_tm, psj_id) AS place
  FROM latest WHERE psj_id IS NOT NULL AND action_cd IS DISTINCT FROM 'XX'),
linked AS (
  SELECT b.*, coalesce(a.conn_next = 1 AND b.conn_prev = 1 AND a.sch_leg_dest_cd = b.sch_leg_orig_cd, false) AS goes_on
  FROM ordered b LEFT JOIN ordered a ON a.cust_id = b.cust_id AND a.pnr = b.pnr
    AND a.pnr_creation_dt = b.pnr_creation_dt AND a.place = b.place - 1),
walk AS (
  SELECT psj_id AS start, sch_leg_orig_cd AS orig_cd, cust_id, pnr, pnr_creation_dt, place, sch_leg_dest_cd AS dest_cd,
         1 AS n
  FROM linked WHERE NOT goes_on
  UNION ALL
  SELECT w.start, w.orig_cd, w.cust_id, w.pnr, w.pnr_creation_dt, l.place, l.sch_leg_dest_cd, w.n + 1
  FROM walk w JOIN linked l ON l.cust_id = w.cust_id AND l.pnr = w.pnr AND l.pnr_creation_dt = w.pnr_creation_dt
    AND l.place = w.place + 1 AND l.goes_on),
journeys AS (SELECT start, orig_cd, arg_max(dest_cd, n) AS dest_cd, max(n) AS n FROM walk GROUP BY start, orig_cd)""", """
SELECT orig_cd, dest_cd, count(*) AS n_journeys, count(*) FILTER (WHERE n > 1) AS n_connecting,
       sum(n)::BIGINT AS n_segments
FROM journeys GROUP BY orig_cd, dest_cd""")

STATION_CONNECTION_TIMES_SQL = _with(_SEGMENT_MASTER_CTE + """,
leg AS (""" + FLIGHT_LEG_LATEST_SQL + """),
once AS (SELECT DISTINCT psj_id, cust_id, pnr, pnr_creation_dt, seg_num, conn_next, conn_prev, sch_leg_orig_cd,
                sch_leg_dest_cd, flight_leg_id FROM segment_master WHERE travel_flag AND psj_id IS NOT NULL),
pairs AS (
  SELECT b.sch_leg_orig_cd AS station_cd,
         floor(date_diff('second',
           try_strptime(coalesce(x.act_arrv_tm, x.flt_leg_arrv_tm), '%Y-%m-%d %H:%M:%S'),
           try_strptime(coalesce(y.act_dprt_tm, y.flt_leg_dprt_tm), '%Y-%m-%d %H:%M:%S')) / 1800.0)::INTEGER * 30 AS bin
  FROM once a JOIN once b ON a.cust_id = b.cust_id AND a.pnr = b.pnr AND a.pnr_creation_dt = b.pnr_creation_dt
    AND b.seg_num = a.seg_num + 1 AND a.conn_next = 1 AND b.conn_prev = 1 AND a.sch_leg_dest_cd = b.sch_leg_orig_cd
  LEFT JOIN leg x ON x.flight_leg_id = a.flight_leg_id LEFT JOIN leg y ON y.flight_leg_id = b.flight_leg_id)""", """
SELECT station_cd, bin AS bin_lower, count(*) AS n_connections,
       CASE WHEN bin IS NOT NULL THEN
         (SELECT count(*) FROM pairs q WHERE q.station_cd = p.station_cd AND q.bin <= p.bin)::DOUBLE
         / (SELECT count(*) FROM pairs q WHERE q.station_cd = p.station_cd AND q.bin IS NOT NULL) END AS share_up_to
FROM pairs p GROUP BY station_cd, bin""")
