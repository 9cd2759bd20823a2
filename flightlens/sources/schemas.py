"""Declared schemas of the seven airline feeds and of raw feed deliveries.

The feeds are positional: column order matters when a feed arrives as
headerless CSV, so each schema lists its columns in file order.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


_TYPES = {"string": StringType(), "long": LongType(), "bigint": LongType(), "int": IntegerType(),
          "float": FloatType(), "double": DoubleType(), "timestamp_ntz": TimestampNTZType()}


def schema_of(spec: str) -> StructType:
    """A schema from ``"name type, ..."`` text, without needing a session.

    Types are the simple names above, or ``array<type>`` of one of them.
    """
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        if kind.startswith("array<"):
            dtype = ArrayType(_TYPES[kind[6:-1]], True)
        else:
            dtype = _TYPES[kind]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


def _schema(spec: str) -> StructType:
    return schema_of(spec)


# Customer feed: one row per customer record.
CUSTOMER = _schema(
    "cust_id string, birth_mm long, birth_dd long, birth_yyyy long, gender_cd string, "
    "deceased_ind string")

# Frequent-flyer membership feed.
MEMBER = _schema("cust_id string, curr_lvl string, enroll_dt string")

# Booking feed: one row per version of a booked segment.
BOOKING = _schema(
    "pnr string, pnr_creation_dt string, cust_id string, bk_active_tm string, "
    "bk_inactive_tm string, flt_num long, carrier_cd string, flt_leg_dprt_dt string, "
    "flt_leg_dprt_tm string, flt_leg_arrv_tm string, sch_leg_orig_cd string, "
    "sch_leg_dest_cd string, cabin string, class string, num_pax long, action_cd string, "
    "seg_num long, conn_next long, conn_prev long")

# Ticket feed: one row per ticket coupon.
TICKET = _schema(
    "tkt_num string, issued_dt string, rev_update_dt string, coupon_num string, "
    "point_of_sale_cd string, point_of_issue_cd string, pos_country_cd string, "
    "fare_amt float, fare_curr_cd string, rev_tkt_ind string, oper_carr_cd string, "
    "mktg_carr_cd string, mktg_flt_num long, sch_leg_orig_cd string, sch_leg_dest_cd string, "
    "tkt_class string, tkt_discnt_type string, od_route string, flt_leg_dprt_dt string, "
    "rev_amt float, fuel_surcharge_amt float, cust_id string, pnr string, "
    "pnr_creation_dt string")

# Check-in feed: one row per passenger check-in.
CHECKIN = _schema(
    "flt_leg_dprt_dt string, flt_num long, ckin_carrier_cd string, sch_leg_orig_cd string, "
    "ckin_seq_num long, ckin_pax_num long, seat string, ckin_tm string, ckin_class string, "
    "ckin_source string, cust_id string, pnr string, pnr_creation_dt string")

# Flight-leg snapshot feed; the flight number is text here.
FLIGHT_LEG = _schema(
    "flt_num string, carrier_cd string, flt_leg_dprt_dt string, sch_leg_orig_cd string, "
    "sch_leg_dest_cd string, flt_leg_dprt_tm string, flt_leg_arrv_tm string, cnxl_ind long, "
    "sch_flt_minutes long, act_dprt_tm string, dprt_delay_ind long, dprt_delay_minutes long, "
    "act_arrv_tm string, arrv_delay_minutes long, seat_cnt long, pax_cnt long, child_cnt long")

# Station geography: one row per station.
GEO = _schema(
    "location_id string, location_desc string, location_type string, city_cd string, "
    "city_desc string, country_cd string, country_desc string, latitude float, "
    "longitude float, region_cd string, geog_cd string, time_zone_cd string, "
    "subregion_desc string")

# Raw lines of later feed deliveries.
FEED_LINES = _schema(
    "line_id long, feed string, file_name string, line_no long, line string, "
    "arrived_at timestamp_ntz")

# Table name of each feed as stored in a data folder, with its schema.
FEEDS: dict[str, StructType] = {
    "traveler": CUSTOMER,
    "member_lvl": MEMBER,
    "booking": BOOKING,
    "ticket": TICKET,
    "checkin": CHECKIN,
    "flight_leg_snapshot": FLIGHT_LEG,
    "ref_geo": GEO,
}
