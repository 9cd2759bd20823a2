"""The derived tables of one data folder, composed lazily.

``AirlineTables`` wires the warehouse and feature functions together the way
the batch run does: feeds, then dimensions and facts, then masters, then
features. Each attribute is a lazy DataFrame built on first access and
remembered, so a query that needs several tables shares one plan per table
(and Spark reuses identical shuffle stages inside a query).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from flightlens.plans import features as ft
from flightlens.plans import warehouse as wh
from flightlens.settings import DEFAULTS, Settings
from flightlens.sources.tables import Tables


class AirlineTables:
    def __init__(self, tables: Tables, settings: Settings = DEFAULTS):
        self.tables = tables
        self.settings = settings

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str,
                    settings: Settings = DEFAULTS) -> AirlineTables:
        return cls(Tables(spark, data_dir), settings)

    def replaced(self, **tables: DataFrame) -> AirlineTables:
        """The same tables with some of them replaced; all that derive from these follow."""
        new = AirlineTables(self.tables, self.settings)
        vars(new).update(tables)
        return new

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    # feeds
    @cached_property
    def traveler(self) -> DataFrame:
        return self.tables.traveler

    @cached_property
    def member_lvl(self) -> DataFrame:
        return self.tables.member_lvl

    @cached_property
    def booking(self) -> DataFrame:
        return self.tables.booking

    @cached_property
    def ticket(self) -> DataFrame:
        return self.tables.ticket

    @cached_property
    def checkin(self) -> DataFrame:
        return self.tables.checkin

    @cached_property
    def flight_leg_snapshot(self) -> DataFrame:
        return self.tables.flight_leg_snapshot

    @cached_property
    def ref_geo(self) -> DataFrame:
        return self.tables.ref_geo

    @cached_property
    def feed_lines(self) -> DataFrame:
        return self.tables.feed_lines

    # dimensions and facts
    @cached_property
    def dim_customer(self) -> DataFrame:
        return wh.dim_customer(self.traveler)

    @cached_property
    def dim_member(self) -> DataFrame:
        return wh.dim_member(self.member_lvl)

    @cached_property
    def dim_geo(self) -> DataFrame:
        return wh.dim_geo(self.ref_geo)

    @cached_property
    def dim_flight_leg(self) -> DataFrame:
        return wh.dim_flight_leg(self.flight_leg_snapshot)

    @cached_property
    def fact_booking(self) -> DataFrame:
        return wh.fact_booking(self.booking, self.settings)

    @cached_property
    def fact_ticket(self) -> DataFrame:
        return wh.fact_ticket(self.ticket)

    @cached_property
    def fact_checkin(self) -> DataFrame:
        return wh.fact_checkin(self.checkin)

    # masters
    @cached_property
    def customer_master(self) -> DataFrame:
        return wh.customer_master(self.dim_customer, self.dim_member)

    @cached_property
    def flight_master(self) -> DataFrame:
        return wh.flight_master(self.dim_flight_leg, self.dim_geo, self.settings)

    @cached_property
    def segment_master(self) -> DataFrame:
        return wh.segment_master(self.fact_booking, self.fact_ticket, self.fact_checkin,
                                 self.settings)

    # features
    @cached_property
    def customer_profile_features(self) -> DataFrame:
        return ft.customer_profile_features(self.customer_master, self.settings)

    @cached_property
    def flown_segments(self) -> DataFrame:
        return ft.flown_segments(self.segment_master, self.flight_master)

    @cached_property
    def trip_summary(self) -> DataFrame:
        return ft.trip_summary(self.flown_segments)

    @cached_property
    def customer_travel_features(self) -> DataFrame:
        return ft.customer_travel_features(self.flown_segments, self.settings)

    @cached_property
    def pnr_features(self) -> DataFrame:
        return ft.pnr_features(self.segment_master)

    @cached_property
    def station_features(self) -> DataFrame:
        return ft.station_features(self.flight_master, self.settings)

    @cached_property
    def customer_features_joined(self) -> DataFrame:
        return ft.customer_features_joined(self.customer_profile_features,
                                           self.customer_travel_features)

    @cached_property
    def customer_features_treated(self) -> DataFrame:
        return ft.customer_features_treated(self.customer_features_joined)
