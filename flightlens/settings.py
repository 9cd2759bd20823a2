"""Business constants of the airline analytics, gathered in one frozen object.

Every function that depends on one of these takes it as a parameter whose
default comes from ``DEFAULTS``; nothing reads the wall clock.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    # The reporting date: features look back from it, and quality rules
    # compare booking creation dates with it.
    as_of: str = "2014-07-31"
    # Number of most recent flown segments summed by the last-five delay feature.
    last_segments: int = 5
    # Great-circle miles above which a route is long haul.
    long_haul_miles: float = 3000.0
    # Departure delay in minutes above which a leg counts as a three-hour delay.
    heavy_delay_minutes: int = 180
    # Failure threshold of the CSV parser: a file with this many malformed lines fails.
    malformed_line_limit: int = 3
    # Largest share of bookings created after the as-of date before the load fails.
    future_pnr_rate_limit: float = 0.001
    # Earth radius in miles and the value of pi used by the distance formula.
    earth_radius_miles: float = 3960.0
    pi: float = 3.14159


DEFAULTS = Settings()
