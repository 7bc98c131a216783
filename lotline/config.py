"""Rules, thresholds and bounds of a roll build, in one frozen place.

Every operator takes its constants from a :class:`RollRules` instance, so a
team can change a threshold for one run without editing code. The defaults
are the published rules of the surcharge screen.
"""

from __future__ import annotations

from dataclasses import dataclass

# Owner spellings that mean "no owner", compared after normalising.
OWNER_PLACEHOLDERS = (
    "NAME NOT ON FILE", "UNAVAILABLE OWNER", "NOT ON FILE", "NO NAME ON FILE",
    "OWNER UNKNOWN", "UNKNOWN", "UNKNOWN OWNER", "N/A", "NA", "NONE", "NO NAME",
    "-", "--", "X", "XX", "XXX", "OWNER", "OWNER OF RECORD", "TO BE DETERMINED", "TBD",
)

# Apartment values that mean "the whole residence" and add no apartment clause.
RESIDENCE_APARTMENTS = ("RES", "RESI")

# Borough codes 1-5: display name, short name used in coverage reports, URL slug.
BOROUGHS = (
    (1, "Manhattan", "Manhattan", "manhattan"),
    (2, "The Bronx", "Bronx", "bronx"),
    (3, "Brooklyn", "Brooklyn", "brooklyn"),
    (4, "Queens", "Queens", "queens"),
    (5, "Staten Island", "Staten Island", "staten-island"),
)


@dataclass(frozen=True)
class RollRules:
    """Constants of the build and of the reports served from it."""

    # Provisional surcharge arms (whole dollars).
    home_value_floor: int = 5_000_000          # arm 1: strictly above
    unit_value_floor: int = 1_000_000          # arms 2 and 3: at least
    # Full exemption: exempt * 100 >= assessed * 95.
    exempt_share_pct: int = 95
    # Incentive development: exempt_units * 10 >= units * 9.
    incentive_share_tenths: int = 9
    # Coordinate cleaning bounds (inclusive).
    clean_lat: tuple[float, float] = (40.0, 41.2)
    clean_lng: tuple[float, float] = (-74.6, -73.5)
    # Map viewport clip (inclusive) and largest accepted box area (deg^2).
    clip_lng: tuple[float, float] = (-74.35, -73.65)
    clip_lat: tuple[float, float] = (40.44, 40.94)
    max_box_area: float = 1.0
    # Condo billing lots and condo unit lots.
    billing_lots: tuple[int, int] = (7501, 7599)
    condo_unit_min_lot: int = 1001
    # Map samples.
    overview_sample: int = 90_000
    viewport_sample: int = 20_000
    # Search paging and counting.
    search_min_chars: int = 3
    search_default_size: int = 25
    search_max_size: int = 100
    search_max_offset: int = 10_000
    search_count_cap: int = 10_000
    # Per-key list caps that the pages show.
    portfolio_holdings: int = 500
    other_holdings: int = 50
    building_units: int = 200
    pinned_units: int = 12
    # Leaderboard sizes.
    top_owners_roll: int = 50
    top_owners_value: int = 50
    top_owners_holdings: int = 20
    manifest_owners: int = 5_000
    top_properties: int = 100
    top_eligible: int = 50
    top_roll_ids: int = 20_000
    area_top_owners: int = 10
    area_top_properties: int = 25
    ungeocoded_classes: int = 10
    # Quality gates.
    max_loss_share: float = 0.001
    coverage_target_pct: float = 97.0
    expected_coordinates: int | None = None
    # Token bucket of the request limiter.
    rate_per_sec: float = 30.0
    burst: float = 60.0
    late_tolerance: str = "15 minutes"
    # Developer sample quotas per source file.
    sample_quotas: tuple = (("TC1", 7_000), ("TC2", 3_000))
    # Nearby-building probe.
    nearby_default_radius_m: float = 60.0
    nearby_others: int = 8


DEFAULT_RULES = RollRules()
