"""Business parameters of the promise analytics.

The two clocks are parameters: ``snapshot`` is "today" for ageing, deadlines
and remittance status; ``as_of`` is the cut-off date of the daily tracker.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


# Destination cities served from the origin city itself (lower case).
LOCAL_CITIES = ("mumbai", "thane", "navi mumbai")

# Metro destination cities (lower case), checked after the local ones.
METRO_CITIES = (
    "mumbai", "delhi", "new delhi", "bangalore", "bengaluru", "chennai", "hyderabad", "pune",
    "kolkata", "ahmedabad", "gurgaon", "gurugram", "noida", "gautam buddha nagar", "thane",
    "navi mumbai",
)

# First pincode digit of the origin warehouse region; a destination in it is "Regional".
ORIGIN_ZONE = "4"

# Statuses of shipments still moving through the network.
OPEN_STATUSES = ("In-Transit", "Out of delivery", "Pickup done", "Order Packed")

# Terminal statuses (a scan or ledger status that ends the shipment's life).
FINAL_STATUSES = ("Delivered", "RTO", "Lost")

# Statuses that, without a first attempt date, mean "not yet attempted" (raw text, untrimmed).
NOT_YET_ATTEMPTED_STATUSES = ("Order Packed", "Pickup done", "In-Transit")

# Carrier names of the overlay and their cumulative bucket weights per lane class
# (Carrier A, B, C, D; a bucket 0..99 picks the first carrier whose cumulative weight exceeds it).
CARRIERS = ("Carrier A", "Carrier B", "Carrier C", "Carrier D")
CARRIER_CUMULATIVE_WEIGHTS = {
    "Local": (40, 75, 90, 100),
    "Metro": (30, 60, 85, 100),
    "Regional": (20, 45, 75, 100),
    "National": (15, 35, 60, 100),
}

# Order in which data-quality flags are listed in ``dq_flags``.
DQ_FLAGS = (
    "duplicate_order_id_dropped",
    "pickup_before_order_date",
    "delivery_before_pickup_date",
    "invalid_customer_pincode",
    "high_value_order",
    "likely_data_entry_error_amount",
    "not_yet_attempted",
)

DATE_COLUMNS = ("order_date", "pickup_date", "first_attempt_date", "delivery_date", "edd")

LANE_CLASSES = ("Local", "Metro", "Regional", "National")

NOT_APPLICABLE = "Not Applicable"


@dataclass(frozen=True)
class Settings:
    """Thresholds and clocks of one analytics run."""

    snapshot: dt.date = dt.date(2026, 3, 5)
    as_of: dt.date = dt.date(2026, 2, 28)
    origin_city: str = "Mumbai"
    origin_hub: str = "Mumbai Bhiwandi FC"
    pickup_sla_days: int = 1
    entry_error_amount: int = 15000
    outlier_iqr_multiplier: float = 3.0
    # lanes and scorecards
    adherence_target_pct: float = 90.0
    min_lane_sample: int = 20
    deteriorating_delta_pp: float = -8.0
    intervention_score: float = 75.0
    intervention_rto_pct: float = 25.0
    trend_min_half: int = 5
    # padding
    padding_cap_days: int = 2
    padding_min_delivered: int = 20
    # carrier mix and watchlist
    mix_min_volume: int = 30
    mix_max_shift_share: float = 0.2
    mix_min_gap_pp: float = 8.0
    significance: float = 0.05
    watchlist_min_gap_pp: float = 5.0
    watchlist_notice_days: int = 14
    # daily tracker
    top_breach_lanes: int = 20
    top_breach_min_volume: int = 3
    # NDR
    reattempt_min_n: int = 10
    p1_success_below: float = 0.4
    p2_success_below: float = 0.65
    max_attempts: int = 3
    manual_call_min_attempts: int = 2
    cod_dispute_min_amount: int = 2000
    aged_hours: float = 36.0
    deadline_hours: tuple = (6, 24, 48)
    # COD remittance
    remittance_days: int = 2
    cod_urgent_amount: int = 2000
    cod_urgent_days: int = 5
    cod_action_p1_amount: int = 50000
    # risk model
    seed: int = 42
    test_fraction: float = 0.2
    forest_trees: int = 300
    logistic_iterations: int = 1000
    high_risk_score: float = 60.0
    medium_risk_score: float = 30.0
    action_p1_score: float = 80.0
    # KPI and waterfall
    kpi_target: float = 0.95


DEFAULT = Settings()
