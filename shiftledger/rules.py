"""The plant's business constants: shifts, downtime reasons, plausible ranges and targets."""

MORNING = "Morning"
AFTERNOON = "Afternoon"
NIGHT = "Night"

# Shifts as (key, name, start time, end time), in the plant's local time.
SHIFTS = (
    (1, MORNING, "06:00:00", "14:00:00"),
    (2, AFTERNOON, "14:00:00", "22:00:00"),
    (3, NIGHT, "22:00:00", "06:00:00"),
)

NO_DOWNTIME = "No Downtime"
BREAKDOWN = "Unplanned Breakdown"
MAINTENANCE = "Planned Maintenance"

# Downtime reasons as (key, name, category, controllable by the plant).
REASONS = (
    (0, NO_DOWNTIME, "No Downtime", False),
    (1, BREAKDOWN, "Unplanned", True),
    (2, "Material Shortage", "Supply", True),
    (3, MAINTENANCE, "Planned", False),
    (4, "Power Failure", "External", False),
    (5, "Quality Check Hold", "Quality", True),
    (6, "Operator Absence", "Labour", True),
    (7, "Tool Change", "Planned", False),
)

# Inclusive (min, max) plausibility bounds for each per-shift measure.
PLAUSIBLE_RANGES = {
    "planned_time_min": (400, 500),
    "run_time_min": (0, 480),
    "downtime_min": (0, 480),
    "good_units": (0, 500),
    "defective_units": (0, 500),
}

# OEE target and traffic-light status thresholds, in percent.
WORLD_CLASS_OEE = 85.0
RED_BELOW = 60.0
GREEN_ABOVE = 75.0

# Thresholds for flagging breakdowns, as a percentage of a machine's total downtime.
CRITICAL_UNPLANNED_PCT = 40.0
HIGH_UNPLANNED_PCT = 30.0
