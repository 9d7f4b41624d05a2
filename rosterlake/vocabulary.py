"""Domain constants shared by the source systems and the reports."""

# Placeholder for a stage or status that is missing or not recognised.
UNKNOWN = "Unknown"

# Employment statuses, and the termination reason prefix that marks a resignation.
ACTIVE = "Active"
TERMINATED = "Terminated"
VOLUNTARY_PREFIX = "Voluntary"

# Requisition statuses, matched case-insensitively.
OPEN = "Open"
FILLED = "Filled"
REQUISITION_STATUSES = (OPEN, FILLED)

# The stages of the hiring funnel, in order.
STAGES = ("Applied", "Phone Screen", "Onsite", "Offer", "Hired")
APPLIED, PHONE_SCREEN, ONSITE, OFFER, HIRED = STAGES

# Application outcomes.
REJECTED = "Rejected"
FINAL_STATUSES = (HIRED, REJECTED, "In Process")

# The five engagement survey categories, keyed by report column name, and their score range.
MANAGER_CATEGORY = "Manager Effectiveness"
ENGAGEMENT_CATEGORIES = {
    "manager_effectiveness": MANAGER_CATEGORY,
    "growth": "Growth",
    "recognition": "Recognition",
    "workload": "Workload",
    "belonging": "Belonging",
}
ENGAGEMENT_SCALE = (1, 5)

# Employee net promoter score (eNPS): category, score range and promoter/detractor thresholds.
ENPS_CATEGORY = "eNPS (0-10)"
ENPS_SCALE = (0, 10)
LOWEST_PROMOTER_SCORE = 9
HIGHEST_DETRACTOR_SCORE = 6

# Engagement alert values.
AT_RISK = "⚠ At Risk"
HEALTHY = "Healthy"

# Data quality check statuses, most severe first.
FAIL = "FAIL"
WARN = "WARN"
PASS = "PASS"
CHECK_STATUSES = (FAIL, WARN, PASS)
