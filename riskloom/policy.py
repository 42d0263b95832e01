"""Reporting policy: every cut-off, weight, label and fallback in one place.

The defaults are the organisation's published rating rules.  Reports take a
``Policy`` so a team can score with other weights or thresholds without
touching report code (see ``executive_summary_policy``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Reporting date used when a caller gives none, so that repeated runs agree.
DEFAULT_AS_OF = dt.date(2026, 6, 1)

# Score ratings, tried from the top: (minimum score, label); below all -> "Low".
RATING_BANDS = ((20, "Critical"), (15, "High"), (8, "Medium"))
RATING_DEFAULT = "Low"

# Management action for a high residual risk: (minimum residual score, action).
MANAGEMENT_ACTIONS = ((20, "Immediate executive attention"), (15, "Prioritise remediation"))
MANAGEMENT_ACTION_DEFAULT = "Monitor"

# Treatment status labels.
TREATMENT_OVERDUE = "Treatment Overdue"
TREATMENT_ON_TRACK = "On Track / Closed"

# Status value that closes a risk or an action (compared exactly).
CLOSED = "Closed"

# Control test results that are counted (compared exactly).
RESULT_PASS, RESULT_FAIL, RESULT_PARTIAL = "Pass", "Fail", "Partial"

# Control effectiveness verdicts.
NOT_TESTED = "Not Tested"
INEFFECTIVE = "Ineffective"
NEEDS_ATTENTION = "Needs Attention"
EFFECTIVE = "Effective"

# Overdue ageing bands: (minimum days overdue, band label, sort key).
AGEING_BANDS = ((90, "90+ days", 1), (60, "60-89 days", 2), (30, "30-59 days", 3), (1, "1-29 days", 4))
AGEING_DEFAULT = ("Not overdue", 5)

# Action priority labels.
ESCALATE = "Escalate"
MANAGEMENT_ATTENTION = "Management attention"
MONITOR = "Monitor"

# Severities that can escalate an overdue action, and that make an incident high severity.
ESCALATING_ACTION_SEVERITIES = ("High", "Critical")
HIGH_INCIDENT_SEVERITIES = ("High", "Major", "Critical")

# Fallbacks for actions that cannot be traced to a business unit or application.
FALLBACK_UNIT = "Enterprise / Audit"
FALLBACK_APPLICATION = "Not application-specific"

# Action source types and the register each one links to.
SOURCE_RISK = "Risk"
SOURCE_CONTROL_TEST = "Control Test"
SOURCE_INCIDENT = "Incident PIR"

# Relative tiers: labels for tile 1, 2 and 3.
THEME_TIER_LABELS = ("Priority 1", "Priority 2", "Monitor")
UNIT_TIER_LABELS = ("Red", "Amber", "Green")

# Longest gap, in days, between tests that each control frequency allows.  Other
# frequencies (such as continuous monitoring) have no interval.
TEST_INTERVAL_DAYS = (("Daily", 1), ("Weekly", 7), ("Monthly", 31), ("Quarterly", 92), ("Annually", 366))

# Attention item types and the recommended action per weak-control verdict.
ITEM_RISK = "High Residual Risk"
ITEM_CONTROL = "Weak / Ineffective Control"
ITEM_ACTION = "Overdue Remediation"
CONTROL_ACTIONS = (
    (INEFFECTIVE, "Escalate control remediation and retesting"),
    (NEEDS_ATTENTION, "Review control design and recent test failures"),
    (NOT_TESTED, "Confirm testing schedule and control ownership"),
)


@dataclass(frozen=True)
class Policy:
    """Cut-offs and weights of the risk scorecards.

    ``risk_exposure_score`` of a unit is
    ``w_high_risk * high residual risks + w_failed_test * failed tests
    + w_overdue_action * overdue actions + w_high_incident * high-severity incidents``
    and the fixed rating is Red at ``red`` or above, Amber at ``amber`` or above.
    Theme scores use the same weights without the incident term.
    """

    w_high_risk: int = 5
    w_failed_test: int = 1
    w_overdue_action: int = 4
    w_high_incident: int = 3
    red: int = 55
    amber: int = 35
    high_residual: int = 15
    ineffective_failures: int = 2
    attention_partials: int = 2
    effective_pass_rate: int = 90
    escalate_days: int = 60
    attention_days: int = 30


DEFAULT_POLICY = Policy()
