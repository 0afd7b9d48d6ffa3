"""Business constants shared across the library."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

SEED = 20260919

LABEL = "is_charged_off"

# Terminal loan statuses. 'Default' is excluded because a defaulted loan may still recover.
REPAID_STATUSES = ("Fully Paid", "Does not meet the credit policy. Status:Fully Paid")
CHARGED_OFF_STATUSES = (
    "Charged Off",
    "Does not meet the credit policy. Status:Charged Off",
)

# Bin labels for missing values and for grouped rare categories.
MISSING = "__missing__"
RARE = "__rare__"


@dataclass(frozen=True)
class Calendar:
    """Date boundaries that define the modelling population and its splits."""

    snapshot: date = date(2019, 3, 1)
    test_start: date = date(2015, 1, 1)
    calibration_months: int = 12

    @property
    def train_window_end(self) -> date:
        return self.test_start - timedelta(days=1)


CALENDAR = Calendar()
