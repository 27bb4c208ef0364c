"""Product event definitions and reporting defaults used by the operators."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from itertools import pairwise

# All tracked events, in typical user journey order.
LIFECYCLE_EVENTS = (
    "landing_page",
    "signup",
    "verify_email",
    "login",
    "start_trial",
    "feature_use",
    "subscribe",
    "cancel",
)

# Events that count towards daily activity. Signups and cancellations are excluded.
ACTIVITY_EVENTS = ("login", "feature_use", "start_trial", "subscribe")

# The user's subscription plan after each event.
PLAN_AFTER_EVENT = {"signup": "free", "start_trial": "basic", "subscribe": "pro"}

# Maps common device types to platforms.
PLATFORM_OF_DEVICE = {"web": "web", "android": "mobile", "ios": "mobile"}

# Reporting windows and the as-of date for churn.
CONVERSION_DAYS = 30
RETENTION_DAYS = (1, 7, 30)
INACTIVE_DAYS = 30
CHURN_AS_OF = date(2024, 11, 30)
SESSION_GAP_MINUTES = 30

# Allowed lateness: streaming jobs with bounded state drop events received after a longer delay.
LATENESS_HOURS = 24

# Window lengths in days for daily, weekly and monthly active users.
ACTIVE_USER_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


@dataclass(frozen=True)
class Step:
    """A funnel step, defined by its event and the label used in column names."""

    event: str
    label: str

    @property
    def time(self) -> str:
        """Name of the timestamp column recording when a user first reached the step."""
        return f"{self.label}_time"


@dataclass(frozen=True)
class Funnel:
    """A sequence of steps whose labels are used to generate report column names.

    ``headings`` overrides generated names in all reports; ``count_headings`` overrides them only
    in the step counts.
    """

    steps: tuple[Step, ...]
    headings: Mapping[str, str] = field(default_factory=dict)
    count_headings: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        labels = [step.label for step in self.steps]
        if len(labels) < 2 or len(set(labels)) < len(labels):
            raise ValueError(
                f"a funnel needs two or more steps with distinct labels: {labels}"
            )

    @classmethod
    def of(cls, *events: str) -> Funnel:
        """Create a funnel that uses the event names as step labels."""
        return cls(tuple(Step(event, event) for event in events))

    @property
    def events(self) -> tuple[str, ...]:
        return tuple(step.event for step in self.steps)

    @property
    def moves(self) -> list[tuple[Step, Step]]:
        """Funnel transitions, as pairs of consecutive steps."""
        return list(pairwise(self.steps))

    def heading(self, name: str) -> str:
        return self.headings.get(name, name)


SUBSCRIPTION_FUNNEL = Funnel(
    steps=(
        Step("landing_page", "landing"),
        Step("signup", "signup"),
        Step("verify_email", "verify"),
        Step("start_trial", "trial"),
        Step("subscribe", "subscribe"),
    ),
    headings={
        "subscribe_users": "subscribed_users",
        "verify_to_trial_pct": "activation_rate_pct",
        "hours_landing_to_signup": "hours_land_to_signup",
        "med_landing_to_signup_hrs": "med_land_to_signup_hrs",
    },
    count_headings={
        "signup_users": "signed_up_users",
        "verify_users": "verified_users",
    },
)
