"""Business settings for a run, with their defaults."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import date


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the customer segmentation rules."""

    new_customer_months: int = 6
    dormant_days: int = 90
    cooling_activity_ratio: float = 0.75
    min_prior_txns_for_trend: int = 5
    growing_activity_ratio: float = 1.15
    growing_inflow_ratio: float = 1.25


@dataclass(frozen=True)
class Reason:
    """A reason for calling a customer.

    ``condition`` is a Spark SQL predicate over the features and ``segment``. ``urgency`` ranges
    from 0 to 1, with a precision of four decimal places. ``rationale`` is shown to the call agent.
    """

    code: str
    urgency: float
    condition: str
    rationale: str

    def __post_init__(self) -> None:
        if not 0 <= self.urgency <= 1:
            raise ValueError(
                f"urgency of {self.code} must lie in 0 to 1, not {self.urgency}"
            )


# The five standard reasons with their urgencies and conditions, most urgent first.
STANDARD_REASONS = (
    Reason(
        "ATTRITION_RISK",
        1.00,
        "segment = 'Cooling' AND deposit_balance >= 5000",
        "A sizeable depositor is using the bank much less than a quarter ago.",
    ),
    Reason(
        "SALARY_LOST",
        0.95,
        "salary_credits_prior >= 2 AND salary_credits_recent = 0 AND deposit_balance >= 1000",
        "Pay used to arrive here regularly and no longer does.",
    ),
    Reason(
        "REACTIVATE",
        0.70,
        "segment = 'Dormant'",
        "The customer has gone silent but has left money with us.",
    ),
    Reason(
        "IDLE_CASH",
        0.55,
        "checking_balance >= 15000 AND NOT has_savings AND days_since_last_txn < 60",
        "A large sum earns nothing in checking and there is no savings account.",
    ),
    Reason(
        "CROSS_SELL",
        0.45,
        "segment = 'Growing' AND product_count = 1",
        "The customer is doing more with us but holds only one product.",
    ),
)


@dataclass(frozen=True)
class Targeting:
    """Eligibility criteria, call reasons and priority scoring parameters.

    The 100-point score allocates ``value_weight_pct`` points to the deposit balance, capped at
    ``value_cap``, and the remainder to the reason's urgency.
    """

    min_tenure_months: int = 6
    min_deposits: int = 500
    value_weight_pct: int = 60
    value_cap: int = 75_000
    reasons: tuple[Reason, ...] = STANDARD_REASONS

    def __post_init__(self) -> None:
        object.__setattr__(self, "reasons", tuple(self.reasons))
        if not 0 <= self.value_weight_pct <= 100 or self.value_cap <= 0:
            raise ValueError(
                "value_weight_pct must lie in 0 to 100 and value_cap be positive"
            )
        if not self.reasons or len({r.code for r in self.reasons}) < len(self.reasons):
            raise ValueError("reasons must not be empty or share a code")

    @property
    def by_urgency(self) -> list[Reason]:
        """The reasons sorted by descending urgency; ties keep their original order."""
        return sorted(self.reasons, key=lambda reason: -reason.urgency)


@dataclass(frozen=True)
class Settings:
    """Run configuration: as-of date, lookback windows, business rules and random seed."""

    as_of: date = date(2026, 9, 30)
    window_days: int = 90
    net_flow_days: int = 365
    history_days: int = 540
    thresholds: Thresholds = Thresholds()
    targeting: Targeting = Targeting()
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.window_days, self.net_flow_days, self.history_days) < 1:
            raise ValueError("windows must be at least one day long")

    def on(self, as_of: date) -> Settings:
        """Return a copy of the settings with the given as-of date."""
        return replace(self, as_of=as_of)

    def to_dict(self) -> dict:
        """Return the settings as a JSON-serializable dict."""
        values = asdict(self)
        values["as_of"] = self.as_of.isoformat()
        values["targeting"]["reasons"] = list(values["targeting"]["reasons"])
        return values

    @classmethod
    def from_dict(cls, values: dict) -> Settings:
        """Deserialize the output of ``to_dict``, using defaults for missing keys."""
        values = dict(values)
        if "as_of" in values:
            values["as_of"] = date.fromisoformat(values["as_of"])
        targeting = dict(values.pop("targeting", {}))
        if "reasons" in targeting:
            targeting["reasons"] = tuple(
                Reason(**reason) for reason in targeting["reasons"]
            )
        thresholds = Thresholds(**values.pop("thresholds", {}))
        return cls(thresholds=thresholds, targeting=Targeting(**targeting), **values)


DEFAULTS = Settings()
