"""Business constants: keyword lists and thresholds, with the defaults that jobs use."""

from dataclasses import dataclass, field
from datetime import datetime

# Keywords in a transaction description that identify an income or spending category.
SALARY_WORDS = ("payroll", "salary", "dividend", "dwp", "payout", "bonus")
RISKY_WORDS = ("bet", "casino", "crypto", "gambling")
HOUSING_WORDS = ("rent", "mortgage", "housing", "council")
SUBSCRIPTION_WORDS = ("netflix", "amazon prime", "hulu")

# Keywords used to infer credit or debit when the transaction type is missing.
CREDIT_WORDS = ("payroll", "payment", "deposit", "credit", "bonus")
DEBIT_WORDS = ("rent", "purchase", "debit", "fee", "withdrawal")

# A customer is predicted to default at or above this probability.
DECISION_THRESHOLD = 0.5


@dataclass(frozen=True)
class FeaturePolicy:
    """Category keywords, recency window and consistency threshold for feature engineering."""

    salary_words: tuple[str, ...] = SALARY_WORDS
    risky_words: tuple[str, ...] = RISKY_WORDS
    housing_words: tuple[str, ...] = HOUSING_WORDS
    subscription_words: tuple[str, ...] = SUBSCRIPTION_WORDS
    recent_days: int = 30
    consistent_share: float = 0.9


@dataclass(frozen=True)
class RecurrencePolicy:
    """Thresholds for detecting recurring monthly payments to a payee and marking them as lapsed."""

    min_months: int = 3
    min_regularity: float = 0.75
    lapse_days: int = 45


@dataclass(frozen=True)
class FinancialStressPolicy:
    """Payment-to-income ratios above which a commitment indicates financial stress."""

    housing_share: float = 0.4
    subscription_share: float = 0.05


@dataclass(frozen=True)
class AuditPolicy:
    """Valid ranges for transaction amounts and timestamps."""

    now: datetime = field(default_factory=datetime.now)
    amount_limit: float = 1_000_000.0
    future_days: int = 365
    earliest: datetime = datetime(2000, 1, 1)


@dataclass(frozen=True)
class ServiceLevels:
    """Alert thresholds for the scoring service."""

    latency_ms: float = 100.0
    slow_share: float = 0.05
    error_rate: float = 0.01
    availability: float = 0.995
