"""Business settings shared across jobs."""

from collections.abc import Collection

ENVIRONMENTS = ("test", "dev", "prod")
# These environments train on all tickers and delete their raw snapshot afterwards.
PRIMARY_ENVIRONMENTS = ("dev", "prod")
SOURCES = ("feed", "bulk")

# The test environment trains only on these tickers; every run reports their errors separately.
SAMPLE_TICKERS = ("QUVEX.XQ", "ZORMI.XQ")
DEFAULT_MODEL = "default"

LAGS = 3
STEPS = 5
TRAIN_RATIO = 0.8

FETCH_DAYS = 209 * 7
HISTORY_DAYS = 5 * 365 + 1
SERVING_DAYS = 14 * 7
MAX_LATENESS_DAYS = 7
MONITORED_DAYS = 20


def require_choice(setting_name: str, value: str, choices: Collection[str]) -> str:
    """Return ``value``, or raise ``ValueError`` if it is not one of ``choices``."""
    if value not in choices:
        raise ValueError(
            f"unknown {setting_name} {value!r}; expected one of {', '.join(choices)}"
        )
    return value
