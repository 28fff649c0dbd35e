"""Default parameters of the monitoring rules, detectors, ETL and model.

Every job takes these as keyword arguments; the values here are only defaults.
"""

from __future__ import annotations

import datetime as _dt

# Countries whose transactions raise a 'High-Risk Country' alert; matched exactly.
HIGH_RISK_COUNTRIES = (
    "North Korea",
    "Iran",
    "Afghanistan",
    "Syria",
    "Sudan",
    "Yemen",
    "Venezuela",
    "Iraq",
    "Myanmar",
    "Libya",
)

# Bank rule thresholds.
LARGE_AMOUNT = 10000
DAILY_LIMIT = 10
ROUND_MULTIPLE = 1000
RAPID_GAP_SECONDS = 60

# Bank alert labels, one per rule, in report order.
HIGH_RISK_COUNTRY = "High-Risk Country"
RAPID_SUCCESSION = "Rapid Succession"
ROUND_AMOUNT = "Round Amount"
HIGH_FREQUENCY = "High Frequency"
NEW_PAYEE = "New Payee"
LARGE_AMOUNT_LABEL = "Large Amount"
BANK_RULE_LABELS = (HIGH_RISK_COUNTRY, RAPID_SUCCESSION, ROUND_AMOUNT, HIGH_FREQUENCY, NEW_PAYEE)

# Crypto detector parameters.
CRYPTO_HIGH_VALUE = 10000
CLUSTER_SIZE_LIMIT = 5
CRYPTO_GAP_MINUTES = 10

# Crypto risk score weights, cap and the score at which a transfer is 'High Risk'.
WEIGHT_HIGH_VALUE = 30
WEIGHT_WATCHLIST = 50
WEIGHT_COMPLEX = 20
SCORE_CAP = 100
HIGH_RISK_SCORE = 70
HIGH_RISK_TIER = "High Risk"
MODERATE_RISK_TIER = "Moderate Risk"

# Retention and polling.
RETENTION_DAYS = 30
POLL_SECONDS = 300

# Compliance ETL.
REPORTING_THRESHOLD = 1000
CENTS_PLACES = 2

# Suspicious Activity Reports.
SAR_COMMENTS = "Automatically generated SAR for suspicious activity."
UNKNOWN_SUBJECT = "UNKNOWN"

# Fraud model.
TEST_SHARE = 0.2
SEED = 42
N_CANDIDATES = 50
N_FOLDS = 3
FRAUD_FEATURES = ("Time",) + tuple(f"V{i}" for i in range(1, 29)) + ("Amount",)
SCALED_FEATURES = ("Amount", "Time")

# The point in time that monitoring passes, retention and reports use when none is given.
DEFAULT_AS_OF = _dt.datetime(2024, 2, 10, 0, 0, 0, tzinfo=_dt.timezone.utc)
