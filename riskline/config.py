"""Constants shared by the jobs: feature order, rule tiers, thresholds."""

# The eight model features, in the order the scaler and both forests use.
FEATURES = [
    "amount",
    "hour",
    "day_of_week",
    "tx_per_user_last_1h",
    "avg_amount_last_24h",
    "amount_to_avg_ratio",
    "is_night",
    "high_frequency",
]

# The five features a scoring request carries; the other three are derived.
REQUEST_FIELDS = ["amount", "hour", "day_of_week", "tx_per_user_last_1h", "avg_amount_last_24h"]

# Defaults for keys missing from a request (average defaults to the amount).
REQUEST_DEFAULTS = {"amount": 0.0, "hour": 12, "day_of_week": 0, "tx_per_user_last_1h": 1}

# Hours counted as night: midnight to 05:59 and 23:00 to 23:59.
NIGHT_HOURS = [0, 1, 2, 3, 4, 5, 23]

# More than this many transactions in the last hour is "high frequency".
HIGH_FREQUENCY_ABOVE = 5

# Amount rule used when no model is available: (strict lower bound, score).
RULE_TIERS = [(5000.0, 0.75), (2000.0, 0.45)]
RULE_BASE_SCORE = 0.15

# Weights of the forest probability and the clipped isolation score.
FOREST_WEIGHT = 0.7
ISOLATION_WEIGHT = 0.3

# A score at or above this flags the transaction.
FLAG_THRESHOLD = 0.5

# Placeholder history the scoring stream sends when it has no real history.
PLACEHOLDER_COUNT = 1
PLACEHOLDER_AVG_FACTOR = 0.8

# Model registry defaults.
DEFAULT_MODEL_NAME = "fraud-detector"
RANDOM_FOREST = "random_forest"
ISOLATION_FOREST = "isolation_forest"

# Training hyperparameters.
SEED = 42
TEST_SIZE = 0.2
RF_TREES = 200
RF_MAX_DEPTH = 10
RF_FEATURES_PER_SPLIT = 2
IF_TREES = 200
IF_MAX_SAMPLES = 256
CONTAMINATION = 0.05

# History windows in milliseconds.
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
