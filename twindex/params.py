"""Fixed parameters of the index project.

These values must equal the project's declared behaviour: the start of history
when a table is empty, the provider's daily publication cutoff, the floor used for
a change watermark over an empty table, the accepted code lists of the seed
checks and the tolerance of the weights-sum check.
"""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc

# First day loaded when the rates table is missing or holds no dated row.
DEFAULT_START_DATE = dt.date(2026, 1, 2)

# The provider publishes the day's rates at 16:00 UTC; earlier runs load up to yesterday.
PUBLICATION_CUTOFF_HOUR = 16

# Watermark of an empty target in incremental runs: 1900-01-01 00:00:00 UTC.
WATERMARK_FLOOR = dt.datetime(1900, 1, 1, tzinfo=UTC)

# Base currency of the daily loader when a request gives none.
DEFAULT_BASE = "EUR"

# Range lookups return 100 rows unless asked otherwise, and at most 1000.
DEFAULT_ROW_LIMIT = 100
MIN_ROW_LIMIT = 1
MAX_ROW_LIMIT = 1000

# Accepted values declared for the weights seed.
ACCEPTED_BASES = ["EUR"]
ACCEPTED_QUOTES = ["GBP", "USD", "NZD", "CAD", "AUD", "JPY", "CNY"]

# Accepted weight range, inclusive, and the weights-sum target and tolerance.
WEIGHT_MIN = 0.0
WEIGHT_MAX = 1.0
WEIGHTS_TARGET_SUM = 1.0
WEIGHTS_TOLERANCE = 0.000001

# Index level on the base date.
INDEX_BASE_LEVEL = 100.0

# Session setting that fixes the run instant of jobs that are given none, to repeat a past run.
AS_OF_CONF = "twindex.run.asOf"

# Lookup outcome messages, as the lookup service returns them.
MSG_DATE_WITH_RANGE = "date cannot be combined with start or end"
MSG_BOUNDS_TOGETHER = "start and end must be provided together"
MSG_INVALID = "invalid parameters"
MSG_NO_DATA = "No data found"

# Provider of daily rates, and the time a request may take before it counts as failed.
PROVIDER_URL = "https://api.frankfurter.dev/v1"
FETCH_TIMEOUT_SECONDS = 30.0

# Most landed files one streaming micro-batch takes; bounds a batch's size when a
# backlog has built up, while a stream that keeps up takes what arrived.
STREAM_FILES_PER_TRIGGER = 512

# Largest row count of a side that jobs broadcast without a shuffle.
BROADCAST_MAX_ROWS = 2_000_000

# Rows that one task groups and sorts, where adaptive execution would give it far more: it goes by
# the compressed size of a shuffle, and rates compress well.
ROWS_PER_TASK = 300_000
