"""Default positions and parameters of the jobs."""

from datetime import datetime, timezone

# Feed position at which the member_rows and order_rows snapshots were read,
# and the snapshot time itself (2024-03-01 00:00:00 UTC).
SNAPSHOT_CUTOVER = 170925120000000000
SNAPSHOT_TIME = datetime(2024, 3, 1, 0, 0, 0, tzinfo=timezone.utc)

# Position used by the state-as-of report when none is given (2024-03-08 00:00 UTC).
DEFAULT_AS_OF = 170985600000000000

# Databases and table patterns followed by the table-selection job.
SELECTED_DATABASES = ["shop", "monitor"]
SELECTED_TABLES = [r"shop\.order_.*", r"shop\.orders", r"monitor\.camera_status"]

# Late-arrival threshold: changes arriving over ten minutes after commit.
LATE_THRESHOLD_MS = 10 * 60 * 1000

# Mention list of webhook alerts.
ALERT_MENTIONS = ["@all"]

# Feed position at which the orders table is taken off the capture list.
TAKEN_OFF = 170959680000000000
