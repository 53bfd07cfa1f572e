"""Parameters of the bundled deployment's jobs; every job also takes them as arguments."""

from datetime import datetime, timezone

# The two full copies of the user table: the replica base and the latest state.
OLD_SNAPSHOT = datetime(2024, 3, 2, tzinfo=timezone.utc)
NEW_SNAPSHOT = datetime(2024, 3, 6, tzinfo=timezone.utc)
# The relay cursor the incremental poll starts from.
RELAY_CURSOR = (datetime(2024, 3, 4, tzinfo=timezone.utc), 0)
# Number of partitions of the change topic; messages go to partition user_id mod this.
TOPIC_PARTITIONS = 4
# A later copy of a message within this many seconds is a redelivery.
REDELIVERY_SECONDS = 3600
# Changes of the user table from this time on came from a faulty run and can be undone.
FAULTY_FROM = datetime(2024, 3, 5, tzinfo=timezone.utc)
