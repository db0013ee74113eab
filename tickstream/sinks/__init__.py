"""Writers for the keyed tables: partition-wise upserts and small snapshot overwrites."""

from tickstream.sinks.tables import overwrite_snapshot, rebalanced, upsert_partitions

__all__ = ["overwrite_snapshot", "rebalanced", "upsert_partitions"]
