"""Sources: landed delivery lines, CSV day folders, the object listing and stored tables."""

from sluice.sources.landed import Deliveries, LINE_KEYS
from sluice.sources.snapshot import Snapshot

__all__ = ["Deliveries", "LINE_KEYS", "Snapshot"]
