"""Writers for stored tables, exports and the reject log."""

from cartflow.sinks.tables import TableStore

__all__ = ["TableStore"]
