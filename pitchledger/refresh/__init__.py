"""Refresh pipeline: apply complete deliveries to a store and publish the cleaned tables from it.

The *store* holds the raw tables and the audit trail, and is the source of truth for what has been
applied. The *output* holds the cleaned tables and ``final_view``, derived solely from the raw tables.
Each is committed atomically, the store first, so an interrupted refresh can safely be rerun.
The output records its source state and as-of date, and is refreshed when either changes.
"""

from pitchledger.refresh.audit import AUDIT_TABLES, Audit
from pitchledger.refresh.strict import StrictRefresh

__all__ = ["AUDIT_TABLES", "Audit", "StrictRefresh"]
