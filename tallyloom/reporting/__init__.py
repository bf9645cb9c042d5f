"""Finance reports: daily revenue, reconciliation, the month-end close, and merchant and product breakdowns."""
