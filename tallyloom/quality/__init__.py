"""Data quality checks, feed monitoring, and the quality gate for publishing the order fact."""
