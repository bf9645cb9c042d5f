"""CSV ingestion and export: reseller file drops, schema drift detection and raw table exports."""
