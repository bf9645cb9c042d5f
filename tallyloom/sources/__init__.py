"""Raw feed readers and shared storage for tables and intermediate results."""
