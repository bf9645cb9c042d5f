"""Incremental updates that apply new rows and corrections to stored tables without a full rebuild."""
