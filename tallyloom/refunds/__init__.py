"""Merge three overlapping refund feeds into one fact table, allocate refunds to lines and compute net revenue."""
