"""Core models: staging, lookup tables, and fact tables at order, line and shipment grain."""
