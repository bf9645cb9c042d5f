"""SCD Type 2 merchant history and point-in-time tier lookups for orders."""
