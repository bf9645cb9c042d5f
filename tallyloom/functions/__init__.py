"""Column expressions shared by all jobs: business flags, money and time."""
