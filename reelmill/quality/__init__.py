"""Data quality reports: rule failures, duplicates, missing records and late arrivals."""
