"""Job market analytics: counts, listings, trends, salaries and approximate aggregates."""
