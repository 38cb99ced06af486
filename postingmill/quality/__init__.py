"""Data quality checks for raw and cleaned postings."""
