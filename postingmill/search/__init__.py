"""Job title search and saved search analytics."""
