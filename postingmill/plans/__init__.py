"""Batch jobs that load postings from landed files into tables, exports and the report."""
