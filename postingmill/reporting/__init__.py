"""Markdown report generation. Each line is a DataFrame row, so reports scale to any length."""
