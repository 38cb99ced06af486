"""Tests for the corpus operators. All generated texts and pages are synthetic."""
