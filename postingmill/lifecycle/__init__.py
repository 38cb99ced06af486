"""Posting lifecycle analytics: listing duration, version history, applicant growth and reposts."""
