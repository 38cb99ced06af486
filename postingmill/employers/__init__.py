"""Employer analytics: entity resolution, ownership, industry and hiring trends."""
