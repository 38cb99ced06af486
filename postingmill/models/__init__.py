"""Models that predict missing posting attributes, trained with Spark ML and evaluated on held-out rows."""
