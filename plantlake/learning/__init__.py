"""Models that impute missing maintenance data, each evaluated on held-out labels."""
