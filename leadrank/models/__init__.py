"""Lead-ranking classifiers, with utilities for validation, tuning and persistence."""
