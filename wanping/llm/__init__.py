"""Training-data operators: sharding, tokenizing, scoring, filtering and duplicate removal of document tables."""
