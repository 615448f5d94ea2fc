"""Training-data jobs over text corpora: cleaning, deduplication, mixing, tokens."""
