"""Training-data operators: deduplication, scoring, redaction, mixing, packing and token files."""
