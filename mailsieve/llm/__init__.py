"""Training-corpus preparation: packing, deduplication, mixing, search and text labelling on Spark."""
