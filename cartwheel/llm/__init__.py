"""Text corpus preparation for LLM training: cleaning, deduplication, mixing, packing, storage."""
