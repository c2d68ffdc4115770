"""Text-corpus preparation: filtering, deduplication, decontamination, extraction and packing."""
