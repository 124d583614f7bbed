"""Training-data operators: licence scans, quality rules, deduplication, personal data,
fingerprints, source mixing, tokenization, language identification and web archives."""
