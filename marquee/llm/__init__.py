"""Operators for preparing text corpora: tokens, personal data, duplicates, archives, packing, filters."""
