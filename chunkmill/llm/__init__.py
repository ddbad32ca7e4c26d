"""Corpus preparation operators: language, duplicates, packing, extraction and search."""
