"""Text preparation for language model training: filtering, deduplication, mixing, encoding, packing.

Each operator has its own module, which documents its algorithm and how it handles malformed rows.
Nothing outside this subpackage depends on it.
"""
