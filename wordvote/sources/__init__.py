"""Readers and writers for tables, folder trees, SequenceFiles, models and predictions."""
