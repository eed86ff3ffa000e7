"""Batch jobs that read input paths and publish output. Each is safe to rerun if interrupted."""
