"""Batch jobs that read sources, apply operators and write tables. All are safe to interrupt and rerun."""
