"""Structured Streaming jobs that update tables incrementally.

Readings can arrive years late and be revised without notice, so no watermark could bound a state store without
dropping data. These jobs keep their state in change logs instead. Each micro-batch appends mergeable partial
aggregates, and outputs are recomputed only for the affected keys. Every write is labelled with its micro-batch,
so replaying a batch after a restart is idempotent.
"""
