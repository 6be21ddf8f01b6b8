"""Batch jobs with side effects. Each is idempotent and safe to rerun after an interruption."""
