"""Idempotent batch jobs that write their results. Rerunning after a failure adds no duplicates."""
