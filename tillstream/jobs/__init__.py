"""Batch jobs that run against a store, either on a schedule or manually."""
