"""Batch jobs that load and refresh a warehouse."""
