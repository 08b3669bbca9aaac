"""Sinks for outputs other than warehouse tables."""
