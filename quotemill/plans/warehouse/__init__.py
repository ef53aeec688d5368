"""Incrementally maintained warehouse tables and rollups of the cleaned history."""
