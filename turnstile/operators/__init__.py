"""Reusable DataFrame operators: fact rollups and top-k selection."""
