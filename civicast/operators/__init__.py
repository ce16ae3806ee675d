"""Reusable DataFrame operators: dense panels, rolling frames, top-1 picks."""
