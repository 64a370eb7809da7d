"""Shared streaming components for state management, window finalization and restart recovery."""
