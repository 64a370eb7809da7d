"""Event sources: stored feeds, text files and their line formats."""
