"""Structured Streaming jobs over incoming bid files."""
