"""Structured Streaming jobs over a folder of export files."""
