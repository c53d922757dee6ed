"""Structured Streaming jobs that read log files and requests from landing directories."""
