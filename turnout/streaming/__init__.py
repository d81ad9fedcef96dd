"""Streaming jobs that run until stopped and resume from their checkpoints."""
