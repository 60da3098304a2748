"""Streaming jobs that never drop late data and resume from their checkpoints on restart."""
