"""Structured Streaming jobs. All of them process late data and resume after a restart."""
