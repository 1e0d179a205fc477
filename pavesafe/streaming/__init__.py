"""Incremental and streaming jobs: persistent tables merged batch by batch."""
