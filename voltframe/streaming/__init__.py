"""Incremental and streaming maintenance of the current-readings and daily tables."""
