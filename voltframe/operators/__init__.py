"""DataFrame -> DataFrame operators over meter readings and daily series."""
