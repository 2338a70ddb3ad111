"""Job entry points that read and write tables. Jobs never modify their input or overwrite existing data."""
