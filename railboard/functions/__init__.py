"""Column expressions for timestamps, JSON, fingerprints, validation and display labels."""
