"""Models trained on position history. Each supports fitting, saving, loading and inference."""
