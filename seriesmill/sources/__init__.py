"""Data sources: input table readers and the recorded, remote and stored series sources."""
