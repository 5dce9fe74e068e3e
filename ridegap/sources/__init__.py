"""Data source readers and writers. Every reader uses an explicit schema."""
