"""The warehouse models: staging, intermediate, marts and the star schema."""
