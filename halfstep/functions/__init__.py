"""Column expressions shared by the jobs (JSON codecs, comparisons)."""
