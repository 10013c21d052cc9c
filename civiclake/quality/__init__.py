"""Data quality checks that gate a build, load audits, and suggested label corrections."""
