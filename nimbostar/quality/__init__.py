"""Data quality checks for responses, feed files, feed rows and the star schema. Each takes tables and returns its results."""
