"""End-to-end plans: path-to-path jobs and queries over stored line tables."""
