"""End-to-end jobs that generate predictions from raw passenger data."""
