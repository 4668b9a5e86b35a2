"""End-to-end jobs over the student-year, passenger and raw CSV tables."""
