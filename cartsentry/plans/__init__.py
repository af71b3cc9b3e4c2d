"""Feature jobs, reports and end-to-end runs built from the operators and functions."""
