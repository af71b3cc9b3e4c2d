"""Generic DataFrame operators: seeded ranking and sampling, trailing-horizon aggregates,
star enrichment and graph components."""
