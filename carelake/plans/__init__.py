"""Reports, lookups, checks and change jobs, each a function of the tables."""
