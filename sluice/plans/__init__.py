"""Plans: stored tables, the daily run, catch-up and recovery."""
