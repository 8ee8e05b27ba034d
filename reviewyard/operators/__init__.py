"""Layer transforms: raw loads, silver typing, gold shaping, merges and checks."""
