"""DataFrame operators: conforming, merges, temporal joins, sequences, rules."""
