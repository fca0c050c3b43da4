"""DataFrame operators: validation, rollups, ordering, profiling and audits."""
