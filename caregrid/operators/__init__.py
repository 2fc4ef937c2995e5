"""Generic DataFrame operators: size-checked broadcast, hot-key salting,
point-in-time (as-of) joins, type-2 history merge, check results."""
