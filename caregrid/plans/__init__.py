"""The clinic-network models built from the generic operators: staging views,
dimensions, facts, marts, measures, report tables, quality suites and the
gated daily refresh."""
