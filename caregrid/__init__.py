"""caregrid: a Spark-native warehouse for clinic-network operations data.

The package turns daily extracts of a therapy clinic network (clinical, CRM and
finance systems) into dated raw snapshots, typed staging views, a star schema
with a type-2 patient dimension, monthly marts, dashboard measures and
data-quality gates.  Every step is a DataFrame-in, DataFrame-out function so
Catalyst plans the whole chain; only the I/O and pipeline modules run actions.

Layout
    sources/    raw snapshots, manifests, landing, paged/JSON/CSV readers
    functions/  scalar column helpers (surrogate keys, minute arithmetic, rounding)
    operators/  generic operators (as-of join, SCD2 merge, checks, skew salting)
    plans/      the clinic models: staging, dimensions, facts, marts, measures,
                reports, quality suites and the gated daily refresh
    streaming/  Structured Streaming versions of the roll-ups
    jobs        one entry point per job, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
