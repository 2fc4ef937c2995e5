"""Structured Streaming forms of the roll-ups.

Both jobs keep their progress in a checkpoint folder (offsets and state), and
write each micro-batch's updated rows to a per-batch folder through
``foreachBatch``.  A batch folder counts only once committed, and a batch
replayed after a restart finds its committed folder and writes nothing, so
output is exactly once.  The current result is the latest row per key.
"""
