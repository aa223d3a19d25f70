"""Structured Streaming jobs.  Each reads arriving files with ``readStream``,
does its work per micro-batch in ``foreachBatch`` (or as a stateful
aggregation), keeps progress in a checkpoint, and writes batch-keyed output
so a replayed batch overwrites itself instead of duplicating rows."""
