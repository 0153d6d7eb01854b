"""Structured Streaming jobs: fact ingest, rollups, counter rates, alert transitions, change apply.

Micro-batch outputs are written under a ``batch_id=<n>`` partition with
dynamic partition overwrite, so a batch that Spark replays after a failure
rewrites exactly its own output: every sink is idempotent per micro-batch,
and the stream checkpoint lets a stopped job resume where it left off.
"""
