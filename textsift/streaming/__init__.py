"""Structured Streaming jobs: corpus ingest, running recall, scoring and hourly counts.

Every job reads its source as a stream under the table's declared schema,
keeps progress (offsets, and state where there is any) in a checkpoint
folder, and writes its output so that a restarted micro-batch replaces what
an interrupted attempt wrote. ``trigger="available"`` processes everything
present and stops, which is how the jobs run over a finished table.
"""
