"""Structured Streaming jobs: curating match records as they arrive, keeping
the league summary current, and keeping each fixture's current result from
the live results feed. Each keeps its progress and state in a checkpoint
folder and resumes after a stop without losing or repeating records."""

from touchline.streaming.sources import stream_table, table_glob

__all__ = ["stream_table", "table_glob"]
