"""Structured Streaming jobs that incrementally maintain warehouse tables.

Reports can arrive months late and must not be dropped, so no job uses a watermark. State is therefore stored in
RocksDB rather than on the heap. Every sink is idempotent under batch replay, so restarting a job against the
same warehouse neither loses nor duplicates rows.
"""
