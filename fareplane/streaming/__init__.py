"""Structured Streaming jobs that keep fare tables current as rows land.

Every stream is checkpointed and writes through ``foreachBatch`` into a
changelog: each micro-batch overwrites its own ``batch_id=<n>`` folder, so a
batch replayed after a failure rewrites the same folder and nothing is lost
or doubled.  The current table is the row that counts per key, read from folded changes.
Running sums live in the state store (RocksDB when configured); upserts need
none.  There is no watermark: late rows always update their key.
"""
