"""Structured Streaming jobs over delivered files landing in a folder.

Files land as Parquet rows of (file_name, arrived_at, content); each
micro-batch takes one landed file group in arrival order.  Every sink is
written per batch id into a new attempt folder and read back one attempt per
batch, so a batch replayed after a failure neither doubles nor loses rows,
nothing is ever overwritten, and the checkpoint lets a stopped job resume
where it left off.
"""
