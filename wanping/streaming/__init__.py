"""Structured Streaming jobs: trends, first sightings, serving and sale loads.

Each job reads a folder of arriving Parquet files as a stream and keeps its
progress in a checkpoint folder, so a restarted job resumes from the last
committed micro-batch. Outputs are versioned tables: a replayed micro-batch
writes a new version of the same output instead of adding rows.
"""
