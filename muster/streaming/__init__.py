"""Structured Streaming jobs.

Each job processes the files added since its last run and then stops. Rerun it with the same
`output_dir` to resume from the checkpoint with exactly-once semantics.
"""
