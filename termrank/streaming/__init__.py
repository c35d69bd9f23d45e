"""Structured Streaming jobs: keep counts, rankings and validated lines current as records arrive.

Every job keeps its progress and state in a checkpoint folder, so a stopped job resumes at the
first unprocessed batch without losing or double-counting rows. Results are written per
micro-batch into folders named by batch id; a replayed batch adds an attempt to its folder and
readers take the newest complete one, which makes every sink exactly-once.
"""
