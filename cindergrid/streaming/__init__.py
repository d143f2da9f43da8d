"""Structured Streaming jobs.

Each job processes the files that have arrived since its last run with the same ``out_dir`` and
returns the updated table. If ``every`` is set to a trigger interval, it runs continuously instead.
No job uses a watermark, so late data is never dropped.
"""
