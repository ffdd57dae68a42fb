"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark, so late data is never dropped. Each job stores its checkpoint alongside its output, and
restarting it with the same output directory resumes processing without data loss or duplicates.
"""
