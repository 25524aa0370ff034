"""Structured Streaming jobs that incrementally update stored tables as source files arrive.

Each run processes the files added since the last run with the same ``target``, then returns the
stored table. Watermarks are not used because rows can arrive days late and must not be dropped.
"""
