"""Structured Streaming jobs: trend boards, landing, dedup, archiving and scoring.

Every job takes a streaming DataFrame (or a source folder), a sink folder and
a checkpoint folder, so a stopped job resumes where it left off and a replayed
micro-batch overwrites its own output instead of adding to it.
"""
