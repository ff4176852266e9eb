"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job checkpoints its progress under its output directory and resumes from there on restart.
Replays are idempotent: a replayed batch overwrites its previous output.
"""
