"""Structured Streaming jobs over landing folders of Parquet files.

Each job takes the folder new files land in, a target folder and a checkpoint
folder.  Progress (which files were read) and any window state live in the
checkpoint, so a stopped job resumes where it left off.
"""
