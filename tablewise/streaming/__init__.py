"""Structured Streaming jobs that keep results current while rows arrive.

Every job reads Parquet files as they land in a folder, keeps its state in a checkpoint folder
and writes each micro-batch's updated rows to a changelog table (``changelog.py``), so a stopped
job resumes where it left off without losing or repeating rows.
"""
