"""Batch jobs that read from input paths and write to output paths.

A line input is a raw text file, directory or glob, or a stored line table ending in ``.parquet``. Jobs never
overwrite or delete outputs; jobs that maintain a table append to it through a journal.
"""
