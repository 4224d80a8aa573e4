"""Structured Streaming jobs.

Each job has its own directory for checkpoints and output. ``follow`` returns unstarted writers so that
the caller can choose the trigger, and ``read`` returns the current result. No job uses a watermark,
because checklists can arrive months late and must still be included.
"""
