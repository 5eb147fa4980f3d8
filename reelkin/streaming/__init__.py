"""Structured Streaming jobs.

Changes can arrive years late and must still be applied, so a watermark cannot bound the state. State is
therefore kept in versioned tables on shared storage instead of executor memory, and each micro-batch writes
only the rows it changes. Every job resumes from its checkpoint without losing or duplicating input.
"""
