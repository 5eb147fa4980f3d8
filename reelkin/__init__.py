"""Reelkin: Spark jobs for user similarity, recommendation and evaluation on movie ratings."""

__version__ = "0.1.0"
