"""End-to-end jobs: each reads its input paths, runs operators, writes its outputs and logs its results.

A job overwrites only its own subdirectories of the output directory and leaves the rest unchanged.
"""
