"""NumPy and Arrow kernels that run within a task on one bounded batch of text. They do not depend on Spark."""
