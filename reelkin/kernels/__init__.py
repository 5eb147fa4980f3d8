"""NumPy kernels for operations with no Spark built-in. Each runs on one bounded-size tile of data.

The modules are pickled by value, so executors need NumPy and Arrow but do not need this package installed.
"""

from pyspark import cloudpickle

from reelkin.kernels import least_squares, links, overlaps, user_tiles

for _module in (least_squares, links, overlaps, user_tiles):
    cloudpickle.register_pickle_by_value(_module)
