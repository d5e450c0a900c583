"""Clustering and classification.

The jobs fit many models to the same data: ten initialisations for each of thirteen values of k, and six
classifiers for each of five folds. All fits of the same model type share each pass over the data. Spark
stores the rows and runs the passes, tasks aggregate their rows into fixed-size sums with NumPy, and only
those sums and the models leave the executors.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need NumPy and Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
