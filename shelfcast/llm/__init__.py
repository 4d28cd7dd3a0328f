"""Operators that prepare text corpora for training language models.

Functions of this package that run on executors travel with their job, so the
package has to be installed where the Spark driver runs only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
