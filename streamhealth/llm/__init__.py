"""Text corpus preparation for language model training.

The operators take DataFrames of documents, web pages or crawl records. Nothing else in the library
depends on them. Python code that runs on executors is pickled by value and shipped with each task,
so the executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
