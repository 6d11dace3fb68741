"""Text preprocessing operators for LLM training corpora. See this package's README.md."""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors need only this package's dependencies, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
