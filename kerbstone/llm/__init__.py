"""Operators that prepare text corpora for language model training. See the package ``README.md``.

The rest of Kerbstone does not depend on this package. Its task code is pickled by value and shipped
with each job, so executors need NumPy, PyArrow and pyahocorasick installed, but not Kerbstone.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
