"""Operators that prepare text and embeddings for language-model training.

Python steps of this subpackage travel to the executors inside the job itself, so the
package needs no separate installation there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
