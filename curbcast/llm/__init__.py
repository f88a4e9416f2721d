"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a string `text`. Nothing else in curbcast depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
