"""Text preprocessing for language model training: filtering, deduplication, scoring, mixing and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``, or of pages with
``page_id``, ``url`` and ``html``. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
