"""Operators that turn a corpus of documents into training data for language models.

Every operator takes a DataFrame with ``doc_id`` and ``text``; some also need ``lang`` and ``source``. Unless
documented otherwise:

* null text is treated as an empty string, and a null language or source forms its own group;
* texts are never truncated, and words are delimited by ASCII whitespace;
* rows with a null or duplicate ``doc_id`` are kept as separate rows;
* extra columns are ignored regardless of name, and empty input produces an empty result.

The DataFrame should be backed by a stored table: operators may scan it several times, and a task retried after
executor loss must read the same rows in the same order.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
