"""Operators that turn a table of documents into training data for language models.

Documents have an integer ``doc_id`` and a ``text``. Unless an operator says otherwise:

* every row is a separate document, even if its id is null or the whole row is duplicated;
* null text is treated as empty, and every text is processed whole, so task memory scales with
  the longest text rather than with the partition size;
* other columns are ignored, whatever their names, and filters return them unchanged;
* an empty table produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
