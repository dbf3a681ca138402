"""Text preprocessing for language-model training: filtering, deduplication, redaction and packing.

Operators take documents as a DataFrame with ``doc_id`` and ``text``. Each row is evaluated on its
own text, even if its id is null or duplicated; rows with the same id and text count as one document
in corpus statistics. Columns added by an operator overwrite input columns of the same name, and all
other columns pass through regardless of their names.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
