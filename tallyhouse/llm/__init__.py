"""Text preprocessing for language model training: extract, filter, deduplicate, mix and pack.

No other part of the library imports this subpackage. Its operators follow these conventions:

- Null text is treated as an empty string, and input text is never truncated.
- Other columns are ignored or passed through. Output columns overwrite any with the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with task closures, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
