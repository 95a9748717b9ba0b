"""Text preprocessing for language model training: filters, scans, deduplication and packing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. The ``queries``
module applies them to the tables in a data directory. All operators follow these conventions:

- Other columns are ignored, regardless of name or value. Filters pass them through unchanged.
- Null text is treated as empty, and text is never truncated.
- Empty input produces empty output.
- Tie-breaking and duplicate handling are documented in each operator's docstring.
"""

from pyspark import cloudpickle

import tallyhouse

# Serialize the library's code with each task so that executors do not need it installed.
cloudpickle.register_pickle_by_value(tallyhouse)
