"""Text preprocessing for LLM training: filtering, deduplication, redaction, mixing and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless noted otherwise:

- Null text is treated as empty, and text is never truncated on read.
- Words are delimited by ASCII whitespace.
- Documents are ordered by id, nulls last. Different texts with the same id are separate documents, in an
  arbitrary but deterministic order. Duplicate rows count as one document, and each row receives its result.
- Other columns are ignored regardless of name, and empty input produces empty output.
- Words, shingles and texts are compared by 64-bit hash. Expect about three collisions among ten billion values.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
