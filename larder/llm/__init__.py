"""Text corpus preparation for language model training.

| Module | Purpose |
|---|---|
| ``language`` | Identify languages from text, markup and URL |
| ``quality`` | Remove low-quality lines and reject documents that lose too much content |
| ``quality_classifier`` | Train a text quality classifier on labelled documents |
| ``periodic_runs`` | Detect and collapse consecutively repeated word sequences |
| ``line_dedup`` | Deduplicate line sequences across the corpus, keeping the first occurrence |
| ``near_dedup`` | Cluster near-duplicates and keep one document per cluster |
| ``decontamination`` | Detect and remove verbatim overlap with test sets |
| ``licenses`` | Detect each file's licence from its own notice or its parent directories |
| ``secret_scan`` | Detect and redact credentials |
| ``chat`` | Reconstruct conversations from event logs and render them with a loss mask |
| ``conversation_repair`` | Restore alternating turns in malformed conversations with minimum-cost edits |
| ``mixing`` | Upsample or downsample sources to target weights |
| ``sharding`` | Shuffle uniformly into shards of exact sizes |

Documents have an integer ``doc_id`` and a ``text``. Operators that return documents pass all other
columns through, except that a result column replaces an input column with the same name.
Intermediate tables are written to ``spark.checkpoint.dir``. All randomness is derived by hashing the rows
with a seed, so a task retried after an executor failure produces the same rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
