"""Operators that turn a text corpus into training data for language models.

``neighbours``       nearest-neighbour search using binary quantization of rotated vectors
``line_chunks``      deduplication of repeated line sequences
``jaccard``          near-duplicate clustering by exact shingle similarity
``lm_scoring``       log probabilities from a causal self-attention model
``toxicity``         classifier chains over categories of harmful text
``passages``         near-duplicate passage detection by collinear chaining
``language``         language identification by error-correcting output codes
``packing``          vector best-fit packing of tokens into sequences
``decontamination``  benchmark contamination detection in plain Spark SQL
``sharding``         equal-size sharding using sampled range boundaries
``queries``          entry points that run each operator on a directory of tables

Documents are rows with an integer ``doc_id`` and a string ``text``. Operators read only these columns, so
other columns may have any name. When input columns are passed through, an output column overwrites any with
the same name. Intermediate tables are written to ``spark.checkpoint.dir``. The rest of the library does not
import this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
