"""Text corpus preprocessing for language model training.

Each operator is a module whose functions take and return DataFrames:

================== ==========================================================================
``url_filter``      allow and block rules, and a tree of path templates learned from labels
``html_extraction`` main content extraction from web pages using per-host wrapper induction
``warc``            deterministic, sharded web archives with revisit records
``language``        language identification: family first, then one-versus-one SVMs within it
``toxicity``        a classifier trained on confirmed toxic examples and unlabelled text
``line_dedup``      exact and fuzzy line deduplication using MinHash on character shingles
``near_dedup``      near-duplicate document detection using HyperMinHash on word shingles
``fingerprints``    order-independent fingerprints with incremental per-paragraph updates
``decontamination`` benchmark overlap detection using spaced seeds to allow word substitutions
``pieces``          SentencePiece encoding with n-best segmentation, and decoding
================== ==========================================================================

``queries`` applies them to a directory of corpus tables. The other modules are shared utilities.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
