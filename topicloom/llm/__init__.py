"""Operators that prepare a text corpus for training language models.

``top_k``            exact nearest neighbours by inner product
``packing``          fixed-length token sequence packing with little padding
``decontamination``  detection of benchmark leakage in documents, even if reworded
``secret_scan``      credential detection by pattern and low compressibility
``license_scan``     detection of licence texts and notices, with coverage and spans
``lm_scoring``       an n-gram language model that scales with the corpus
``language_id``      a byte-level convolutional language classifier
``warc``             web archives, with URL lookup through ``capture_index``
``jaccard_join``     clustering of near-duplicate documents
``line_dedup``       exact and fuzzy line deduplication

``queries`` applies each operator to a folder of tables. The remaining modules are helpers.

Operators read only the specified columns, so extra columns cannot cause name collisions.
Intermediate tables are written to ``spark.checkpoint.dir`` and survive executor failures.
Nothing else in the library imports this package.
"""
