"""Topic analytics for question-and-answer posts, on Apache Spark.

Each layer depends only on those listed above it:

``functions``  column expressions: text cleaning, tag parsing, safe casts
``sources``    readers and writers: Parquet, delimited text, JDBC, versioned tables
``operators``  DataFrame transformations
``model``      the topic classifier: training, prediction, explanation, persistence
``plans``      batch jobs that read from and write to storage
``streaming``  incremental jobs that process new deliveries
``queries``    named analytical queries over a folder of tables
``llm``        optional: text corpus preparation for training language models
"""

__version__ = "0.1.0"
