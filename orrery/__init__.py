"""orrery: clustering and word-frequency analytics as Spark DataFrame jobs.

The package is organised by role:

* ``orrery.functions``  column expressions (hashing, tokenizing, number checks, vector maths)
* ``orrery.sources``    readers and writers of the text formats the jobs exchange
* ``orrery.operators``  DataFrame -> DataFrame building blocks (parse, validate, assign, aggregate, count)
* ``orrery.plans``      whole jobs and reports over a folder of tables
* ``orrery.streaming``  the same work as Structured Streaming queries
"""

__version__ = "0.1.0"
