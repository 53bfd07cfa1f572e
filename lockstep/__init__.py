"""lockstep: keep relational, document and key-value copies of a user table in step, on Spark.

The package is a library of DataFrame-to-DataFrame operators with reads and writes at the
edges:

* ``sources``   readers of raw inputs (activity archives, stores, change logs, topics) and the
                ``Target`` abstraction used to write to a store.
* ``functions`` column-level building blocks (typed JSON access, wire formats).
* ``operators`` table-level operators (bag difference, contracts, change capture, replica
                apply, key-value mutations, delivery audit, numbering).
* ``plans``     named jobs that compose operators over a folder of tables.
* ``streaming`` Structured Streaming versions of the relay, apply and audit jobs.
"""

__version__ = "0.1.0"
