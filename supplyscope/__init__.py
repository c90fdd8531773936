"""supplyscope: order and supply-chain reports as Spark DataFrame plans.

``sources`` loads and checks the eight tables, ``functions`` holds the shared
column expressions, ``operators`` the relational building blocks, ``plans``
the reports and data checks, ``streaming`` the jobs over arriving order
lines, and ``jobs`` one runnable entry point per report.
"""

__version__ = "0.1.0"
