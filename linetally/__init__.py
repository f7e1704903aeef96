"""linetally: batch and streaming text-record analytics on Spark DataFrames.

The library counts words across a corpus, ranks audience lists with a top-N that
keeps ties, orders values within each key (the "secondary sort"), upserts and
looks up keyed tables, and reads and writes tab-separated text. Every operator
is a function from DataFrame to DataFrame made of built-in Spark expressions, so
Catalyst plans it and whole-stage code generation runs it.

Subpackages:

* ``functions`` -- column expressions: field splitting, Java-style trimming and
  number parsing, calendar days.
* ``sources`` -- readers for text files and line tables.
* ``sinks`` -- unquoted text writers with an overwrite guard.
* ``operators`` -- tokenizing, aggregation, ordering, top-N with ties, keyed
  upsert and lookup, sketches and graph components.
* ``plans`` -- the end-to-end jobs and queries built from the operators.
* ``streaming`` -- the same jobs kept up to date from a stream of landed rows.
"""

__version__ = "0.1.0"
