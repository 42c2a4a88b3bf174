"""Text preprocessing for language-model training: filtering, deduplication, mixing, tokenisation and sharding.

Operators take and return DataFrames. Documents have the columns ``doc_id`` (an integer) and ``text``, plus
``source`` or ``lang`` where an operator requires them. Extra columns never cause name collisions.
``queries`` applies each operator to the tables in a data directory. The rest of the library does not use this package.
"""
