"""Row-level rules implemented as Column expressions, using only built-in Spark functions.

Each rule takes column names and returns a Column. Apply all of a table's rules in a single
``select`` or ``withColumns`` so that each reads the raw values rather than another rule's output.
Results are independent of ANSI mode and the session time zone.
"""
