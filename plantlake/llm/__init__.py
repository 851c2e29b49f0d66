"""Text preprocessing operators for LLM training. The rest of the library does not depend on them.

Each operator reads only the columns listed in its docstring and returns its own output columns, so
extra input columns never cause name collisions. Null text is treated as an empty string, and empty
input produces empty output. A *word* is a sequence of characters other than ASCII whitespace.
"""
