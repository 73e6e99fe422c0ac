"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Unless documented otherwise:

- operators read only the specified ID and text columns, so other columns may have any name;
- null text is treated as empty, and a null ID is treated as a regular ID;
- each input row, including duplicates, produces one output row, and empty input produces empty output;
- ``drop_...`` functions return the retained rows with all their columns.
"""
