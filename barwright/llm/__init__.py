"""Operators that prepare text corpora for training language models.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and

- returns one row per input row, so duplicates are preserved and empty input produces empty output;
- treats null text as an empty string and never truncates text;
- preserves all other columns, except that an output column replaces an input column of the same name.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""
