"""Operators that prepare text corpora for training language models.

Each module holds one operator and works on any DataFrame with the columns it
names; :mod:`statpanel.llm.queries` applies them to a folder of tables.
"""
