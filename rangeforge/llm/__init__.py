"""Operators that prepare text and vector tables as training data for language models.

Each module holds one operator with a general interface (DataFrames in, DataFrames
out); ``queries`` applies them to whole tables. Rules shared by all of them:

* a null text counts as an empty one, and other columns of the input are ignored;
* ids are 64-bit integers; rows that share an id are copies of one document;
* intermediate tables go under the session's ``spark.checkpoint.dir``.
"""
