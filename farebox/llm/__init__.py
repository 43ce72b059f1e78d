"""Operators that prepare text, web pages and embeddings as training data.

Every module is one operator with a general interface over DataFrames;
``jobs`` applies each of them to the stored tables.  Nothing outside this
package imports it.
"""
