"""Operators that turn a document corpus into language-model training data.

Each module holds one operator over DataFrames; ``queries`` applies them to
the tables of a source folder.  Nothing else in the library imports this
package.
"""
