"""Corpus preparation for language-model training: filtering, deduplication, mixing and tokenisation.

Each operator takes a DataFrame of documents and the names of its input columns. Other columns pass through
unchanged, unless an output column of the same name overwrites them.
"""

from tallyloom.session import pickle_module_by_value

pickle_module_by_value(__name__)
