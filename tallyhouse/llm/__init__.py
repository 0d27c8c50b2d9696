"""Operators that prepare a text corpus for training language models.

They take DataFrames with `doc_id` and `text` columns, plus `lang` or `source` where needed. The rest of the library
does not depend on this package.
"""
