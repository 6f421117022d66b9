"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer `doc_id` and a `text` column; some also read
`lang` and `source`. Other columns may have any name. Reports have their own schemas, while
functions that filter or rewrite a corpus preserve the input columns.
"""
