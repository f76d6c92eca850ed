"""Text preparation for language model training: filter, deduplicate, tokenise, pack and search.

Text operators take a DataFrame with the columns ``doc_id`` (an integer) and ``text``. They never
truncate texts, and empty input produces empty output. Operators that add columns overwrite any
existing column of the same name and preserve all others. The rest of the library doesn't depend on
this subpackage.
"""
