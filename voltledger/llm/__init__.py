"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. It additionally requires ``tokenizers`` on
both the driver and the executors.

A corpus is a DataFrame with ``doc_id`` and ``text``. Unless an operator documents otherwise:

* Texts are never truncated, and null text is treated as empty.
* Every row is a document, including duplicate rows and rows with a null id.
* Extra columns are ignored regardless of name, and filters pass them through unchanged.
* Empty input produces an empty result with the usual schema.
"""
