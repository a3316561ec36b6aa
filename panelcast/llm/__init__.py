"""Text preprocessing for LLM training: extraction, filtering, deduplication and packing.

Operators take ``documents``, a DataFrame with an integer ``doc_id`` and a string ``text``, or
``pages`` with ``page_id``, ``url`` and ``html``. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- every input row gets its own result, including duplicate rows and rows with null ids;
- empty input produces an empty result with the usual schema;
- extra columns are ignored by reports and preserved by filters, regardless of their names.

``jobs`` applies each operator to the tables in a data directory. Nothing else in the library
depends on this subpackage.
"""
