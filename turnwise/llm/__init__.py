"""Prepare text and conversations as training data for language models.

Document operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- empty input produces an empty result with the usual schema;
- other columns pass through, unless an output column of the same name replaces them.

``turnwise.llm.queries`` applies each operator to a directory of tables.
"""
