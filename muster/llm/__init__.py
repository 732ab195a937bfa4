"""Text corpus preparation for language-model training: filtering, deduplication, search, packing.

Operators take a DataFrame with an integer `doc_id` and a string `text`, and handle edge cases
consistently:

- Null text is treated as empty, and text is never truncated.
- Row-wise operators return one row per input row, regardless of its id. They preserve the other
  columns, but overwrite any that has the same name as an output column.
- Operators that compare or order documents require a unique id. They drop rows with a null id and
  deduplicate by id, keeping the maximum text value.
- Empty input produces an empty result with the usual schema.
"""
