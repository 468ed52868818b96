"""Text corpus preprocessing for language model training.

The operators take `documents` with `doc_id` and `text`, or `pages` with `page_id`, `url` and
`html`. They read no other columns unless documented, so extra columns may have any name. Null
text is treated as empty, and an empty input table produces an empty result.

The rest of the library does not depend on this package.
"""
