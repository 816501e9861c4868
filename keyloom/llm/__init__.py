"""Jobs that turn a text corpus into training data.

Filters (severity, quality, near copies, benchmark passages, personal data),
language-model scores, sequence packing, token files and a page archive.  Each
module holds one operator with a general interface; ``queries`` applies them to
the stored tables.
"""
