"""Text preprocessing for language models: filtering, deduplication, mixing and tokenization.

Operators take document DataFrames with ``doc_id`` and ``text`` columns. Other columns pass
through unless overwritten by an output column of the same name.
"""

from reelfit.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)
