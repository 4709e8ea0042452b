"""Prepare a text corpus for language model training: filtering, deduplication, mixing and sharding.

Operators take a DataFrame with a `text` column, plus a `doc_id` where the output must identify a document.
Unless documented otherwise, each returns all input rows, including duplicates, with its output columns
added. Output columns overwrite input columns of the same name; no other column names are reserved.
"""

from servery.operators.replay_task import pickle_module_by_value

pickle_module_by_value(__name__)
