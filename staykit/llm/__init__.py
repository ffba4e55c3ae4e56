"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames; ``queries`` applies each of them
to a folder of tables.  The Python functions that tasks run are sent with the
tasks, so executors need the installed third-party packages but not this one.
"""

from staykit.session import send_code_with_tasks

send_code_with_tasks(__name__)
