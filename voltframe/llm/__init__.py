"""Operators that prepare text corpora for language-model training."""

from voltframe.session import ship_by_value

# Tasks run these functions without needing the package on every executor.
ship_by_value("voltframe.llm")
