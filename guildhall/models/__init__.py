"""Staging and mart models.

Each model has three parts, defined in the same module: ``build_<name>`` computes all its columns
from the sources, a ``Model`` constant configures how it is published, and the job ``<name>``
publishes it and returns its main columns.
"""
