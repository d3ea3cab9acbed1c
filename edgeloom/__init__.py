"""Edgeloom: graph analytics on Spark DataFrames."""

from edgeloom.errors import CycleError, NegativeCycleError
from edgeloom.graph import Graph
from edgeloom.session import build_session

__all__ = ["CycleError", "Graph", "NegativeCycleError", "build_session"]
