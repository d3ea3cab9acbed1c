"""Exceptions raised when a graph computation has no well-defined result."""


class CycleError(ValueError):
    """Parent pointers that should form a forest contain a cycle."""


class NegativeCycleError(ValueError):
    """A source reaches a cycle of negative cost, so cheapest costs are undefined."""
