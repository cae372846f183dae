"""DataFrame -> DataFrame operators of the promise analytics."""
