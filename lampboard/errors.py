"""Exceptions for inputs that must be fixed before a job can run."""


class InputError(ValueError):
    """Base class for invalid input errors."""


class SourceError(InputError):
    """A difficulty table required in strict mode is missing, unreadable or incomplete."""


class SchemaError(InputError):
    """A table's columns or types don't match its declared schema."""


class MapFormatError(InputError):
    """A stored hash map is not a JSON object from hash to ``[type, id]``."""


class WorkFolderError(InputError):
    """A work folder contains stages from a run with different parameters."""


class PackageError(InputError):
    """A package's files don't match its inventory."""
