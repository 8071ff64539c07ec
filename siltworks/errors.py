"""Exceptions raised by table operations. A rejected write leaves the table unchanged."""


class TableError(Exception):
    """Base class for rejected table operations."""


class TableNotFound(TableError):
    """No table exists at the given location."""


class TableExists(TableError):
    """The table being created already exists."""


class SchemaMismatch(TableError):
    """The input schema is incompatible with the table schema."""


class AmbiguousMerge(TableError):
    """Multiple source rows match the same target row."""


class WriteConflict(TableError):
    """A concurrent writer modified rows that this write depends on. The write is safe to retry."""
