"""Custom exceptions raised by Jobloom jobs."""


class JobloomError(Exception):
    """Base class of every error raised by this library."""


class ConfigurationError(JobloomError):
    """A setting or rule table is invalid."""


class MissingInputError(JobloomError):
    """A table or an upstream stage's output does not exist."""


class CorruptFileError(JobloomError):
    """A file does not match its checksum."""


class SchemaMismatchError(JobloomError):
    """A file's columns do not match the declared schema."""


class IntegrityError(JobloomError):
    """A unique key is missing or duplicated, or a foreign key references a row that does not exist."""


class LoadError(JobloomError):
    """A load failed; the existing data is unchanged."""
