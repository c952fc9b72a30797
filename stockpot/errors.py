"""The errors that a job raises when it cannot go on."""


class StockpotError(Exception):
    """Base class of every error that is raised on purpose."""


class ConfigurationError(StockpotError):
    """The session or an output location is not set up as the job needs it."""


class NoInputError(StockpotError):
    """The input holds nothing to work on."""


class TooLargeError(StockpotError):
    """Something that has to fit into one process exceeds its limit."""


class EmptyVocabularyError(StockpotError):
    """No term is frequent enough to learn a word vector for."""


class ModelUnavailableError(StockpotError):
    """A model that was asked for by name is missing or broken."""
