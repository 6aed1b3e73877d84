"""Fatal job errors and non-fatal data warnings."""


class JobError(Exception):
    """A job cannot continue with the given inputs or folders."""


class MissingInputError(JobError):
    """A required folder or table does not exist."""


class NoInputFilesError(JobError):
    """The input exists but contains no files to process."""


class InputChangedError(JobError):
    """An input was rewritten after a job had already ingested it."""


class SchemaMismatchError(JobError):
    """An input's columns do not match its declared schema."""


class UnreadableInputError(JobError):
    """One of a table's data files is corrupt."""


class NameCollisionError(JobError):
    """Two different columns would have the same name."""


class TooManyRowsError(JobError):
    """A result that must be small, such as a list of column names, exceeds its row limit."""


class UnmanagedFolderError(JobError):
    """An output folder contains files that the job did not write and must not overwrite."""


class IncompleteOutputError(JobError):
    """An output is partially written or does not account for all of its input."""


class DataWarning(UserWarning):
    """A data issue needs attention; the job finished and wrote everything it could."""


class SkippedInputWarning(DataWarning):
    """An unusable source or file was skipped, and the job continued with the others."""


class QualityGateWarning(DataWarning):
    """A quality gate failed. ``warnings.simplefilter("error", QualityGateWarning)`` turns this into an exception."""
