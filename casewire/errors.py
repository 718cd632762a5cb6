"""Errors that abort a job before it publishes anything."""


class InputError(ValueError):
    """The input is invalid or incomplete; fix it and rerun the job."""


class MissingDayError(InputError):
    """A daily snapshot required by the report is missing."""


class MissingColumnError(InputError):
    """A file or table lacks a required column."""
